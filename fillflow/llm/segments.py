"""Split text into segments so that identical windows share a partition key.

A window is a fixed-length byte range within a document. Its minimizer is the lowest-hashing
substring of one third that length. Consecutive windows with the same minimizer form a segment,
keyed by the minimizer's hash. Hashes are used only for partitioning, never to confirm a duplicate.

Segment tables have the columns ``key``, ``doc_id``, ``block``, ``start``, ``end`` and ``text``.
Span tables have ``block``, ``start`` and ``end``. Positions are byte offsets within a block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fillflow.llm.arrays import (
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_offsets,
    mix_hash,
    run_start_mask,
)
from fillflow.llm.suffix_array import lcp_array, suffix_array

SPAN_SCHEMA = pa.schema({"block": pa.int64(), "start": pa.int64(), "end": pa.int64()})
KEY_BITS = 55

_POSITION_BITS = 16
_HOT_KEY_THRESHOLD = 8
_SORT_BATCH_BYTES = 256 << 10


def _extend_hashes(hashes: np.ndarray, width: int, new_width: int) -> np.ndarray:
    """Extend the hash at each position from ``width`` bytes to ``new_width`` bytes."""
    while width < new_width:
        step = min(width, new_width - width)
        hashes = mix_hash(hashes[:-step]) + hashes[step:]
        width = width + step
    return mix_hash(hashes)


def _minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window (leftmost on ties)."""
    mask = np.uint64((2 << _POSITION_BITS) - 1)
    minima = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & mask).astype(np.int64)


def compute_segment_metadata(
    data: np.ndarray, doc_offsets: np.ndarray, window_size: int, start_range: range
) -> pa.Table:
    """Compute segment metadata, without the text, for the windows starting in ``start_range``.

    Returns ``key``, ``start``, ``end`` and ``variant``, a hash of the segment's full content.
    """
    minimizer_width, tables = -(-window_size // 3), []
    for chunk_start in start_range[:: 1 << _POSITION_BITS]:
        chunk_end = min(chunk_start + (1 << _POSITION_BITS), start_range.stop)
        hashes = _extend_hashes(
            data[chunk_start : chunk_end + window_size - 1].astype(np.uint64),
            1,
            minimizer_width,
        )
        minimizers = _minimizer_positions(hashes, window_size - minimizer_width + 1)
        doc_slice = slice(
            *np.searchsorted(
                doc_offsets, [chunk_start + 1, chunk_end + window_size - 1]
            )
        )
        for doc_start in (doc_offsets[doc_slice] - chunk_start).tolist():
            minimizers[max(0, doc_start - window_size + 1) : doc_start] = -1
        runs = run_offsets(minimizers)
        within_document = minimizers[runs[:-1]] >= 0
        first_windows = runs[:-1][within_document]
        last_windows = runs[1:][within_document] - 1
        window_hashes = _extend_hashes(hashes, minimizer_width, window_size)
        columns = {
            "key": (
                mix_hash(hashes[minimizers[first_windows]]) >> np.uint64(64 - KEY_BITS)
            ).astype(np.int64),
            "start": first_windows + chunk_start,
            "end": last_windows + chunk_start + window_size,
            "variant": mix_hash(
                mix_hash(window_hashes[first_windows]) + window_hashes[last_windows]
            ),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables).combine_chunks()


def explode_windows(segments: pa.Table, window_size: int) -> pa.Table:
    """Explode segments into one row per window, keyed by a hash of the window's bytes."""
    counts = pc.binary_length(segments["text"]).to_numpy() - window_size + 1
    starts = concat_ranges(segments["start"].to_numpy(), counts)
    texts = [
        text[offset : offset + window_size]
        for text in segments["text"].to_pylist()
        for offset in range(len(text) - window_size + 1)
    ]
    keys = np.fromiter(map(xxh3_64_intdigest, texts), np.uint64) >> np.uint64(
        64 - KEY_BITS
    )
    return pa.table(
        {
            "key": keys.astype(np.int64),
            "doc_id": segments["doc_id"].to_numpy().repeat(counts),
            "block": segments["block"].to_numpy().repeat(counts),
            "start": starts,
            "end": starts + window_size,
            "text": pa.array(texts, pa.binary()),
        }
    )


def _sort_by(table: pa.Table, *columns: str) -> pa.Table:
    return table.sort_by([(column, "ascending") for column in columns])


def merge_spans(spans: pa.Table) -> pa.Table:
    """Sort spans and merge overlapping or adjacent ones within each block."""
    sorted_spans = _sort_by(spans.select(SPAN_SCHEMA.names), "block", "start")
    block, start, end = (column.to_numpy() for column in sorted_spans.columns)
    block_offset = np.cumsum(run_start_mask(block)) << 32
    running_max_end = np.maximum.accumulate(block_offset + end) - block_offset
    is_new_span = run_start_mask(block) | (start > np.roll(running_max_end, 1))
    return pa.table(
        [
            block[is_new_span],
            start[is_new_span],
            running_max_end[np.roll(is_new_span, -1)],
        ],
        SPAN_SCHEMA,
    )


def deduplicate_hot_keys(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Deduplicate identical segments under hot keys, keeping the earliest occurrence.

    Returns the segments that still need suffix sorting and the merged spans of the dropped
    segments, which are duplicates in their entirety.
    """
    segments = _sort_by(segments, "key", "doc_id", "block", "start")
    group_sizes = np.diff(run_offsets(segments["key"].to_numpy()))
    is_duplicate = np.repeat(group_sizes > _HOT_KEY_THRESHOLD, group_sizes)
    codes = (
        segments["text"]
        .filter(is_duplicate)
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_duplicate[is_duplicate.copy()] = ~run_start_mask(np.maximum.accumulate(codes))
    return segments.filter(~is_duplicate), merge_spans(segments.filter(is_duplicate))


def _find_duplicate_windows(segments: pa.Table, window_size: int) -> pa.Table:
    """Find duplicate window spans with a suffix array, excluding each window's first occurrence."""
    segments = _sort_by(segments, "doc_id", "block", "start")
    data = np.frombuffer(b"".join(segments["text"].to_numpy()), np.uint8)
    offsets = lengths_to_offsets(pc.binary_length(segments["text"]).to_numpy())
    window_mask = np.zeros(len(data), bool)
    window_mask[concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)] = True

    suffixes = suffix_array(data, window_size)
    suffixes = suffixes.compress(window_mask[suffixes])
    run_starts = np.flatnonzero(lcp_array(data, suffixes, window_size) < window_size)
    window_mask[np.minimum.reduceat(suffixes, run_starts)] = False

    bounds = np.union1d(run_offsets(window_mask), offsets)
    first = bounds[:-1][window_mask[bounds[:-1]]]
    last = bounds[1:][window_mask[bounds[:-1]]] - 1
    segment_indices = np.searchsorted(offsets, first, side="right") - 1
    shift = segments["start"].to_numpy()[segment_indices] - offsets[segment_indices]
    return pa.table(
        [
            segments["block"].take(segment_indices),
            first + shift,
            last + shift + window_size,
        ],
        SPAN_SCHEMA,
    )


def find_repeated_spans(segments: pa.Table, window_size: int) -> Iterator[pa.Table]:
    """Yield the spans of all windows that duplicate an earlier window in ``segments``."""
    segments, duplicate_spans = deduplicate_hot_keys(segments)
    yield duplicate_spans
    group_sizes = np.diff(run_offsets(segments["key"].to_numpy()))
    segments = segments.filter(np.repeat(group_sizes > 1, group_sizes))
    group_offsets = lengths_to_offsets(group_sizes[group_sizes > 1])
    group_bytes = np.diff(
        lengths_to_offsets(pc.binary_length(segments["text"]).to_numpy())[group_offsets]
    )
    for batch in slice_by_weight(group_bytes, _SORT_BATCH_BYTES):
        yield _find_duplicate_windows(
            segments[group_offsets[batch.start] : group_offsets[batch.stop]],
            window_size,
        )
