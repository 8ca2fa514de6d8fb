"""Substring deduplication of a corpus with suffix arrays.

A single suffix array over the whole corpus needs random access to all of it. Instead, the text is
split into keyed segments (see :mod:`fillflow.llm.segments`), and segments with the same key are
suffix-sorted together. Rows are shuffled in bundles, one per source and destination:

1. Store the documents in compressed blocks of a few megabytes.
2. Emit each block's keys and find those that occur more than once. Only they can hold duplicates.
3. Shuffle the matching segments to shards by key and suffix-sort each shard.
4. Shuffle the duplicate spans back to their blocks and remove them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from zstandard import ZstdCompressor, ZstdDecompressor

from fillflow.llm import segments as segmenting
from fillflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
    run_offsets,
    run_start_mask,
)
from fillflow.llm.batches import (
    Batches,
    rebatch_by_text_size,
    group_round_robin,
    map_batches,
)
from fillflow.llm.documents import select_id_and_text
from fillflow.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
SKEWED_VARIANT_THRESHOLD = 8192
MAX_WINDOW_BYTES = 10_000

_CORPUS_BYTES_PER_SHARD = 16 << 20
_SEGMENT_BYTES_PER_BATCH = 16 << 20
_SAMPLE_BITS = 63 - segmenting.KEY_BITS
_SKEWED_SAMPLE_THRESHOLD = 32

_BLOCK_SCHEMA = "doc_ids array<long>, sizes array<int>, n_bytes long, text binary"
_SEGMENT_BUNDLE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        **dict.fromkeys(
            ("key", "doc_id", "block", "start", "end", "size"), pa.list_(pa.int64())
        ),
        "text": pa.binary(),
    }
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Block:
    """A decompressed block of concatenated documents."""

    def __init__(self, row: dict):
        self.id = row["block"]
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.text = ZstdDecompressor().decompress(row["text"])
        self.data = np.frombuffer(self.text, np.uint8)
        self.offsets = lengths_to_offsets(row["sizes"])

    def outlines(self, window: int) -> Iterator[pa.Table]:
        """Yield segment metadata, in several chunks if a long document made the block oversized."""
        starts = range(len(self.data) - window + 1)
        for chunk_start in starts[:: 2 * BLOCK_BYTES]:
            chunk = starts[chunk_start : chunk_start + 2 * BLOCK_BYTES]
            yield segmenting.compute_segment_metadata(
                self.data, self.offsets, window, chunk
            )

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def segments(self, metadata: pa.Table) -> pa.Table:
        starts = metadata["start"].to_numpy()
        ends = metadata["end"].to_numpy()
        texts = [
            self.text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        ids_nulls_last = self.doc_ids.fill_null(np.iinfo(np.int64).max)
        return pa.table(
            {
                "key": metadata["key"],
                "doc_id": ids_nulls_last.take(self.documents_at(starts)),
                "block": np.full(len(starts), self.id),
                "start": starts,
                "end": ends,
                "text": pa.array(texts, pa.binary()),
            }
        )


def _bundle(rows: pa.Table, group_key: str) -> pa.Table:
    """Group rows by ``group_key``, collecting every other column into a list."""
    rows = rows.sort_by(group_key)
    offsets = run_offsets(rows[group_key].to_numpy())
    value_columns = (name for name in rows.column_names if name != group_key)
    lists = {
        name: to_list_array(offsets, rows[name].combine_chunks())
        for name in value_columns
    }
    return pa.table({group_key: rows[group_key].take(offsets[:-1]), **lists})


def _unbundle(bundles: pa.Table | pa.RecordBatch, *columns: str) -> pa.Table:
    return pa.table({name: pc.list_flatten(bundles[name]) for name in columns})


def _build_blocks(block_bytes: int, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, limit=block_bytes):
        text = b"".join(batch["text"].cast(pa.binary()).to_pylist())
        offsets = [0, len(batch)]
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(offsets, batch["doc_id"]),
                "sizes": to_list_array(offsets, pc.binary_length(batch["text"])),
                "n_bytes": [len(text)],
                "text": [ZstdCompressor(level=1).compress(text)],
            }
        )


def _emit_keys(
    window: int, num_shards: int, crowded_variants: int, batches: Batches
) -> Batches:
    """Emit each key once, plus once for each of its hash-sampled variants."""
    modulus = np.uint64(
        max(1, crowded_variants // _SKEWED_SAMPLE_THRESHOLD) << _SAMPLE_BITS
    )
    for block in (
        _Block(row)
        for batch in rebatch_by_text_size(batches)
        for row in batch.to_pylist()
    ):
        for metadata in block.outlines(window):
            sample = (metadata["variant"].to_numpy() % modulus).astype(np.int64)
            sample[sample >> _SAMPLE_BITS > 0] = 0
            packed_keys = np.sort(metadata["key"].to_numpy() << _SAMPLE_BITS | sample)
            packed_keys = packed_keys[run_start_mask(packed_keys)]
            rows = pa.table(
                {
                    "shard": (packed_keys >> _SAMPLE_BITS) % num_shards,
                    "report": packed_keys,
                }
            )
            bundles = _bundle(rows, "shard")
            block_ids = pa.repeat(block.id, len(bundles))
            yield from bundles.append_column("block", block_ids).to_batches()


def _find_shared_keys(bundles: pa.Table) -> pa.Table:
    """Return the keys emitted more than once, by block, flagging those with many variants."""
    packed_keys = pc.list_flatten(bundles["report"]).to_numpy()
    block_ids = (
        bundles["block"]
        .to_numpy()
        .repeat(pc.list_value_length(bundles["report"]).to_numpy())
    )
    order = np.argsort(packed_keys)
    packed_keys = packed_keys[order]
    block_ids = block_ids[order]
    keys = packed_keys >> _SAMPLE_BITS
    runs = run_offsets(keys)
    key_counts = np.diff(runs)
    sample_counts = np.diff(lengths_to_offsets(run_start_mask(packed_keys))[runs])
    is_skewed = np.repeat(sample_counts > _SKEWED_SAMPLE_THRESHOLD, key_counts)
    block_keys = pa.table({"block": block_ids, "key": keys, "crowded": is_skewed})
    return _bundle(block_keys.filter(np.repeat(key_counts > 1, key_counts)), "block")


def _bundle_by_shard(
    num_shards: int, segments: pa.Table, duplicate_spans: pa.Table
) -> pa.Table:
    """Bundle segments by shard, encoding known duplicate spans as segments with empty text."""
    salt = pc.add(duplicate_spans["block"], duplicate_spans["start"])
    empty_text = pa.repeat(b"", len(duplicate_spans))
    span_rows = pa.table(
        [salt, salt, *duplicate_spans.columns, empty_text], segments.schema
    )
    rows = pa.concat_tables([segments, span_rows])
    rows = rows.append_column("size", pc.binary_length(rows["text"]).cast(pa.int64()))
    bundles = _bundle(
        rows.append_column("shard", [rows["key"].to_numpy() % num_shards]), "shard"
    )
    texts = pc.list_flatten(bundles["text"]).to_numpy()
    compress = ZstdCompressor(level=1).compress
    bounds = pairwise(
        lengths_to_offsets(pc.list_value_length(bundles["text"]).to_numpy()).tolist()
    )
    compressed = pa.array(
        [compress(b"".join(texts[start:end])) for start, end in bounds], pa.binary()
    )
    return bundles.drop_columns("text").append_column("text", compressed)


def _unbundle_segments(bundles: pa.RecordBatch) -> tuple[pa.Table, pa.Table]:
    """Unpack the output of :func:`_bundle_by_shard` into segments and known duplicate spans."""
    rows = _unbundle(bundles, "key", "doc_id", "block", "start", "end")
    sizes = bundles["size"].flatten().to_numpy()
    text = b"".join(map(ZstdDecompressor().decompress, bundles["text"].to_pylist()))
    rows = rows.append_column("text", to_binary_array(lengths_to_offsets(sizes), text))
    return rows.filter(sizes > 0), rows.filter(sizes == 0).select(
        segmenting.SPAN_SCHEMA.names
    )


def _emit_shared_segments(
    window: int, num_shards: int, block_table: pa.Table, block_keys: pa.Table
) -> pa.Table:
    """Emit the segments whose key occurs more than once, within this block or across blocks."""
    block = _Block(*block_table.to_pylist())
    block_keys = _unbundle(block_keys, "key", "crowded")
    skewed_keys = block_keys["key"].filter(block_keys["crowded"])
    bundles = [_SEGMENT_BUNDLE_SCHEMA.empty_table()]
    for metadata in block.outlines(window):
        keys = np.sort(metadata["key"].to_numpy())
        shared_keys = np.append(
            block_keys["key"].to_numpy(), keys[~run_start_mask(keys)]
        )
        metadata = metadata.filter(pc.is_in(metadata["key"], pa.array(shared_keys)))
        sizes = pc.subtract(metadata["end"], metadata["start"]).to_numpy()
        for chunk in slice_by_weight(sizes, _SEGMENT_BYTES_PER_BATCH):
            segments, duplicate_spans = segmenting.deduplicate_hot_keys(
                block.segments(metadata[chunk])
            )
            is_skewed = pc.is_in(segments["key"], skewed_keys)
            bundles.append(
                _bundle_by_shard(
                    num_shards, segments.filter(pc.invert(is_skewed)), duplicate_spans
                )
            )
            skewed_segments = segments.filter(is_skewed)
            max_exploded_bytes = (
                pc.binary_length(skewed_segments["text"]).to_numpy() * window
            )
            for skewed_chunk in slice_by_weight(
                max_exploded_bytes, _SEGMENT_BYTES_PER_BATCH
            ):
                windows = segmenting.explode_windows(
                    skewed_segments[skewed_chunk], window
                )
                bundles.append(
                    _bundle_by_shard(
                        num_shards, *segmenting.deduplicate_hot_keys(windows)
                    )
                )
    return pa.concat_tables(bundles)


def _search_shard(window: int, batches: Batches) -> Batches:
    """Find a shard's duplicate spans by suffix sorting, deduplicating the buffer when it fills."""
    buffer, spans, max_buffer_bytes = [], [], 4 * _SEGMENT_BYTES_PER_BATCH
    for bundles in rebatch_by_text_size(batches):
        segments, duplicate_spans = _unbundle_segments(bundles)
        buffer.append(segments)
        spans.append(duplicate_spans)
        if sum(table.nbytes for table in buffer) > max_buffer_bytes:
            segments, duplicate_spans = segmenting.deduplicate_hot_keys(
                pa.concat_tables(buffer)
            )
            buffer, max_buffer_bytes = [segments], max(
                max_buffer_bytes, 2 * segments.nbytes
            )
            spans.append(duplicate_spans)
    spans.extend(segmenting.find_repeated_spans(pa.concat_tables(buffer), window))
    yield from _bundle(
        segmenting.merge_spans(pa.concat_tables(spans)), "block"
    ).to_batches()


def _remove_spans(block_table: pa.Table, span_bundles: pa.Table) -> pa.Table:
    """Remove the bytes covered by the spans and split the block back into documents."""
    block = _Block(*block_table.to_pylist())
    spans = _unbundle(span_bundles, "start", "end")
    spans = segmenting.merge_spans(
        spans.append_column("block", pa.repeat(block.id, len(spans)))
    )
    bounds = np.column_stack([spans["start"], spans["end"]]).ravel()
    splits = np.union1d(bounds, block.offsets)
    is_removed = np.searchsorted(bounds, splits[:-1], side="right") % 2 == 1
    starts = splits[:-1][is_removed]
    ends = splits[1:][is_removed]
    doc_starts = block.offsets[block.documents_at(starts)]
    removed = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    span_offsets = np.searchsorted(starts, block.offsets)
    kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "spans": to_list_array(span_offsets, removed),
            "kept": to_binary_array(
                kept_offsets, block.data[np.repeat(~is_removed, np.diff(splits))]
            ),
        }
    )


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 100,
    block_bytes: int = BLOCK_BYTES,
    crowded_variants: int = SKEWED_VARIANT_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset. Texts are compared as UTF-8,
    substrings never span documents, and all matches are computed on the original input. Returns one
    row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans``, and the ``kept``
    bytes, which may end in the middle of a character.

    Null texts are treated as empty. Null ids sort last, and ties on id follow input order, so the
    second of two duplicate rows has its text removed. Other columns are ignored, and empty input
    gives empty output.

    The last two arguments only affect performance. Duplicates of a frequent segment are resolved
    before the shuffle. A skewed key with more than about ``crowded_variants`` distinct segments,
    such as boilerplate in many contexts, is exploded into single windows spread across all shards.
    """
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(f"The window must have 1 to {MAX_WINDOW_BYTES} bytes")
    compressed = map_batches(
        select_id_and_text(documents),
        partial(_build_blocks, block_bytes),
        _BLOCK_SCHEMA,
    )
    blocks = materialize(compressed.withColumn("block", monotonically_increasing_id()))
    num_shards = max(
        (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // _CORPUS_BYTES_PER_SHARD,
        4 * documents.sparkSession.sparkContext.defaultParallelism,
    )

    def cogroup_with_blocks(bundles: DataFrame, func, schema) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(bundles.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_bundles: func(block, block_bundles), schema
        )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(window, batches)

    emit_keys = partial(_emit_keys, window, num_shards, crowded_variants)
    key_bundles = map_batches(
        blocks, emit_keys, "shard long, report array<long>, block long"
    )
    shared_keys = group_round_robin(key_bundles, "shard").applyInArrow(
        _find_shared_keys, "block long, key array<long>, crowded array<boolean>"
    )
    emit_segments = partial(_emit_shared_segments, window, num_shards)
    segment_bundles = cogroup_with_blocks(
        shared_keys, emit_segments, from_arrow_schema(_SEGMENT_BUNDLE_SCHEMA)
    )
    spans = group_round_robin(segment_bundles, "shard").applyInArrow(
        search_shard, "block long, start array<long>, end array<long>"
    )
    return cogroup_with_blocks(spans, _remove_spans, _RESULT_SCHEMA)
