"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Suffixes are ordered by their first ``depth`` bytes, which is enough to find duplicate substrings of
that length. The text is treated as right-padded with zero bytes.
"""

import numpy as np

from fillflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_start_mask,
)

_WORD_BYTES = 8
_BYTE_WEIGHTS = np.uint64(256) ** np.arange(_WORD_BYTES, dtype=np.uint64)


def _words(data: np.ndarray, depth: int) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, preserving sort order."""
    padded = np.concatenate([data, np.zeros(depth + _WORD_BYTES, np.uint8)])
    return np.ndarray(len(data) + depth, ">u8", padded, strides=(1,)).astype(np.uint64)


def _smaller_than_successor(data: np.ndarray) -> np.ndarray:
    runs = run_offsets(data)
    values = data[runs[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], False), np.diff(runs))


def _sort_directly(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first 64-bit word, then break ties one word at a time."""
    suffixes = suffixes[np.argsort(words[suffixes])]
    tied = np.arange(len(suffixes))
    is_group_start = run_start_mask(words[suffixes])
    for offset in range(_WORD_BYTES, depth, _WORD_BYTES):
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied = tied[still_tied]
        is_group_start = is_group_start[still_tied]
        word = words[offset:][suffixes[tied]]
        descents = np.flatnonzero((word[1:] < word[:-1]) & ~is_group_start[1:])
        bounds = np.append(np.flatnonzero(is_group_start), len(tied))
        group_ids = np.searchsorted(bounds, descents, side="right") - 1
        group_ids = group_ids[run_start_mask(group_ids)]
        sizes = bounds[group_ids + 1] - bounds[group_ids]
        unsorted = concat_ranges(bounds[group_ids], sizes)
        order = unsorted[np.lexsort((word[unsorted], group_ids.repeat(sizes)))]
        suffixes[tied[unsorted]], word[unsorted] = suffixes[tied[order]], word[order]
        is_group_start |= run_start_mask(word)
    return suffixes


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of ``data`` in sorted order.

    Only S-type suffixes (smaller than their successor) are sorted directly; they fill the tail of
    their first byte's bucket. Each L-type suffix is induced at the head of its bucket when the scan
    reaches its successor.
    """
    order = np.empty(len(data), np.int64)
    if not len(data):
        return order
    is_s_type = _smaller_than_successor(data)
    s_suffixes = np.flatnonzero(is_s_type)
    buckets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    order[concat_ranges(buckets[1:] - s_counts, s_counts)] = _sort_directly(
        _words(data, depth), s_suffixes, depth
    )

    heads = buckets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce(successors: np.ndarray) -> None:
        induced = successors.compress(follows_l_type[successors]) - 1
        first_bytes = data[induced]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(heads, counts)] = induced[
            np.argsort(first_bytes, kind="stable")
        ]
        heads[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(buckets)):
        cursor = buckets[byte]
        while cursor < heads[byte]:
            frontier = order[cursor : heads[byte]]
            cursor = heads[byte]
            induce(frontier)
        induce(order[cursor : buckets[byte + 1]])
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``order``, up to ``depth``."""
    words = _words(data, depth)
    lengths = np.full(len(order), depth)
    lengths[:1] = 0
    matching = np.arange(1, len(order))
    for offset in range(0, depth, _WORD_BYTES):
        difference = (
            words[offset:][order[matching]] ^ words[offset:][order[matching - 1]]
        )
        is_mismatch = difference > 0
        unmatched_bytes = np.searchsorted(
            _BYTE_WEIGHTS, difference[is_mismatch], side="right"
        )
        lengths[matching[is_mismatch]] = np.minimum(
            offset + _WORD_BYTES - unmatched_bytes, depth
        )
        matching = matching[~is_mismatch]
    return lengths
