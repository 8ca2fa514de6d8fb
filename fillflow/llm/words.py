"""Word splitting and cached encoding, so that each distinct word is tokenized once."""

import os
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fillflow.llm.arrays import lengths_to_offsets

MAX_CACHE_BYTES = 24 << 20

_ID_LIST_TYPE = pa.list_(pa.int32())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes words as token ids, caching up to :data:`MAX_CACHE_BYTES` of words and ids.

    Frequent words tend to appear early, so a full cache stops growing and nothing is evicted. It
    uses flat arrays, which take a quarter of a dict's memory and are cheap to keep between tasks.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_words = encode_words
        # Sorted hashes index the entries. Entry 0 is a max-hash sentinel that matches no word.
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._entries = np.zeros(1, np.int32)
        self._words = pa.nulls(1, pa.binary())
        self._ids = pa.array([[]], _ID_LIST_TYPE)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids in input order, and per-word offsets."""
        encoded = words.cast(pa.binary()).dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        hashes = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries[positions]
        is_cache_miss = pc.not_equal(self._words.take(entries), words).fill_null(True)
        misses = pc.indices_nonzero(is_cache_miss).to_numpy()
        new_words = words.take(misses)
        new_ids = pa.array(
            self._encode_words(new_words.cast(pa.string()).to_pylist()), _ID_LIST_TYPE
        )

        source_indices = np.argsort(order)
        source_indices[order[misses]] = len(words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids.take(entries), new_ids]).take(source_indices)
        if (
            sum(part.nbytes for part in (self._words, self._ids, new_words, new_ids))
            < MAX_CACHE_BYTES
        ):
            new_entries = len(self._words) + np.arange(len(misses))
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._entries = np.insert(self._entries, positions[misses], new_entries)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids
