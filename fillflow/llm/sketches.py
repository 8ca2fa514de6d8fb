"""Shingling, MinHash LSH banding, and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fillflow.llm.arrays import concat_ranges, mix_hash, run_start_mask
from fillflow.llm.words import split_words

MINHASH_SAMPLES = 256
SKETCH_BITS = 1024
FALSE_NEGATIVE_RATE = 1e-5

_SALTS = np.array(
    [xxh3_64_intdigest(b"", seed) for seed in range(MINHASH_SAMPLES)], np.uint64
)
_PERMUTATIONS = (_SALTS.astype(np.uint32) | 1)[:, None]
_SHINGLES_PER_BATCH = 512


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer words yields one shingle, or none if it has no
    words at all.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))

    # Zero-pad each text so that short texts still produce a full shingle.
    counts = np.diff(offsets)
    starts = offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
    padded[concat_ranges(starts, counts)] = hashes[encoded.indices.to_numpy()]
    shingles = mix_hash(padded)
    for shift in range(1, shingle_size):
        shingles = mix_hash(shingles[:-1] + padded[shift:])
    ends = starts + np.maximum(counts - shingle_size + 1, counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


def are_similar(left: np.ndarray, right: np.ndarray, threshold_pct: int) -> bool:
    """Check whether two non-empty shingle sets have Jaccard similarity >= ``threshold_pct``%."""
    merged = np.concatenate([left, right])
    merged.sort()
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= threshold_pct * (len(merged) - intersection_size)


def minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute :data:`MINHASH_SAMPLES` MinHash values per set, each rehashed with its position."""
    min_hashes = np.full(
        (len(sets), MINHASH_SAMPLES), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, sets):
        values = shingles.astype(np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = _PERMUTATIONS * values[start : start + _SHINGLES_PER_BATCH]
            np.minimum(row, permuted.min(axis=1), out=row)
    return mix_hash(mix_hash(min_hashes + _SALTS))


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build byte-packed parity bitmaps in which each MinHash value flips the bit it hashes to."""
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    parities = np.zeros(len(signatures) * SKETCH_BITS, np.uint8)
    np.add.at(parities, bit_indices.ravel(), np.uint8(1))
    return np.packbits(parities & 1).reshape(len(signatures), -1)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between sketches. Shared MinHash values cancel out in the XOR."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def estimated_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between odd sketches."""
    parity_bias = np.maximum(1 - 2 * distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return 1 + SKETCH_BITS / (4 * MINHASH_SAMPLES) * np.log(parity_bias)


@dataclass(frozen=True)
class Screening:
    """Candidate selection parameters that bound each stage's miss rate by FALSE_NEGATIVE_RATE."""

    band_rows: int
    least_estimate: float

    @classmethod
    def for_similarity(cls, threshold_pct: int) -> "Screening":
        """Choose the largest band size and similarity cutoff within the false negative rate."""
        similarity = threshold_pct / 100
        valid_band_sizes = [
            r
            for r in range(1, MINHASH_SAMPLES + 1)
            if (1 - similarity**r) ** (MINHASH_SAMPLES // r) <= FALSE_NEGATIVE_RATE
        ]
        if not valid_band_sizes or threshold_pct > 100:
            raise ValueError(
                f"A similarity of {threshold_pct} percent cannot be searched for"
            )
        probabilities = (
            comb(MINHASH_SAMPLES, mismatches)
            * (1 - similarity) ** mismatches
            * similarity ** (MINHASH_SAMPLES - mismatches)
            for mismatches in range(MINHASH_SAMPLES)
        )
        max_mismatches = sum(
            cdf < 1 - FALSE_NEGATIVE_RATE for cdf in accumulate(probabilities)
        )
        # Each mismatched MinHash value flips at most two bits of the XOR.
        return cls(
            max(valid_band_sizes), float(estimated_similarity(2 * max_mismatches + 1))
        )

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket id for each signature and band."""
        truncated = signatures[:, : MINHASH_SAMPLES - MINHASH_SAMPLES % self.band_rows]
        return (
            truncated.reshape(len(signatures), -1, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
