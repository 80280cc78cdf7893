"""Compute word shingles and their min-max hash signatures (Ji et al., ICDM 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and the
same holds for the maximum. Keeping both gives two unbiased signature values per hash evaluation, with slightly lower
variance than two minima.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from topicloom.llm.slabs import cuts, lengths_to_offsets, sorted_unique
from topicloom.llm.words import tokenize_whitespace

# Number of shingles permuted at a time, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
# SplitMix64 increment and multipliers.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Banding(NamedTuple):
    """LSH banding parameters.

    Half of the bands hold ``rows`` minima each, and the other half hold the maxima of the same permutations.
    """

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, false_negative_rate: float) -> "Banding":
        """Choose enough bands to miss a pair at this similarity with probability at most ``false_negative_rate``."""
        similarity = min(similarity, 0.95)
        rows = max(1, int(math.log(0.25, similarity)))
        return cls(
            2 * math.ceil(math.log(false_negative_rate, 1 - similarity**rows) / 2), rows
        )

    @property
    def permutations(self) -> int:
        return self.bands * self.rows // 2


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = tokenize_whitespace(texts)
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Pad each text with trailing zeros so that short texts still fill a shingle.
    starts = words.offsets + (shingle_size - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[np.arange(len(encoded)) + (shingle_size - 1) * words.rows] = vocab_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = _mix_hash(hashes + padded[shift : shift + len(hashes)])
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    return [
        sorted_unique(hashes[start : start + n].view(np.int64))
        for start, n in zip(starts[:-1], counts, strict=True)
    ]


def compute_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return each set's minimum under every permutation, followed by its maxima. All sets must be non-empty."""
    seeds = _mix_hash(np.arange(1, n_permutations + 1, dtype=np.uint64) * _GOLDEN)
    multipliers = seeds.astype(np.uint32) | 1
    increments = (seeds >> 32).astype(np.uint32)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    signatures = np.empty((2, n_permutations, len(shingle_sets)), np.uint32)
    for start, end in cuts(sizes, _CHUNK_SIZE):
        values = np.concatenate(shingle_sets[start:end]).astype(np.uint32)
        offsets = lengths_to_offsets(sizes[start:end])[:-1]
        permuted = np.empty_like(values)
        for perm_idx in range(n_permutations):
            np.multiply(values, multipliers[perm_idx], out=permuted)
            permuted += increments[perm_idx]
            np.minimum.reduceat(
                permuted, offsets, out=signatures[0, perm_idx, start:end]
            )
            np.maximum.reduceat(
                permuted, offsets, out=signatures[1, perm_idx, start:end]
            )
    return signatures.reshape(2 * n_permutations, len(shingle_sets)).T


def compute_band_keys(shingle_sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Return a 64-bit hash of the band number and its signature values for each set and band."""
    signatures = compute_signatures(shingle_sets, banding.permutations).reshape(
        len(shingle_sets), banding.bands, banding.rows
    )
    keys = np.arange(1, banding.bands + 1, dtype=np.uint64) * _GOLDEN
    for row in range(banding.rows):
        keys = _mix_hash(keys + signatures[:, :, row])
    return keys.view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)
