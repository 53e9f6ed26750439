"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both yields two hash values per
permutation. They are negatively correlated, so the estimate stays unbiased with lower variance.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from threatsift.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)
from threatsift.llm.words import Words

_SHINGLE_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text, concatenated into a flat array."""

    shingles: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build a set of word shingles for each text, lowercasing only ASCII letters.

        A text shorter than `shingle_words` yields one shingle, or none if it has no words.
        """
        words = Words.of(texts)
        # Zero-pad each text's word hashes so that short texts still fill a shingle.
        starts = sizes_to_offsets(words.counts + shingle_words)
        padded = np.zeros(starts[-1] + shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        combined = padded[: starts[-1]].copy()
        for shift in range(1, shingle_words):
            combined *= _SHINGLE_HASH_MULTIPLIER
            combined += padded[shift : shift + len(combined)]
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        shingles = splitmix64(combined[concat_ranges(starts[:-1], counts)])
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_starts(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            shingles[is_first],
            offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.edges)

    def signatures(self, n_permutations: int, seed: int = 0) -> np.ndarray:
        """Return one signature column per set: the per-permutation minima, then the maxima."""
        is_nonempty = self.sizes > 0
        starts = self.edges[:-1][is_nonempty]
        values = self.shingles.astype(np.uint32)
        keys = splitmix64(np.arange(1, n_permutations + 1) + (seed << 32))
        multipliers = keys.astype(np.uint32) | 1
        increments = (keys >> 32).astype(np.uint32)
        extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
        permuted = values.copy()
        for i in range(n_permutations):
            # An odd multiplier makes this affine map a permutation of the 32-bit integers.
            np.multiply(values, multipliers[i], out=permuted)
            permuted += increments[i]
            np.minimum.reduceat(permuted, starts, out=extrema[0, i])
            np.maximum.reduceat(permuted, starts, out=extrema[1, i])
        signatures = np.zeros((2 * n_permutations, len(is_nonempty)), np.uint32)
        signatures[:, is_nonempty] = extrema.reshape(2 * n_permutations, len(starts))
        return signatures


@dataclass(frozen=True)
class Banding:
    """LSH banding of signatures into `bands` bands of `rows` values each.

    Half of the bands hold minima and the other half hold maxima.
    """

    bands: int
    rows: int

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_probability: float, rows: int = 5
    ) -> "Banding":
        """Use enough bands to cap the false negative rate for `similarity` at `miss_probability`."""
        miss_per_band = max(1 - similarity**rows, miss_probability)
        return cls(2 * math.ceil(math.log(miss_probability, miss_per_band) / 2), rows)

    def buckets(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return 64-bit LSH bucket keys, with one row per set and one column per band."""
        signatures = shingle_sets.signatures(self.bands * self.rows // 2)
        by_band = signatures.reshape(self.bands, self.rows, signatures.shape[1])
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)[:, None] << 32
        for row in range(self.rows):
            keys = splitmix64(keys + by_band[:, row])
        return keys.T.astype(np.int64, order="C")
