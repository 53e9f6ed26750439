"""Elias-Fano encoding of non-decreasing integer sequences (Elias, 1974; Vigna, 2013).

Each value takes about 2 + log2(max_value / count) bits. Its low bits are bit-packed, and its high
bits identify its bucket. Bucket sizes are unary-coded: a zero starts each bucket, followed by a
one for each value in it.
"""

from dataclasses import dataclass

import numpy as np

from threatsift.llm.arrays import sizes_to_offsets, concat_ranges

# The rank directory stores the number of set bits before each 512-bit block of the unary vector.
_DIRECTORY_BYTES = 64


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence searched in place, so its arrays can be views of a memory-mapped file."""

    low_width: np.ndarray
    lows: np.ndarray
    unary: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        max_value = int(values.max(initial=0))
        width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
        as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        # Pad with eight bytes so every value can be read as one 64-bit word.
        lows = np.append(
            np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8)
        )
        # Reserve a trailing empty bucket as a sentinel for searches past the maximum value.
        n_blocks = (len(values) + (max_value >> width) + 3) // (
            8 * _DIRECTORY_BYTES
        ) + 1
        bits = np.zeros((n_blocks, 8 * _DIRECTORY_BYTES), bool)
        bits.ravel()[(values >> width) + np.arange(1, len(values) + 1)] = True
        return cls(
            np.array([width], np.uint8),
            lows,
            np.packbits(bits),
            sizes_to_offsets(bits.sum(axis=1)),
        )

    def __len__(self) -> int:
        return int(self.directory[-1])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        buckets = self._select(indices, True) - indices - 1
        return buckets << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and a mask of exact matches.

        Only the buckets that the targets fall into are decoded, once each.
        """
        last_bucket = 8 * len(self.unary) - len(self) - 2
        target_buckets = np.minimum(targets >> self._width, last_bucket)
        min_bucket = target_buckets.min(initial=last_bucket)
        target_buckets -= min_bucket
        bucket_mask = np.zeros(target_buckets.max(initial=0) + 1, bool)
        bucket_mask[target_buckets] = True
        buckets = np.flatnonzero(bucket_mask) + min_bucket
        starts, ends = self._select(np.stack([buckets, buckets + 1]), False) - buckets
        sizes = ends - 1 - starts
        values = np.repeat(buckets << self._width, sizes) | self._low(
            concat_ranges(starts, sizes)
        )
        n_skipped = np.zeros(len(bucket_mask), np.int64)
        n_skipped[buckets - min_bucket] = starts - sizes_to_offsets(sizes)[:-1]
        ranks = np.searchsorted(values, targets)
        return (
            ranks + n_skipped[target_buckets],
            np.append(values, -1)[ranks] == targets,
        )

    @property
    def _width(self) -> int:
        return int(self.low_width[0])

    def _low(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=(1,))
        bit_offsets = indices * self._width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, bit: bool) -> np.ndarray:
        """Locate the ones or zeros with the given ranks, reading only the blocks they span."""
        if not ranks.size:
            return ranks
        block_bits = 8 * _DIRECTORY_BYTES
        block_ranks = self.directory
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * block_bits - block_ranks
        first, last = (
            np.searchsorted(block_ranks, [ranks.min(), ranks.max()], "right") - 1
        )
        unpacked = np.unpackbits(
            self.unary.reshape(-1, _DIRECTORY_BYTES)[first : last + 1]
        )
        return (
            np.flatnonzero(unpacked == bit)[ranks - block_ranks[first]]
            + first * block_bits
        )
