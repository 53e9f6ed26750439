"""Vectorized tokenization and hashing of Arrow text batches. Splits on ASCII whitespace by default."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from threatsift.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64
from threatsift.llm.tasks import flatten_bytes

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Byte translation tables that lowercase A-Z and map delimiters to a space. The delimiters are
# either whitespace only, or every non-alphanumeric ASCII character.
WHITESPACE_SPLIT_TABLE = bytes(
    32 if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as word spans in a shared buffer. Text i has `counts[i]` words."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Words":
        raw_bytes, offsets = flatten_bytes(texts)
        # Terminate each text with a space, and pad the buffer so 8-byte reads stay in bounds.
        data = (
            np.insert(raw_bytes, offsets[1:], 32).tobytes().translate(split_table)
            + b" " * 8
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != 32, prepend=False)
        )
        starts = boundaries[::2].copy()
        counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
        return cls(data, starts, boundaries[1::2] - starts, counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = self.stem_hashes(8)
        long_indices = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = self._read(
            self.starts[word_indices] + offsets,
            np.minimum(self.lengths[word_indices] - offsets, 8),
        )
        hashes[long_indices] += np.add.reduceat(
            splitmix64(chunks ^ splitmix64(offsets)),
            sizes_to_offsets(extra_chunks)[:-1],
        )
        return hashes + self.lengths.astype(np.uint64)

    def stem_hashes(self, prefix_len: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first `prefix_len` bytes (at most 8)."""
        return splitmix64(
            self._read(self.starts, np.minimum(self.lengths, prefix_len))
            ^ (prefix_len << 56)
        )

    def _read(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[offsets] & _PREFIX_BYTE_MASKS[sizes]
