"""Template-matching OCR for pages printed in a known typeface on a fixed grid.

Only decoding runs per file. Matching is vectorized across the pages in an Arrow batch, and
cells are deduplicated so each distinct bitmap is compared with the glyphs once.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from threatsift.operators.png import decode

CELL_WIDTH, CELL_HEIGHT = 6, 8
# Binarization threshold: a pixel is foreground (ink) if its mean channel value is below this.
INK_THRESHOLD = 128

MAX_GLYPHS = 65_536

_CELL_PIXELS = CELL_WIDTH * CELL_HEIGHT
_CELL_BYTES = _CELL_PIXELS // 8
_MAX_COMPARISONS = 1 << 20
_PAGE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Typeface:
    """Symbols in code point order, with their bitmaps packed into integers at one bit per pixel."""

    symbols: pa.Array
    bitmaps: np.ndarray

    @classmethod
    def load(cls, glyphs_df: DataFrame) -> "Typeface":
        """Load `symbol` and `bitmap` rows, skipping bitmaps that aren't 48 binary digits (1 = ink)."""
        valid_df = glyphs_df.filter(col("bitmap").rlike(rf"^[01]{{{_CELL_PIXELS}}}\z"))
        glyphs = sorted(
            valid_df.select("symbol", "bitmap").limit(MAX_GLYPHS + 1).collect()
        )
        if not 0 < len(glyphs) <= MAX_GLYPHS:
            raise ValueError(
                f"a typeface needs between 1 and {MAX_GLYPHS} usable glyphs"
            )
        return cls(
            pa.array([glyph.symbol for glyph in glyphs]),
            np.array([int(glyph.bitmap, 2) for glyph in glyphs], dtype=np.uint64),
        )

    @property
    def name(self) -> str:
        """A fingerprint of the glyphs that identifies which typeface produced a stored text."""
        glyph_bytes = (
            "".join(self.symbols.to_pylist()).encode() + self.bitmaps.tobytes()
        )
        return f"typeface {hashlib.sha256(glyph_bytes).hexdigest()[:16]}"

    def read(self, content: Column | str) -> Column:
        """Return a page's OCR `text` and quality metrics, or null for an unreadable file.

        Each cell maps to the nearest glyph by Hamming distance, with ties broken by lowest code
        point. `cells` counts all cells, `inexact_cells` those without an exact match, and
        `distance` the total mismatched pixels. Lines are trimmed and empty lines are dropped.
        """

        @arrow_udf(
            "struct<text: string, cells: bigint, inexact_cells: bigint, distance: bigint>"
        )
        def read_pages(files: pa.Array) -> pa.Array:
            starts = range(0, len(files), _PAGE_BATCH_SIZE)
            return pa.concat_arrays(
                [self._read(files.slice(start, _PAGE_BATCH_SIZE)) for start in starts]
            )

        return read_pages(content)

    def text(self, content: Column | str) -> Column:
        """Return only the `text` field of `read`. Can be used as an `Extractor`."""
        return self.read(content).getField("text")

    def _read(self, files: pa.Array) -> pa.StructArray:
        is_readable, row_counts, col_counts, packed_cells = zip(
            *map(_split_into_cells, files.to_pylist())
        )
        glyph_indices, distances = self._nearest(b"".join(packed_cells))
        lines = _concat_segments(
            self.symbols.take(glyph_indices), np.repeat(col_counts, row_counts), ""
        )
        lines = pc.utf8_trim(lines, " ")
        is_nonempty = pc.binary_length(lines).to_numpy() > 0
        cell_counts = np.multiply(row_counts, col_counts)
        field_arrays = {
            "text": _concat_segments(
                lines.filter(is_nonempty), _sum_segments(is_nonempty, row_counts), "\n"
            ),
            "cells": cell_counts,
            "inexact_cells": _sum_segments(distances > 0, cell_counts),
            "distance": _sum_segments(distances, cell_counts),
        }
        return pa.StructArray.from_arrays(
            field_arrays.values(),
            list(field_arrays),
            mask=pc.invert(pa.array(is_readable)),
        )

    def _nearest(self, packed_cells: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and Hamming distance of the nearest glyph for each cell."""
        cells = pa.Array.from_buffers(
            pa.binary(_CELL_BYTES),
            len(packed_cells) // _CELL_BYTES,
            [None, pa.py_buffer(packed_cells)],
        ).dictionary_encode()
        unique_cells = np.fromiter(
            map(int.from_bytes, cells.dictionary.to_numpy(False)), np.uint64
        )
        chunks = np.array_split(
            unique_cells, 1 + unique_cells.size * self.bitmaps.size // _MAX_COMPARISONS
        )
        glyph_indices = np.concatenate(
            [
                np.bitwise_count(chunk[:, None] ^ self.bitmaps).argmin(axis=1)
                for chunk in chunks
            ]
        )
        distances = np.bitwise_count(unique_cells ^ self.bitmaps[glyph_indices])
        cell_codes = cells.indices.to_numpy()
        return glyph_indices[cell_codes], distances[cell_codes]


def _split_into_cells(content: bytes | None) -> tuple[bool, int, int, bytes]:
    """Split an image into full cells. Return (is readable, row count, column count, packed bitmaps)."""
    pixels = decode(content)
    if pixels is None:
        return False, 0, 0, b""
    num_rows = pixels.shape[0] // CELL_HEIGHT
    num_cols = pixels.shape[1] // CELL_WIDTH
    page = pixels[: num_rows * CELL_HEIGHT, : num_cols * CELL_WIDTH]
    if page.shape[2] == 1:
        ink_mask = page[..., 0] < INK_THRESHOLD
    else:
        ink_mask = (
            page[..., 0].astype(np.uint16) + page[..., 1] + page[..., 2]
            < 3 * INK_THRESHOLD
        )
    # Copying a cell's pixel row as one element is several times faster than copying each pixel.
    pixel_rows = np.frombuffer(ink_mask.tobytes(), f"V{CELL_WIDTH}").reshape(
        num_rows, CELL_HEIGHT, num_cols
    )
    cell_pixels = np.frombuffer(pixel_rows.swapaxes(1, 2).copy(), np.uint8)
    return True, num_rows, num_cols, np.packbits(cell_pixels).tobytes()


def _offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _sum_segments(values: np.ndarray, sizes) -> np.ndarray:
    """Sum the values within consecutive segments of the given sizes."""
    return np.diff(_offsets(values)[_offsets(sizes)])


def _concat_segments(texts: pa.Array, sizes, separator: str) -> pa.Array:
    """Concatenate the strings within consecutive segments of the given sizes."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(_offsets(sizes), texts), separator
    )
