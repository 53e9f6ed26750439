"""PNG decoder for scanned pages: non-interlaced, 8-bit greyscale, RGB or RGBA.

Unsupported or corrupt files decode to null instead of raising an error.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Number of channels for each PNG colour type.
_CHANNELS = {0: 1, 2: 3, 6: 4}
# Channel indices that reorder RGB(A) to BGR(A), keyed by number of channels.
_BGR_ORDER = {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)

# An input batch can expand 1000x when decoded, so output is flushed in smaller batches.
_MAX_PENDING_BYTES = 16 << 20

# One vectorised diagonal step costs about as much as unfiltering this many samples in a loop.
_SAMPLES_PER_STEP = 150

_SHAPE = pa.struct(
    [("height", pa.int32()), ("width", pa.int32()), ("n_channels", pa.int32())]
)


class _Scanlines(NamedTuple):
    filters: np.ndarray
    samples: np.ndarray


def image_shape(content: Column | str) -> Column:
    """Return a struct of `height`, `width` and `n_channels`, or null if validation fails."""

    @arrow_udf("struct<height: int, width: int, n_channels: int>")
    def read_shape(batch: pa.Array) -> pa.Array:
        scanlines = map(_decompress_scanlines, batch.to_pylist())
        return pa.array([lines and lines.samples.shape for lines in scanlines], _SHAPE)

    return read_shape(content)


def bgr_pixels(content: Column | str) -> Column:
    """Return row-major pixel bytes as greyscale, BGR or BGRA, matching Spark's image schema."""

    @arrow_udf("binary")
    def decode_pixels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pending, pending_bytes = [], 0
            for image in map(decode, batch.to_pylist()):
                if pending_bytes > _MAX_PENDING_BYTES:
                    yield pa.array(pending, pa.binary())
                    pending, pending_bytes = [], 0
                if image is None:
                    pending.append(None)
                else:
                    pending.append(
                        image.take(_BGR_ORDER[image.shape[2]], axis=2).tobytes()
                    )
                    pending_bytes += image.size
            yield pa.array(pending, pa.binary())

    return decode_pixels(content)


def decode(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to a (height, width, channels) array, or return None if it is unreadable."""
    lines = _decompress_scanlines(content)
    if lines is None:
        return None
    if not lines.filters.any():
        return lines.samples
    height, width, channels = lines.samples.shape
    sequential_samples = np.count_nonzero(lines.filters >= _AVERAGE) * width * channels
    is_large = sequential_samples > _SAMPLES_PER_STEP * (height + width)
    return _unfilter_by_diagonals(lines) if is_large else _unfilter_by_rows(lines)


def _unfilter_by_diagonals(lines: _Scanlines) -> np.ndarray:
    """Reverse the PNG filters one anti-diagonal at a time.

    A pixel depends only on those to its left and above, so each anti-diagonal can be vectorised.
    """
    height, width, channels = lines.samples.shape
    pixels = lines.samples.reshape(-1, channels).copy()
    filters = lines.filters.repeat(channels).reshape(height, channels)
    # The previous two diagonals, indexed by row, with a zero row as padding above the image.
    prev1, prev2 = np.zeros((2, height + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        end = min(height, diagonal + 1)
        left = prev1[top + 1 : end + 1]
        up = prev1[top:end]
        upper_left = prev2[top:end]
        dist_left = abs(up - upper_left)
        dist_up = abs(left - upper_left)
        dist_upper_left = abs(left + up - 2 * upper_left)
        predictor = np.where(dist_up <= dist_upper_left, up, upper_left)
        np.copyto(
            predictor, left, where=dist_left <= np.minimum(dist_up, dist_upper_left)
        )
        for filter_type, value in (
            (_NONE, 0),
            (_SUB, left),
            (_UP, up),
            (_AVERAGE, (left + up) >> 1),
        ):
            np.copyto(predictor, value, where=filters[top:end] == filter_type)
        diagonal_pixels = pixels[top * (width - 1) + diagonal :: max(width - 1, 1)][
            : end - top
        ]
        diagonal_pixels += predictor.astype(np.uint8)
        prev2[top + 1 : end + 1] = diagonal_pixels
        prev1, prev2 = prev2, prev1
    return pixels.reshape(lines.samples.shape)


def _unfilter_by_rows(lines: _Scanlines) -> np.ndarray:
    filters = lines.filters
    pixels = lines.samples.copy()
    pixels[filters == _SUB] = pixels[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for y in np.flatnonzero(filters > _SUB):
        above = pixels[y - 1] if y else np.zeros_like(pixels[0])
        if filters[y] == _UP:
            pixels[y] += above
            continue
        unfilter = _unfilter_average if filters[y] == _AVERAGE else _unfilter_paeth
        for channel in range(pixels.shape[2]):
            pixels[y, :, channel] = unfilter(
                pixels[y, :, channel].tolist(), above[:, channel].tolist()
            )
    return pixels


def _decompress_scanlines(content: bytes | None) -> _Scanlines | None:
    chunks = _parse_chunks(content or b"")
    if not chunks or chunks[0][0] != b"IHDR" or len(chunks[0][1]) != 13:
        return None
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[0][1]
    )
    if bit_depth != 8 or colour_type not in _CHANNELS or any(methods):
        return None
    if not (0 < width < 2**30 and 0 < height < 2**30):
        return None
    size = height * (1 + width * _CHANNELS[colour_type])
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(
            b"".join(data for tag, data in chunks if tag == b"IDAT"), size + 1
        )
    except zlib.error:
        return None
    if len(raw) != size or not inflater.eof:
        return None
    lines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    if lines[:, 0].max() > _PAETH:
        return None
    return _Scanlines(lines[:, 0], lines[:, 1:].reshape(height, width, -1))


def _parse_chunks(content: bytes) -> list[tuple[bytes, bytes]] | None:
    """Return the (type, data) chunks before IEND, or None if any is truncated or fails its CRC."""
    if not content.startswith(SIGNATURE):
        return None
    chunks, offset = [], len(SIGNATURE)
    while offset + 12 <= len(content):
        end = offset + 8 + int.from_bytes(content[offset : offset + 4])
        chunk = content[offset + 4 : end]
        if content[end : end + 4] != zlib.crc32(chunk).to_bytes(4):
            return None
        if chunk[:4] == b"IEND":
            return chunks
        chunks.append((chunk[:4], chunk[4:]))
        offset = end + 4
    return None


def _unfilter_average(line: list[int], above: list[int]) -> list[int]:
    left = 0
    return [
        left := (value + ((left + up) >> 1)) & 255 for value, up in zip(line, above)
    ]


def _unfilter_paeth(line: list[int], above: list[int]) -> list[int]:
    unfiltered, left, upper_left = [], 0, 0
    for value, up in zip(line, above):
        if up == upper_left:
            predictor = left
        else:
            dist_left = abs(up - upper_left)
            dist_up = abs(left - upper_left)
            dist_upper_left = abs(left + up - 2 * upper_left)
            if dist_left <= dist_up and dist_left <= dist_upper_left:
                predictor = left
            else:
                predictor = up if dist_up <= dist_upper_left else upper_left
        left, upper_left = (value + predictor) & 255, up
        unfiltered.append(left)
    return unfiltered
