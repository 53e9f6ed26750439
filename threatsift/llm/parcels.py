"""Serialize columns of non-negative integers into one compressed binary value (a parcel).

One Spark row per token would take several times the space, and far more time, to shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard

from threatsift.llm.arrays import sizes_to_offsets


def serialize(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns, compressing them one byte plane at a time."""
    widths = [(int(column.max(initial=1)).bit_length() + 7) // 8 for column in columns]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(columns[0])
    )
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        for byte in range(width):
            parts.append(compressor.compress((column >> 8 * byte).astype(np.uint8)))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unwrap(parcel: bytes) -> list[np.ndarray]:
    widths = parcel[1 : 1 + parcel[0]]
    body = parcel[1 + parcel[0] :]
    data = np.frombuffer(zstandard.decompress(body), np.uint8)
    planes = iter(data.reshape(sum(widths), len(data) // sum(widths)))
    return [
        sum(next(planes).astype(np.int64) << 8 * n for n in range(width))
        for width in widths
    ]


def serialize_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and each key's serialized rows, preserving row order."""
    counts = np.bincount(keys)
    order = np.argsort(keys.astype(np.min_scalar_type(len(counts))), kind="stable")
    columns, offsets = [column[order] for column in columns], sizes_to_offsets(counts)
    distinct_keys = np.flatnonzero(counts)
    parcels = [
        serialize(*[column[offsets[key] : offsets[key + 1]] for column in columns])
        for key in distinct_keys
    ]
    return distinct_keys, pa.array(parcels, pa.binary())


def deliveries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Lazily group rows by the key in their first column. The input must be sorted by that key."""
    rows = (
        row
        for batch in batches
        for row in zip(*[column.to_pylist() for column in batch])
    )
    return groupby(rows, itemgetter(0))


def batch_by_bytes(rows: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Yield batches of about `max_bytes`, measured by the parcel in each row's last column."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[-1])
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
