"""Helpers for passing size-bounded text batches and broadcast models to Spark tasks."""

import pickle
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from threatsift.llm.arrays import chunk_by_size
from threatsift.operators.skew import repartition_if_small

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_for_python_udf(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and repartition small inputs ahead of a Python UDF.

    Spark's default 64 MB batches are held in several off-heap copies. Unless a batch size is
    already configured, this sets it to 8 MB for the rest of the session.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_CONF, "8m")
    return repartition_if_small(docs)


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts of at most `max_bytes`. A longer text gets its own slice."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the byte size of their `text` column."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], max_bytes):
            yield batch[chunk]
    release_memory()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting `values` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def release_memory() -> None:
    """Release freed memory to the OS; Arrow and the C allocator would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition.

    Executors therefore don't need this package installed. Workers cache the object across tasks.
    """
    broadcast = spark.sparkContext.broadcast(_PickledByValue(value))
    release_memory()
    return broadcast


class _PickledByValue:
    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
