"""Helpers for Spark session configuration, concurrent jobs and caching."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_LOCAL_MODE_CONFIG = {
    "spark.driver.bindAddress": "127.0.0.1",
    "spark.driver.host": "127.0.0.1",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompiling generated code for every delivery and every stream restart.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # On a local disk, Hadoop spawns a process for every checksum file and every streaming
    # checkpoint rename. Parquet files and streaming state already have their own checksums.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    # Listing thousands of local directories is faster than starting a partition discovery job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}

_defaults_lock = threading.Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def local_session(
    cores: int | str = "*", memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for local mode. On a cluster, use spark-submit's session."""
    resource_config = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": "8" if cores == "*" else str(cores),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("threatsift")
    spark = builder.config(
        map=_LOCAL_MODE_CONFIG | resource_config | (settings or {})
    ).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply any settings that are not already set on the session.

    Thread-safe: each applied setting is reference counted and unset when its last context exits.
    """
    with _defaults_lock:
        applied_keys = [
            key
            for key in settings
            if _default_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _default_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order.

    This keeps executors busy while a job waits on straggler tasks. If any job fails, the others
    still finish and the first error in submission order is raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
