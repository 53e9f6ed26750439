"""Utilities for folders and small control files on any Spark-supported file system."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from threatsift.session import default_settings

# Writes a DataFrame to storage that survives executor loss and reads it back.
MaterializeFn = Callable[..., DataFrame]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_MATERIALIZE_CONFIG = {
    # Shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Keep row groups small, even with multi-megabyte rows, to bound reader memory.
_MATERIALIZE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Location:
    """A path on a Hadoop-compatible file system. Intended for markers and logs, not for data."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = object.__new__(Location)
        child.__dict__ = self.__dict__ | {"_path": self._path.suffix(f"/{name}")}
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_empty_folder(self) -> None:
        """Create an output folder. If it already has contents, raise without modifying it."""
        if self.entry_names():
            raise FileExistsError(f"{self} isn't empty")
        self.make_folder()

    def remove_own(self) -> None:
        """Delete the folder recursively. Only call this on folders this process named and created."""
        self._fs.delete(self._path, True)

    def entry_names(self) -> list[str]:
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a new file. If it already exists, raise without overwriting it."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def publish_as(self, target: "Location") -> None:
        """Rename a completed file to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism, as the default of one task per path costs more than the listing."""
    return default_settings(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset. That one gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="threatsift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file:{temp_dir}")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder.

    An application's scratch paths share one parent folder, which can be deleted after it exits.
    """
    app_folder = f"threatsift-{spark.sparkContext.applicationId}"
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{app_folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to the checkpoint folder and read it back.

    This truncates lineage, survives executor loss and gives the planner accurate size
    statistics. Filters on the `partition_by` columns benefit from partition pruning.
    """
    return materialize_to_path(
        rows, new_scratch_path(rows.sparkSession, "step"), partition_by
    )


def materialize_to_path(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like `materialize`, but write to `path`, which must not exist yet."""
    spark = rows.sparkSession
    with default_settings(spark, _MATERIALIZE_CONFIG):
        rows.write.options(**_MATERIALIZE_WRITE_OPTIONS).partitionBy(
            *partition_by
        ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like `materialize` whose output is deleted when the context exits.

    Each context gets its own scratch folder. Any result needed afterwards must be written
    elsewhere before the context exits.
    """
    folder = Location(spark, new_scratch_path(spark, "steps"))
    folder.make_folder()

    def materialize_temp(
        rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return materialize_to_path(rows, f"{folder}/{uuid.uuid4().hex}", partition_by)

    try:
        yield materialize_temp
    finally:
        folder.remove_own()
