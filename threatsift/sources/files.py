"""Read whole files into DataFrame rows and write rows out as files.

Spark's `binaryFile` source skips empty files and names that start with '_' or '.', and holds
the entire listing on the driver. This module includes those files and lists on the executors.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if

from threatsift.functions.constants import create_literal_df
from threatsift.sources.storage import Location, materialize

_LISTING_SCHEMA = (
    "path string, size_bytes bigint, modified_ns bigint, is_folder boolean"
)
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.inflight")

# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 64 << 10
_BYTES_PER_TASK = 128 << 20

_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in a folder as `path`, `size_bytes` and `modified_ns`.

    Paths are relative to the folder. The listing is materialized, so a retried task sees the
    same files.
    """
    root_uri = str(Location(spark, folder))
    entries = create_literal_df(
        spark, [{"path": "", "is_folder": True}], _LISTING_SCHEMA
    )
    entries = entries.mapInArrow(
        _make_listing_fn(root_uri, recursive=False), _LISTING_SCHEMA
    )
    # Distribute the first two directory levels across tasks, then list the rest recursively.
    for recursive in (False, True):
        entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
        entries = entries.mapInArrow(
            _make_listing_fn(root_uri, recursive), _LISTING_SCHEMA
        )
    return materialize(entries.filter(~col("is_folder")).drop("is_folder"))


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add a `content` column to the output of `list_files`. Path filters apply before reading."""
    root_uri = str(Location(listing.sparkSession, folder))

    @arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        fs, base_path = resolve_filesystem(root_uri)
        return pa.array(
            [_read(fs, f"{base_path}/{p}") for p in paths.to_pylist()], pa.binary()
        )

    return repartition_by_read_size(listing, col("size_bytes")).withColumn(
        "content", read_contents("path")
    )


def repartition_by_read_size(df: DataFrame, size_bytes: Column) -> DataFrame:
    """Repartition to limit the bytes read per task, where each row is a read of `size_bytes`."""
    total_cost_bytes = df.agg(F.sum(size_bytes + _OPEN_COST_BYTES)).first()[0] or 0
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        total_cost_bytes // _BYTES_PER_TASK,
    )
    return df.repartition(num_partitions, *df.columns)


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's `content` to its `path` inside the folder; returns how many were new.

    An existing file is never touched, and a file gets its name only when it is complete. So the
    job can be repeated, or lose executors, without harm.
    """
    location = Location(files.sparkSession, folder)
    location.make_folder()
    root_uri = str(location)

    @arrow_udf("boolean")
    def write_contents(paths: pa.Array, contents: pa.Array) -> pa.Array:
        fs, base_path = resolve_filesystem(root_uri)
        pairs = zip(paths.to_pylist(), contents.to_pylist())
        return pa.array(
            [write_file_if_absent(fs, base_path, *pair) for pair in pairs], pa.bool_()
        )

    write_results = files.select(
        write_contents("path", col("content").cast("binary")).alias("is_new")
    )
    return write_results.agg(count_if("is_new")).first()[0]


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI. Usable on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def write_file_if_absent(
    fs: arrow_fs.FileSystem, base_path: str, path: str, content: bytes
) -> bool:
    """Write one file as `write_files` does and return whether it was created. Usable on executors."""
    if any(segment in ("", ".", "..") for segment in path.split("/")):
        raise ValueError(f"{path!r} doesn't name a file inside the folder")
    target_path = f"{base_path}/{path}"
    if fs.get_file_info(target_path).type != arrow_fs.FileType.NotFound:
        return False
    parent = posixpath.dirname(target_path)
    fs.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.inflight"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, target_path)
    return True


def _make_listing_fn(root_uri: str, recursive: bool):
    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(root_uri)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            for path in batch.filter(batch["is_folder"])["path"].to_pylist():
                for entries in batched(
                    _iter_folder_entries(fs, base_path, path, recursive),
                    _ENTRIES_PER_BATCH,
                ):
                    yield pa.record_batch(list(zip(*entries)), schema=batch.schema)

    return expand_folders


def _iter_folder_entries(
    fs: arrow_fs.FileSystem, base_path: str, path: str, recursive: bool
) -> Iterator[tuple]:
    """Yield a folder's entries. Locally mounted folders are listed lazily, other stores eagerly."""
    if isinstance(fs, arrow_fs.LocalFileSystem):
        infos = map(
            fs.get_file_info, _iter_mounted_paths(f"{base_path}/{path}", recursive)
        )
    else:
        infos = fs.get_file_info(
            arrow_fs.FileSelector(f"{base_path}/{path}", recursive=recursive)
        )
    for info in infos:
        if not _TEMP_FILE_PATTERN.fullmatch(info.base_name):
            relative_path = info.path[len(base_path) :].lstrip("/")
            yield relative_path, info.size, info.mtime_ns or 0, not info.is_file


def _iter_mounted_paths(folder: str, recursive: bool) -> Iterator[str]:
    with os.scandir(folder) as entries:
        for entry in entries:
            yield entry.path
            if recursive and entry.is_dir():
                yield from _iter_mounted_paths(entry.path, recursive)


def _read(fs: arrow_fs.FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()
