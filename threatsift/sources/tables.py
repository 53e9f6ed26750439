"""Parquet or JSON tables with atomic commits.

Each write goes to a new subfolder of `data/`, called a part. A small manifest in `commits/` then
lists the parts that make up the new table version. Readers use the latest manifest, so they
never see a failed or in-progress write, and no file is modified in place. A table supports only
one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from threatsift.sizes import MAX_BROADCAST_BYTES, MAX_BROADCAST_KEYS, leaves_cores_idle
from threatsift.sources.storage import (
    Location,
    limit_listing_parallelism,
    new_scratch_path,
)

# Identifies a write by name and version, e.g. ("delivery 3", 3). Tables skip committed
# transactions, so restarts are idempotent. Only the latest version per name is tracked.
TransactionId = tuple[str, int]

# Optional column on rows passed to `upsert`; false where the key is known to be new.
REPLACES = "replaces_stored"

_PART = "table_part"

# Parts written by this process. Only these are ever deleted.
_locally_written_parts: set[str] = set()


@dataclass(frozen=True)
class Part:
    """A completed write. `replacing` rows, whose keys total `key_bytes`, may supersede earlier rows."""

    name: str
    rows: int
    replacing: int
    key_bytes: int = 0


@dataclass(frozen=True)
class Snapshot:
    """Table metadata as of one commit. Version 0 means the table doesn't exist yet."""

    version: int = 0
    file_format: str = "parquet"
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    schema: dict | None = None
    parts: list[Part] = field(default_factory=list)
    receipts: dict[str, int] = field(default_factory=dict)

    @property
    def rows_written(self) -> int:
        """Total row count across all parts, including superseded rows."""
        return sum(part.rows for part in self.parts)


class Table:
    """A versioned table whose key, partition columns and format are fixed by the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self._known = Snapshot(0, file_format, list(key), list(partition_by))

    @classmethod
    def scratch(cls, spark: SparkSession, name: str, **layout) -> "Table":
        """Return a new scratch table under the checkpoint folder."""
        return cls(spark, new_scratch_path(spark, name), **layout)

    def snapshot(self) -> Snapshot:
        """Return the snapshot for the latest commit."""
        if (latest_version := self._latest_version()) > self._known.version:
            manifest = json.loads(self._commit_file(latest_version).read_text())
            self._known = Snapshot(
                **manifest | {"parts": [Part(**p) for p in manifest["parts"]]}
            )
        return self._known

    def exists(self) -> bool:
        return self.snapshot().version > 0

    def has_taken(self, txn_id: TransactionId | None) -> bool:
        return (
            txn_id is not None and self.snapshot().receipts.get(txn_id[0]) == txn_id[1]
        )

    def read(self, only_keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame.

        `only_keys` restricts the scan to rows with matching keys before any shuffle.
        """
        snapshot = self.snapshot()

        def scan_parts(parts: list[Part]) -> DataFrame:
            rows = self.scan(snapshot, parts)
            return (
                rows
                if only_keys is None
                else rows.join(only_keys, snapshot.key, "left_semi")
            )

        rows = scan_parts(snapshot.parts)
        if upsert_parts := [part for part in snapshot.parts[1:] if part.replacing]:
            upsert_keys = (
                scan_parts(upsert_parts).filter(REPLACES).select(*snapshot.key, _PART)
            )
            join_conditions = [rows[name] == upsert_keys[name] for name in snapshot.key]
            join_conditions.append(rows[_PART] < upsert_keys[_PART])
            within_key_limit = (
                sum(part.replacing for part in upsert_parts) <= MAX_BROADCAST_KEYS
            )
            within_byte_limit = (
                sum(part.key_bytes for part in upsert_parts) <= MAX_BROADCAST_BYTES
            )
            upsert_keys = (
                broadcast(upsert_keys)
                if within_key_limit and within_byte_limit
                else upsert_keys
            )
            rows = rows.join(upsert_keys, join_conditions, "left_anti")
        return rows.select(*StructType.fromJson(snapshot.schema).names)

    def scan(self, snapshot: Snapshot, parts: list[Part]) -> DataFrame:
        """Read the raw rows of the given parts, including superseded rows."""
        if snapshot.version == 0:
            raise FileNotFoundError(f"there is no table at {self.folder}")
        schema = (
            StructType.fromJson(snapshot.schema)
            .add(REPLACES, "boolean")
            .add(_PART, "string")
        )
        reader = self.spark.read.format(snapshot.file_format).schema(schema)
        if parts:
            reader = reader.options(basePath=f"{self.folder}/data", mode="FAILFAST")
        with limit_listing_parallelism(self.spark):
            return reader.load([self.part_folder(part.name) for part in parts])

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before its first load."""
        snapshot = self.snapshot()
        if snapshot.version == 0:
            self.commit(
                replace(snapshot, version=1, schema=schema.toNullable().jsonValue())
            )

    def overwrite(self, rows: DataFrame, txn_id: TransactionId | None = None) -> int:
        """Replace the table's data and schema, and return the number of rows written."""
        return self._change(rows.drop(REPLACES), txn_id, keep=False)

    def append(self, rows: DataFrame, txn_id: TransactionId | None = None) -> int:
        """Append rows without checking for duplicate keys, creating the table if needed."""
        return self._change(rows.drop(REPLACES), txn_id, keep=True)

    def upsert(self, rows: DataFrame, txn_id: TransactionId | None = None) -> int:
        """Insert or replace rows by key. The input must have one row per key.

        Uses merge-on-read: only the input is written, and superseded rows are filtered on read.
        """
        if not self.snapshot().key:
            raise ValueError(f"the table at {self.folder} has no key to upsert on")
        if REPLACES not in rows.columns:
            rows = rows.withColumn(REPLACES, lit(True))
        return self._change(rows, txn_id, keep=True)

    def compact(self) -> None:
        """Rewrite the table as a single part of well-sized files without changing its data."""
        rows = self.read()
        self.overwrite(rows if self.snapshot().partition_by else rows.hint("rebalance"))

    def remove_superseded(self) -> list[str]:
        """Delete unused parts written by this process, invalidating DataFrames that read them.

        Return the unused folders from earlier runs, which are left for their owner to delete.
        """
        unused = self.unused_folders()
        for folder in _locally_written_parts.intersection(unused):
            Location(self.spark, folder).remove_own()
        return [folder for folder in unused if folder not in _locally_written_parts]

    def unused_folders(self) -> list[str]:
        """List data folders not in the current snapshot. Safe to delete while no job uses the table."""
        data_folder = self.folder / "data"
        active_folders = {self.part_folder(part.name) for part in self.snapshot().parts}
        return sorted(
            {f"{data_folder}/{name}" for name in data_folder.entry_names()}
            - active_folders
        )

    def part_folder(self, name: str) -> str:
        return f"{self.folder}/data/{_PART}={name}"

    def write_part(self, rows: DataFrame, snapshot: Snapshot) -> Part:
        """Stage rows as a new part, which is invisible to readers until committed."""
        name = f"v{snapshot.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        _locally_written_parts.add(self.part_folder(name))
        if snapshot.partition_by:
            rows = _repartition_for_write(rows, snapshot.partition_by)
        is_replacement = col(REPLACES) if REPLACES in rows.columns else lit(False)
        key_size = octet_length(
            concat_ws("", *[col(c).cast("string") for c in snapshot.key])
        )
        metrics = [
            count("*").alias("rows"),
            count_if(is_replacement).alias("replacing"),
            coalesce(F.sum(when(is_replacement, key_size)), lit(0)).alias("key_bytes"),
        ]
        observation = Observation()
        (
            require_non_null(rows, snapshot.key)
            .observe(observation, *metrics)
            .write.format(snapshot.file_format)
            .partitionBy(snapshot.partition_by)
            .save(self.part_folder(name))
        )
        return Part(name, **observation.get)

    def commit(self, snapshot: Snapshot) -> None:
        """Publish the snapshot as the table's current version."""
        temp_file = self.folder / f"drafts/{uuid.uuid4().hex}.json"
        temp_file.write_text(json.dumps(asdict(snapshot)))
        if snapshot.version == 1:
            (self.folder / "commits").make_folder()
        temp_file.publish_as(self._commit_file(snapshot.version))
        self._known = snapshot

    def _commit_file(self, version: int) -> Location:
        return self.folder / f"commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on consecutive commit numbers."""
        version, step = self._known.version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _change(self, rows: DataFrame, txn_id: TransactionId | None, keep: bool) -> int:
        if self.has_taken(txn_id):
            return 0
        base_snapshot = self.snapshot()
        schema = StructType([c for c in rows.schema if c.name != REPLACES]).toNullable()
        if keep and base_snapshot.schema:
            schema = _validate_schema(schema, StructType.fromJson(base_snapshot.schema))
        part = self.write_part(rows, base_snapshot)
        new_snapshot = replace(
            base_snapshot,
            version=base_snapshot.version + 1,
            schema=schema.jsonValue(),
            parts=(base_snapshot.parts if keep else []) + ([part] if part.rows else []),
            receipts=base_snapshot.receipts | dict([txn_id] if txn_id else []),
        )
        self.commit(new_snapshot)
        return part.rows


def require_non_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add checks that fail the job at execution time if any of the columns is null."""
    checks = {
        name: coalesce(name, raise_error(f"{name} must not be null"))
        for name in columns
    }
    return rows.withColumns(checks) if checks else rows


def _repartition_for_write(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns to avoid writing many small files."""
    if leaves_cores_idle(rows):
        # File creation dominates for small inputs, so spread it across tasks.
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *columns
        )
    # Unlike repartition, rebalance splits a skewed partition across several tasks.
    return rows.hint("rebalance", *columns)


def _validate_schema(incoming: StructType, stored: StructType) -> StructType:
    def get_column_types(schema: StructType) -> dict[str, str]:
        return {column.name: column.dataType.simpleString() for column in schema}

    if get_column_types(incoming) != get_column_types(stored):
        raise ValueError(
            f"{incoming.simpleString()} doesn't fit a table of {stored.simpleString()}"
        )
    return stored
