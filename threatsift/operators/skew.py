"""Join and repartitioning helpers that mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from threatsift.sizes import MAX_BROADCAST_BYTES, estimate_size_bytes, leaves_cores_idle


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, whose join key may be skewed, to a lookup table with one row per key.

    The table is broadcast if it is known to be small. Otherwise `rows` is salted across all
    shuffle partitions by `salt_by`, a column that varies within a key. Table rows are replicated
    only for the salts that occur, so rare keys add no overhead. Salting scans `rows` twice.
    """
    key = list(key)
    if estimate_size_bytes(table) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), key, how)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated = salted.select(*key, "salt").distinct().join(table, key)
    return salted.join(replicated, [*key, "salt"], how).drop("salt")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to one side of a join if it is known to be small."""
    return (
        broadcast(table) if estimate_size_bytes(table) <= MAX_BROADCAST_BYTES else table
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input is already split by its files and is returned unchanged to avoid a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism) if leaves_cores_idle(rows) else rows
