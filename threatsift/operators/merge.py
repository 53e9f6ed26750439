"""Merge source rows into a target table on its key.

The source must have one row per key. A merge reads only the target columns it needs and writes
only the affected rows. Merges are atomic: a failure leaves the table unchanged.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, when

from threatsift.sizes import MAX_BROADCAST_KEYS
from threatsift.sources.storage import materialize
from threatsift.sources.tables import REPLACES, TransactionId, Table

# At or above this target size, it is worth checking whether the source keys can be broadcast.
LARGE_TABLE_ROWS = 20_000_000

_STORED = "stored__"


def stored(name: str) -> Column:
    """Reference a target column in a merge expression. Source columns use the unprefixed name."""
    return col(_STORED + name)


def filter_new_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Return the rows whose key is not yet in the table."""
    if not table.exists():
        return rows
    return rows.join(
        read_candidate_matches(table, rows), table.snapshot().key, "left_anti"
    )


def join_stored_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Left-join the rows to their `stored` values and flag matches in the `REPLACES` column."""
    key_cols = table.snapshot().key
    target_df = read_candidate_matches(table, rows)
    stored_cols = [col(name).alias(_STORED + name) for name in target_df.columns]
    lookup_df = target_df.select(*key_cols, *stored_cols, lit(True).alias(REPLACES))
    return rows.join(lookup_df, key_cols, "left").withColumn(
        REPLACES, isnotnull(REPLACES)
    )


def filter_new_or_changed_rows(
    table: Table, rows: DataFrame, is_changed: Column
) -> DataFrame:
    """Return the rows that have a new key or satisfy `is_changed` against the `stored` row.

    Adds the `REPLACES` column, which reduces the cost of reading the table after an upsert.
    """
    if not table.exists():
        return rows.withColumn(REPLACES, lit(False))
    changes_df = join_stored_rows(table, rows).filter(~col(REPLACES) | is_changed)
    return changes_df.select(*rows.columns, REPLACES)


def insert_new(
    table: Table, rows: DataFrame, receipt: TransactionId | None = None
) -> int:
    """Insert rows with new keys, leaving existing rows unchanged. Return the number inserted."""
    return table.append(filter_new_rows(table, rows), receipt)


def merge(
    table: Table,
    rows: DataFrame,
    update: Mapping[str, Column],
    receipt: TransactionId | None = None,
) -> int:
    """Upsert rows: insert those with new keys, and set only the columns in `update` on matches.

    To overwrite every column of matched rows, use `Table.upsert`, which skips the lookup.
    """
    if not table.exists():
        return table.upsert(rows, receipt)
    key_cols = table.snapshot().key
    merged_cols = {
        name: when(col(REPLACES), update.get(name, stored(name))).otherwise(col(name))
        for name in rows.columns
        if name not in key_cols
    }
    changes_df = (
        join_stored_rows(table, rows)
        .withColumns(merged_cols)
        .select(*rows.columns, REPLACES)
    )
    return table.upsert(changes_df, receipt)


def read_candidate_matches(table: Table, rows: DataFrame) -> DataFrame:
    """Read the target rows that may match the source rows.

    For a small source and a large target, broadcast the source keys to filter the scan and avoid
    shuffling the table. For larger sources, both sides are shuffled on the join key.
    """
    snapshot = table.snapshot()
    if snapshot.rows_written >= LARGE_TABLE_ROWS:
        keys_df = materialize(rows.select(*snapshot.key).distinct())
        if keys_df.count() <= MAX_BROADCAST_KEYS:
            return table.read(only_keys=broadcast(keys_df))
    return table.read()
