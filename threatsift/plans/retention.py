"""Retention: purge benign items not delivered since a cutoff. Flagged items are never deleted."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from threatsift.operators.classify import is_flagged
from threatsift.operators.merge import insert_new
from threatsift.operators.skew import broadcast_if_small
from threatsift.sources.storage import temporary_steps
from threatsift.sources.tables import Table

log = logging.getLogger(__name__)

# Includes `last_seen` so that an item that is redelivered and purged again gets a new log entry.
PURGE_LOG_KEY = ("source", "item_key", "last_seen")


@dataclass(frozen=True)
class RetentionTarget:
    """The item and result tables of one source, both keyed by the single column `key`.

    `deliveries` holds that key and `received_at` for every delivered item, including duplicates.
    """

    source: str
    key: str
    items: Table
    results: Table
    deliveries: DataFrame

    def inventory(self) -> DataFrame:
        """Return `source`, `item_key`, `category` and `last_seen` for every classified item."""
        last_seen = self.deliveries.groupBy(self.key).agg(
            F.max("received_at").alias("last_seen")
        )
        return (
            self.results.read()
            .join(last_seen, self.key, "left")
            .withColumns({"source": lit(self.source), "item_key": col(self.key)})
            .select("source", "item_key", "category", "last_seen")
        )


def purge_expired_items(
    target: RetentionTarget, cutoff: Column, purge_log: Table
) -> list[str]:
    """Delete benign items last seen before the `cutoff` timestamp and record them in `purge_log`.

    The log is written first and the results table last, so a retry after a failure at any point
    finds the same items. Superseded files written by this process are removed. Returns the
    folders from earlier runs that may still contain deleted items; their owner must remove them.
    """
    tables = (target.items, target.results)
    with temporary_steps(purge_log.spark) as checkpoint:
        expired = checkpoint(
            target.inventory().filter(~is_flagged() & (col("last_seen") < cutoff))
        )
        insert_new(purge_log, expired)
        if not expired.isEmpty():
            expired_keys = broadcast_if_small(
                expired.select(col("item_key").alias(target.key))
            )
            for table in tables:
                df = table.read()
                table.overwrite(
                    df.join(expired_keys, target.key, "left_anti").select(*df.columns)
                )
    if stale_folders := [
        folder for table in tables for folder in table.remove_superseded()
    ]:
        log.warning(
            "to finish the purge, remove these folders: %s", ", ".join(stale_folders)
        )
    return stale_folders
