"""Load articles into the text table, deduplicated by content."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    lit,
    when,
)

from threatsift.functions.hashing import content_hash, row_hash
from threatsift.functions.text import folder_key
from threatsift.operators.merge import insert_new
from threatsift.operators.ranking import first_per_key
from threatsift.schemas import ARTICLE_FIELDS
from threatsift.session import cached
from threatsift.sources import csv
from threatsift.sources.deliveries import iter_deliveries
from threatsift.sources.tables import Table

log = logging.getLogger(__name__)

# Deduplication keeps the first article in this sort order.
ARRIVAL_ORDER = ("batch_no", "article_id")

# Raw dates can be long free text, so the text table is partitioned by their hash.
TEXT_LAYOUT = {"key": ["row_hash"], "partition_by": ["date_hash"]}

# Identifies a record by its source file and position.
QUARANTINE_KEY = ("file_id", "filename", "record_no")


@dataclass(frozen=True)
class LoadCounts:
    """Counts of valid records received, new records inserted and bad records rejected by a load."""

    received: int
    inserted: int
    refused: int = 0

    @property
    def duplicates(self) -> int:
        return self.received - self.inserted

    def __str__(self) -> str:
        return f"{self.inserted} new, {self.duplicates} duplicates removed"


def with_hashes(articles: DataFrame) -> DataFrame:
    """Add the text table's key, `row_hash`, and its partition column, `date_hash`."""
    return articles.withColumns(
        {"row_hash": row_hash(*ARTICLE_FIELDS), "date_hash": content_hash("date")}
    )


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate articles by `row_hash`, keeping the first to arrive."""
    hashed = articles.withColumn("row_hash", row_hash(*ARTICLE_FIELDS))
    deduplicated = first_per_key(hashed, ["row_hash"], ARRIVAL_ORDER)
    return deduplicated.withColumn("date_hash", content_hash("date"))


def merge_deliveries(articles: DataFrame, text: Table) -> dict[int, LoadCounts]:
    """Insert each delivery's new articles into the text table, creating the table if needed.

    Existing rows are never updated, so reloading a delivery is idempotent.
    """
    counts_by_batch = {}
    for delivery in iter_deliveries(articles):
        load_counts = LoadCounts(
            delivery.size, insert_new(text, deduplicate_articles(delivery.rows))
        )
        log.info("delivery %d: %s", delivery.batch_no, load_counts)
        counts_by_batch[delivery.batch_no] = load_counts
    return counts_by_batch


def ingest_news_files(
    files: DataFrame, text: Table, quarantine: Table, any_header: bool = False
) -> LoadCounts:
    """Load new articles from CSV files into the text table.

    Rejected records are upserted into `quarantine`, keyed by `QUARANTINE_KEY`. On a hash collision
    the record that sorts first by value is kept, so file and record order don't matter.

    With `any_header`, files may have any columns. Extra columns are stored by name in the
    `other_fields` map, so new ones need no schema change. Records with different schemas can't
    be ordered by value, so the first to arrive is kept.
    """
    arrival_order = ["batch_no", "file_id", "record_no"]
    order_by = (
        arrival_order
        if any_header
        else [*map(asc_nulls_last, ARTICLE_FIELDS), *arrival_order]
    )
    with cached(validate_news_files(files, any_header)) as records:
        is_bad_record = _is_rejected() & ~csv.is_header()
        counts = records.agg(count_if(~_is_rejected()), count_if(is_bad_record))
        valid_count, rejected_count = counts.first()
        quarantine.upsert(refused_records(records))
        deduplicated = first_per_key(
            filter_valid_articles(records), ["row_hash"], order_by
        ).select(
            *ARTICLE_FIELDS,
            *("other_fields", "file_id", "row_hash"),
            content_hash("date").alias("date_hash"),
        )
        load_counts = LoadCounts(
            valid_count, insert_new(text, deduplicated), rejected_count
        )
    log.info("news files: %s", load_counts)
    return load_counts


def validate_news_files(files: DataFrame, any_header: bool = False) -> DataFrame:
    """Parse CSV files into the article schema, with a rejection `reason` on invalid records.

    Unless `any_header` is set, a header mismatch rejects the header and every record in the file.
    Columns are matched by exact name; if a name is duplicated, the first column is used.
    """
    reason = (
        when(col("header").isNull(), "empty_file")
        .when(~lit(any_header) & ~csv.has_header(ARTICLE_FIELDS), "other_header")
        .otherwise(col("problem"))
    )
    if "records_before" not in files.columns:
        files = files.withColumns(
            {"records_before": lit(0), "repeats_header": lit(False)}
        )
    lineage_cols = ["file_id", "filename", "batch_no"]
    records = csv.read_records(
        files.select(*lineage_cols, "records_before", "repeats_header", "content")
    )
    file_record_no = when(csv.is_header(), 0).otherwise(
        col("record_no") + col("records_before")
    )
    other_fields = csv.other_fields(ARTICLE_FIELDS) if any_header else create_map()
    return (
        records.withColumn("reason", reason)
        .filter(~csv.is_header() | (_is_rejected() & ~col("repeats_header")))
        .select(
            *lineage_cols,
            "reason",
            when(_is_rejected(), col("record")).alias("record"),
            row_hash("fields").alias("row_hash"),
            *[csv.get_field_by_name(name).alias(name) for name in ARTICLE_FIELDS],
            other_fields.cast("map<string, string>").alias("other_fields"),
            file_record_no.cast("bigint").alias("record_no"),
        )
    )


def filter_valid_articles(validated: DataFrame) -> DataFrame:
    return validated.filter(~_is_rejected()).drop("reason", "record")


def refused_records(validated: DataFrame) -> DataFrame:
    return validated.filter(_is_rejected()).select(*QUARANTINE_KEY, "reason", "record")


def with_date_key(articles: DataFrame) -> DataFrame:
    """Add `date_key`, a human-readable partition key for the text table."""
    return articles.withColumn("date_key", folder_key("date"))


def count_by_date_key(text: DataFrame) -> DataFrame:
    """Count articles and distinct raw date strings per `date_key`."""
    return text.groupBy("date_key").agg(
        count("*").alias("article_count"), count_distinct("date").alias("spellings")
    )


def describe_partitions(table: Table) -> DataFrame:
    """Return row, file and byte counts per partition for a table with one partition column."""
    snapshot = table.snapshot()
    (partition_col,) = snapshot.partition_by
    return (
        table.scan(snapshot, snapshot.parts)
        .groupBy(partition_col, "_metadata.file_path", "_metadata.file_size")
        .count()
        .groupBy(
            col(partition_col).alias("partition_value"),
            lit(partition_col).alias("partition_column"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("file_count"),
            F.sum("file_size").alias("size_bytes"),
        )
    )


def _is_rejected() -> Column:
    return col("reason").isNotNull()
