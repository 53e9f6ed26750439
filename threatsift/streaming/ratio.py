"""Incrementally maintain the threat-to-benign report from the article and image streams.

Each micro-batch updates three layers of tables: results, per-item counts and the report. Changed
rows record their previous values and the `increment` that changed them. The next layer
aggregates only those deltas, so history is never reaggregated, and a job that stopped between
two layers computes the same deltas on restart.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from threatsift.functions.hashing import row_hash
from threatsift.functions.ratios import format_percentage
from threatsift.operators.classify import Rules, is_flagged
from threatsift.operators.extract import Extractor
from threatsift.operators.merge import join_stored_rows, merge, stored
from threatsift.operators.ranking import first_per_key
from threatsift.plans.articles import ARRIVAL_ORDER
from threatsift.plans.enrichment import classify_files, classify_titles
from threatsift.plans.images import get_latest_images
from threatsift.plans.reports import benign_total, union_text_and_images
from threatsift.schemas import ARTICLE_FIELDS
from threatsift.session import cached, run_concurrently
from threatsift.sources.tables import REPLACES, TransactionId, Table
from threatsift.streaming.ingest import (
    IMAGE_COLUMNS,
    follows_stored_image,
    precedes_stored_article,
)
from threatsift.streaming.runner import StreamRunner


@dataclass(frozen=True)
class RatioTables:
    """The report table and its upstream tables."""

    text_results: Table
    image_results: Table
    item_counts: Table
    report: Table

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "RatioTables":
        return cls(
            Table(spark, f"{folder}/text_results", key=["row_hash"]),
            Table(spark, f"{folder}/image_results", key=["filename"]),
            Table(spark, f"{folder}/item_counts", key=["source", "category", "item"]),
            Table(spark, f"{folder}/report"),
        )

    def threat_ratios(self) -> DataFrame:
        """Read the report, excluding the 'Unknown' category."""
        return self.report.read().filter(is_flagged()).drop("row_count")


def maintain_ratio_report(
    runner: StreamRunner,
    articles: DataFrame,
    files: DataFrame,
    rules: Rules,
    extractor: Extractor,
    tables: RatioTables,
) -> StreamingQuery:
    """Maintain the report from the earliest article per content hash and latest file per filename.

    A replaced image is subtracted from its previous category. Both sources are unioned into one
    stream, so every table has a single writer.
    """
    titles = articles.select(
        row_hash(*ARTICLE_FIELDS).alias("row_hash"), "title", *ARRIVAL_ORDER
    )

    def merge_titles(batch_df: DataFrame, txn_id: TransactionId) -> None:
        results = tables.text_results
        earliest = first_per_key(
            batch_df.select(*titles.columns), ["row_hash"], ARRIVAL_ORDER
        )
        updates = _select_rows_to_upsert(
            results, earliest, "title", precedes_stored_article(), txn_id
        )
        results.upsert(classify_titles(updates, rules).drop("keyword"), txn_id)

    def merge_images(batch_df: DataFrame, txn_id: TransactionId) -> None:
        results = tables.image_results
        latest = get_latest_images(batch_df.select(*IMAGE_COLUMNS))
        updates = _select_rows_to_upsert(
            results, latest, "filename", follows_stored_image(), txn_id
        )
        results.upsert(
            classify_files(updates, rules, extractor).drop("text", "keyword"), txn_id
        )

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        is_image = isnotnull("image_id")
        with cached(batch_df):
            run_concurrently(
                tables.report.spark,
                lambda: merge_titles(batch_df.filter(~is_image), txn_id),
                lambda: merge_images(batch_df.filter(is_image), txn_id),
            )
        _update_item_counts(tables, txn_id)
        _update_report(tables, txn_id)

    combined_stream = titles.unionByName(
        files.select(*IMAGE_COLUMNS), allowMissingColumns=True
    )
    return runner.start(combined_stream, process_batch)


def _transaction_version(txn_id: TransactionId) -> Column:
    return lit(txn_id[1]).cast("bigint")


def _read_changed_rows(table: Table, txn_id: TransactionId) -> DataFrame:
    return table.read().filter(col("increment") == _transaction_version(txn_id))


def _select_rows_to_upsert(
    results: Table,
    df: DataFrame,
    item_column: str,
    update_condition: Column,
    txn_id: TransactionId,
) -> DataFrame:
    """Return rows that are new or meet `update_condition`, with the stored result as `previous`."""
    df = df.withColumn("increment", _transaction_version(txn_id))
    if not results.exists():
        null_struct = lit(None).cast("struct<category: string, item: string>")
        return df.withColumn("previous", null_struct)
    previous = struct(
        stored("category").alias("category"), stored(item_column).alias("item")
    )
    return (
        join_stored_rows(results, df)
        .filter(~col(REPLACES) | update_condition)
        .select(*df.columns, REPLACES, when(col(REPLACES), previous).alias("previous"))
    )


def _update_item_counts(tables: RatioTables, txn_id: TransactionId) -> None:
    """Update the result count per flagged item. Benign items are grouped into one row per source."""
    changed_results = union_text_and_images(
        _read_changed_rows(tables.text_results, txn_id),
        _read_changed_rows(tables.image_results, txn_id),
        keep=["previous"],
    )
    addition = struct("category", "item", lit(1).alias("step"))
    retraction = col("previous").withField("step", lit(-1))
    deltas = (
        changed_results.select(
            "source", inline(array_compact(array(addition, retraction)))
        )
        .withColumn("item", when(is_flagged(), col("item")).otherwise(""))
        .groupBy("source", "category", "item")
        .agg(F.sum("step").alias("results"))
        .withColumns(
            {"before": lit(0).cast("bigint"), "increment": _transaction_version(txn_id)}
        )
    )
    update_exprs = {
        "results": stored("results") + col("results"),
        "before": stored("results"),
        "increment": col("increment"),
    }
    merge(tables.item_counts, deltas, update_exprs, txn_id)


def _update_report(tables: RatioTables, txn_id: TransactionId) -> None:
    new_count = col("results")
    old_count = col("before")
    deltas = _read_changed_rows(tables.item_counts, txn_id).select(
        "source",
        "category",
        (new_count - old_count).alias("row_count"),
        ((new_count > 0).cast("bigint") - (old_count > 0).cast("bigint")).alias(
            "category_count"
        ),
    )
    if tables.report.exists():
        deltas = deltas.unionByName(tables.report.read().select(*deltas.columns))
    totals = (
        deltas.groupBy("source", "category")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("category_count").alias("category_count"),
        )
        .filter(col("row_count") > 0)
        .withColumn("total_benign_count", benign_total("source"))
    )
    distinct_item_count = when(is_flagged(), col("category_count"))
    report = totals.select(
        "source",
        "category",
        "row_count",
        "total_benign_count",
        distinct_item_count.alias("category_count"),
        format_percentage(distinct_item_count, col("total_benign_count")).alias(
            "category_ratio"
        ),
    )
    tables.report.overwrite(report, txn_id)
