"""Reporting queries for articles and images, and the end-to-end workflow that feeds them."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threatsift.functions.dates import publication_day, utc_day
from threatsift.operators.classify import classify
from threatsift.plans import reports
from threatsift.plans.workflow import Warehouse, Workflow, run_reports
from threatsift.queries.archive import Archive
from threatsift.queries.shared_sql import CLASSIFIED_SQL, build_classification_sql
from threatsift.session import run_concurrently
from threatsift.sources.storage import new_scratch_path


def category_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct flagged items per 100 benign items, by source and threat category."""
    return reports.category_ratio(_get_report_items(Archive(spark, data_dir)))


def benign_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results and benign items per source, including sources with no threats."""
    return reports.count_benign(_get_report_items(Archive(spark, data_dir)))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by source, category and synthetic day, ordered by count descending."""
    return reports.daily_counts(_get_report_items(Archive(spark, data_dir)))


def daily_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rows of the daily report by count."""
    return reports.get_top_daily_counts(_get_report_items(Archive(spark, data_dir)))


def latest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicographically last item per source and category."""
    return reports.latest_per_category(_get_report_items(Archive(spark, data_dir)))


def calendar_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by calendar day: publication date for articles, received date for images."""
    archive = Archive(spark, data_dir)
    text_df = archive.text_results().withColumn("day", publication_day("date"))
    images_df = archive.image_results().withColumn("day", utc_day("received_at"))
    return reports.count_by_calendar_day(
        reports.union_text_and_images(text_df, images_df, keep=["day"])
    )


def latest_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received item per source and category."""
    archive = Archive(spark, data_dir)
    text_df = archive.text_results().withColumn("item_id", col("article_id"))
    images_df = archive.image_results().withColumn("item_id", col("image_id"))
    items_df = reports.union_text_and_images(
        text_df, images_df, keep=["item_id", "received_at"]
    )
    return reports.latest_by_time(items_df)


def multi_source_ratio(
    spark: SparkSession, data_dir: str, sources: Sequence[reports.Source] | None = None
) -> DataFrame:
    """Compute threat-to-benign ratios for `sources` (default: articles, documents and chats)."""
    if sources is None:
        archive = Archive(spark, data_dir)
        documents_df = classify(
            archive.documents, "text", archive.rules, long_text=True
        )
        chats_df = classify(
            archive.conversations, "text", archive.rules, long_text=True
        )
        sources = [
            reports.Source("Text", archive.classified_articles(), item="title"),
            reports.Source("Documents", documents_df, item="doc_id"),
            reports.Source("Chats", chats_df, item="conv_id"),
        ]
    return reports.compute_unrounded_ratio(reports.union_sources(sources))


MULTI_SOURCE_RATIO_SQL = f"""
WITH {CLASSIFIED_SQL},
items AS (
    SELECT 'Text' AS source, title AS item, category FROM classified
    UNION ALL
    SELECT 'Documents', doc_id::VARCHAR, category FROM {build_classification_sql("documents", "text")}
    UNION ALL
    SELECT 'Chats', conv_id::VARCHAR, category FROM {build_classification_sql("conversations", "text")}),
benign AS (
    SELECT source, count(*) FILTER (category = 'Unknown') AS total_benign_count
    FROM items GROUP BY source)
SELECT source, category, total_benign_count, count(DISTINCT item) AS category_count,
    100 * category_count / nullif(total_benign_count, 0) AS ratio
FROM items JOIN benign USING (source) WHERE category <> 'Unknown'
GROUP BY source, category, total_benign_count
"""


def analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both result tables, then generate and log all three reports from them."""
    archive = Archive(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    warehouse = Warehouse(spark, warehouse_dir)
    text_df = archive.text_results().select("title", "category", "row_hash")
    images_df = archive.image_results().select("filename", "category")
    run_concurrently(
        spark,
        lambda: warehouse.text_results.overwrite(text_df),
        lambda: warehouse.image_results.overwrite(images_df),
    )
    return run_reports(spark, warehouse_dir)


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the raw files and summarise the results by source and category."""
    input_dir = Archive(spark, data_dir).unpack(new_scratch_path(spark, "input"))
    workflow = Workflow(spark, input_dir, new_scratch_path(spark, "warehouse"))
    workflow.run()
    return reports.summarise_categories(workflow.warehouse.items())


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of a report-only run that fails on missing inputs, followed by a full run."""
    input_dir = Archive(spark, data_dir).unpack(new_scratch_path(spark, "input"))
    workflow = Workflow(spark, input_dir, new_scratch_path(spark, "warehouse"))
    with suppress(FileNotFoundError):
        workflow.run(stages=["report"])
    workflow.run()
    return workflow.warehouse.run_log.read().drop("started_at", "ended_at")


def _get_report_items(archive: Archive) -> DataFrame:
    return reports.union_text_and_images(
        archive.text_results(), archive.image_results()
    )
