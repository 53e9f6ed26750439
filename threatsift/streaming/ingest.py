"""Streaming ingestion of articles and files into the text and result tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threatsift.operators.classify import Rules
from threatsift.operators.extract import Extractor
from threatsift.operators.merge import filter_new_or_changed_rows, stored
from threatsift.plans.articles import (
    ARRIVAL_ORDER,
    filter_valid_articles,
    validate_news_files,
    deduplicate_articles,
    refused_records,
)
from threatsift.plans.enrichment import classify_files, classify_titles
from threatsift.plans.images import get_latest_images
from threatsift.session import cached
from threatsift.sources.deliveries import read_news
from threatsift.sources.tables import TransactionId, Table
from threatsift.streaming.runner import StreamRunner

IMAGE_COLUMNS = ("filename", "batch_no", "image_id", "imagebytes")

_NEWS_RESULTS_SCHEMA = "file_id bigint, row_hash string, title string, category string"


def ingest_articles(
    runner: StreamRunner, articles: DataFrame, text: Table
) -> StreamingQuery:
    """Upsert articles into the text table, deduplicating by content across all micro-batches."""

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        deduplicated = deduplicate_articles(batch_df)
        text.upsert(
            filter_new_or_changed_rows(text, deduplicated, precedes_stored_article()),
            txn_id,
        )

    return runner.start(articles, process_batch)


def enrich_news_files(
    runner: StreamRunner,
    arrivals: DataFrame,
    landing: str,
    rules: Rules,
    results: Table,
    quarantine: Table,
) -> StreamingQuery:
    """Validate, classify and store the records of each new CSV file in `landing` exactly once.

    `arrivals` comes from `read_arrivals_stream`. Files are loaded with the batch reader, so empty
    files are quarantined and large files are split across tasks.
    """

    def classify_valid_articles(validated: DataFrame) -> DataFrame:
        articles = classify_titles(filter_valid_articles(validated), rules)
        return articles.select("file_id", "row_hash", "title", "category")

    def process_batch(listing: DataFrame, txn_id: TransactionId) -> None:
        # Rebalance so that many small CSV files don't produce many small output files.
        with cached(validate_news_files(read_news(listing, landing))) as validated:
            quarantine.append(refused_records(validated).hint("rebalance"), txn_id)
            results.append(classify_valid_articles(validated).hint("rebalance"), txn_id)

    results.create_if_missing(StructType.fromDDL(_NEWS_RESULTS_SCHEMA))
    return runner.start(arrivals, process_batch)


def enrich_images(
    runner: StreamRunner,
    files: DataFrame,
    rules: Rules,
    extractor: Extractor,
    results: Table,
) -> StreamingQuery:
    """Classify the latest delivered file for each filename and upsert the result.

    Text is only extracted from files that are new or supersede a stored result.
    """

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        updates = filter_new_or_changed_rows(
            results, get_latest_images(batch_df), follows_stored_image()
        )
        results.upsert(
            classify_files(updates, rules, extractor).drop("text", "keyword"), txn_id
        )

    return runner.start(files.select(*IMAGE_COLUMNS), process_batch)


def precedes_stored_article() -> Column:
    """Check whether an out-of-order article was delivered before its stored duplicate."""
    return struct(*ARRIVAL_ORDER) < _stored_values(ARRIVAL_ORDER)


def follows_stored_image() -> Column:
    """Check whether a file was delivered after the stored file with the same name."""
    order_columns = ("batch_no", "image_id")
    return struct(*order_columns) > _stored_values(order_columns)


def _stored_values(columns: Sequence[str]) -> Column:
    return struct(*[stored(name).alias(name) for name in columns])
