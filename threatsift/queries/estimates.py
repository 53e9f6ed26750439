"""Approximate queries backed by data sketches."""

from pyspark.sql import DataFrame, SparkSession

from threatsift.operators import bloom
from threatsift.plans import estimates
from threatsift.queries.archive import Archive
from threatsift.sources.tables import Table


def approx_category_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw articles' threat-to-benign ratio from approximate distinct title counts."""
    return estimates.estimate_ratio(Archive(spark, data_dir).classified_articles())


def approx_rolling_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct headlines per category over trailing weeks from stored daily sketches."""
    sketch_table = Table.scratch(spark, "daily_summaries")
    sketch_table.overwrite(
        estimates.daily_summaries(Archive(spark, data_dir).classified_articles())
    )
    return estimates.estimate_rolling_headlines(sketch_table.read())


def approx_frequent_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter headlines with their categories and estimated counts."""
    archive = Archive(spark, data_dir)
    return estimates.find_frequent_headlines(archive.articles, archive.rules)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the publication-to-arrival delay, in hours, per category."""
    return estimates.estimate_delay_quantiles(
        Archive(spark, data_dir).classified_articles()
    )


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each delivery's possible duplicates of earlier content using a stored Bloom filter."""
    bloom_table = Table.scratch(spark, "seen_filter", key=bloom.KEY_COLUMNS)
    return estimates.flag_possible_duplicates(
        Archive(spark, data_dir).articles, bloom_table
    )
