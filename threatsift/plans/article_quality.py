"""Pre-load quality checks for articles: duplicates, hash collisions, dates and column profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnull,
    length,
    lit,
    unhex,
    when,
)

from threatsift.functions.dates import detect_date_format, publication_day, utc_day
from threatsift.functions.hashing import compact_key, field_lengths, row_hash
from threatsift.functions.text import is_blank
from threatsift.schemas import ARTICLE_FIELDS


def count_duplicates(articles: DataFrame) -> DataFrame:
    """Count in-batch duplicates, already stored articles and new articles for each delivery."""
    batch_counts = articles.groupBy(
        unhex(row_hash(*ARTICLE_FIELDS)).alias("content"), "batch_no"
    ).count()
    # Duplicates cannot skew this window: each content hash has only one row per delivery.
    is_first = col("batch_no") == F.min("batch_no").over(Window.partitionBy("content"))
    return (
        batch_counts.withColumn("is_first", is_first)
        .groupBy("batch_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("repeats_removed"),
            count_if(~col("is_first")).alias("already_stored"),
            count_if("is_first").alias("inserted"),
        )
    )


def find_hash_collisions(articles: DataFrame) -> DataFrame:
    """Find row hashes shared by different articles, of which only one would be loaded.

    Collisions occur because the hash skips nulls and the '||' separator may appear in a field.
    """
    return (
        articles.groupBy(
            row_hash(*ARTICLE_FIELDS).alias("row_hash"),
            field_lengths(*ARTICLE_FIELDS).alias("variant"),
        )
        .agg(count("*").alias("copies"), F.min("article_id").alias("first_id"))
        .groupBy("row_hash")
        .agg(
            count("*").alias("variants"),
            F.sum("copies").alias("row_count"),
            F.min("first_id").alias("first_article_id"),
        )
        .filter(col("variants") > 1)
    )


def audit_dates(articles: DataFrame) -> DataFrame:
    """Count date issues that exclude articles from daily reports, by delivery and date format.

    `undated` counts articles with no parseable date and `postdated` those dated after arrival.
    `partitions` counts distinct raw values, each of which creates a text table partition.
    """
    # Pre-aggregate so each date is parsed once per arrival day rather than once per article.
    date_counts = articles.groupBy(
        "batch_no", "date", utc_day("received_at").alias("arrived")
    ).count()
    days_late = col("days_late")
    return (
        date_counts.withColumn(
            "days_late", datediff("arrived", publication_day("date"))
        )
        .groupBy("batch_no", detect_date_format("date").alias("spelling"))
        .agg(
            F.sum("count").alias("article_count"),
            count_distinct(array("date")).alias("partitions"),
            F.sum(when(days_late.isNull(), col("count")).otherwise(0)).alias("undated"),
            F.sum(when(days_late < 0, col("count")).otherwise(0)).alias("postdated"),
            F.max(days_late).alias("max_days_late"),
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns: null, blank and distinct counts, max length and top value frequency.

    Null counts as a value. All columns are profiled in one scan, and values are hashed before
    the shuffle.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy(
            "column_name",
            compact_key("value").alias("digest"),
            is_blank("value").alias("blank"),
            length("value").alias("length"),
        )
        .count()
    )
    # Add a zero-count row per column so that an empty table is still profiled.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    occurrences = col("count")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(when(isnull("digest"), occurrences).otherwise(0)).alias("null_count"),
            F.sum(when(col("blank"), occurrences).otherwise(0)).alias("blank_count"),
            count_if(occurrences > 0).alias("distinct_count"),
            F.max("length").alias("max_length"),
            F.max(occurrences).alias("top_count"),
        )
    )
