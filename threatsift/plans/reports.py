"""Reports over classified items from any number of sources.

Each report takes `items`: one row per result, with `source`, `item` and `category`. The first
aggregation leaves only a few rows per source and category, so window partitions stay small.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from threatsift.functions.dates import fallback_day
from threatsift.functions.ratios import percentage, format_percentage
from threatsift.operators.classify import is_flagged


@dataclass(frozen=True)
class Source:
    """A labelled set of classification results. `item` names the column that identifies an item."""

    label: str
    results: DataFrame
    item: str


def union_sources(sources: Iterable[Source], keep: Sequence[str] = ()) -> DataFrame:
    """Union the items of all sources, including any extra columns listed in `keep`."""
    return reduce(
        DataFrame.unionByName,
        (
            source.results.select(
                lit(source.label).alias("source"),
                col(source.item).cast("string").alias("item"),
                "category",
                *keep,
            )
            for source in sources
        ),
    )


def union_text_and_images(
    text: DataFrame, images: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union the two result tables, labelling titles as 'Text' and file names as 'Images'."""
    return union_sources(
        [Source("Text", text, "title"), Source("Images", images, "filename")], keep
    )


def benign_total(*partition_cols: str) -> Column:
    """Sum the `row_count` of the 'Unknown' category over each window partition."""
    benign_count = when(is_flagged(), 0).otherwise(col("row_count"))
    return F.sum(benign_count).over(Window.partitionBy(*partition_cols))


def count_benign(items: DataFrame) -> DataFrame:
    """Count total and benign (unflagged) rows per source."""
    return items.groupBy("source").agg(
        count("*").alias("row_count"),
        count_if(~is_flagged()).alias("total_benign_count"),
    )


def count_threats(items: DataFrame) -> DataFrame:
    """Count distinct items per source and threat category, with the source's benign row count."""
    # Benign items only need a row count, so null them out to avoid shuffling each distinct value.
    return (
        items.groupBy("source", "category")
        .agg(
            count("*").alias("row_count"),
            count_distinct(when(is_flagged(), col("item"))).alias("category_count"),
        )
        .select(
            "source",
            "category",
            benign_total("source").alias("total_benign_count"),
            "category_count",
        )
        .filter(is_flagged())
    )


def category_ratio(items: DataFrame) -> DataFrame:
    """Return distinct flagged items per 100 benign rows, formatted like '6.2%'. May exceed 100%."""
    ratio = format_percentage(col("category_count"), col("total_benign_count"))
    return count_threats(items).withColumn("category_ratio", ratio)


def compute_unrounded_ratio(items: DataFrame) -> DataFrame:
    """Compute the same percentage as `category_ratio`, as an unrounded number."""
    ratio = percentage("category_count", "total_benign_count")
    return count_threats(items).withColumn("ratio", ratio)


def daily_counts(items: DataFrame) -> DataFrame:
    """Count non-null items per source, category and fallback day, sorted by descending count."""
    return (
        items.groupBy("source", "category", fallback_day("item").alias("day"))
        .agg(count("item").alias("num_count"))
        .orderBy(daily_report_order())
    )


def daily_report_order() -> list[Column]:
    """Return the sort expressions for the daily report."""
    return [desc("num_count"), asc("source"), asc("category"), asc_nulls_last("day")]


def get_top_daily_counts(items: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the first `top_n` rows of the daily report, with their rank in `place`."""
    rank = row_number().over(Window.orderBy(daily_report_order()))
    return daily_counts(items).limit(top_n).select(rank.alias("place"), "*")


def count_by_calendar_day(items: DataFrame) -> DataFrame:
    """Count rows per source, category and calendar `day`. Null days form their own group."""
    return items.groupBy("source", "category", "day").agg(count("*").alias("num_count"))


def latest_per_category(items: DataFrame) -> DataFrame:
    """Return the last item per source and category, using code point order as a proxy for time."""
    return items.groupBy("source", "category").agg(
        F.max("item").alias("last_file_received")
    )


def latest_by_time(items: DataFrame) -> DataFrame:
    """Return the latest item per source and category by `received_at`, then by `item_id`."""
    return (
        items.groupBy("source", "category")
        .agg(F.max(struct("received_at", "item_id", "item")).alias("latest"))
        .select(
            "source", "category", "latest.item_id", "latest.item", "latest.received_at"
        )
    )


def summarise_categories(items: DataFrame) -> DataFrame:
    """Summarise all three reports in one row per source and category, including 'Unknown'."""
    daily_stats = items.groupBy(
        "source", "category", fallback_day("item").alias("day")
    ).agg(
        count("*").alias("results"),
        count_distinct("item").alias("items"),
        F.max("item").alias("last_item"),
    )
    ratio = format_percentage(col("category_count"), benign_total("source"))
    # Each item maps to a single fallback day, so distinct counts are additive across days.
    return (
        daily_stats.groupBy("source", "category")
        .agg(
            F.sum("results").alias("row_count"),
            F.sum("items").alias("category_count"),
            count("day").alias("day_count"),
            F.max("last_item").alias("last_file_received"),
        )
        .select(
            "source",
            "category",
            "row_count",
            "category_count",
            when(is_flagged(), ratio).alias("category_ratio"),
            "day_count",
            "last_file_received",
        )
    )


def union_reports(ratio: DataFrame, daily: DataFrame, latest: DataFrame) -> DataFrame:
    """Union the reports into one schema: `report`, `source`, `category`, `day`, `num`, `detail`."""
    reports = {
        "daily": daily.withColumnRenamed("num_count", "num"),
        "ratio": ratio.withColumnsRenamed(
            {"category_count": "num", "category_ratio": "detail"}
        ),
        "latest": latest.withColumnRenamed("last_file_received", "detail"),
    }
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.withColumn("report", lit(name)) for name, df in reports.items()),
    )
    return combined.select("report", "source", "category", "day", "num", "detail")
