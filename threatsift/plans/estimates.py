"""Approximate metrics from fixed-size sketches, for when exact results need a large shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from threatsift.functions.dates import hours_since_midnight, publication_day, utc_day
from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.functions.hashing import row_hash
from threatsift.functions.ratios import percentage
from threatsift.operators.bloom import BloomFilter
from threatsift.operators.classify import Rules, classify, is_flagged
from threatsift.plans.reports import benign_total
from threatsift.schemas import ARTICLE_FIELDS
from threatsift.sources.deliveries import split_by_delivery
from threatsift.sources.storage import materialize
from threatsift.sources.tables import Table

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error below 1%.
_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error of at most about 0.1%.
_QUANTILE_SKETCH_SIZE = 2_000

# Each task builds one sketch per group. These are pre-aggregated into this many buckets before
# the final merge.
_MERGE_BUCKETS = 256


def estimate_ratio(classified: DataFrame) -> DataFrame:
    """Estimate the distinct titles per 100 benign articles for each threat category."""
    sketch = _title_sketch(when(is_flagged(), col("title")))
    distinct_titles = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        _pre_aggregate_sketches(classified, sketch, "category")
        .agg(F.sum("rows").alias("row_count"), distinct_titles.alias("category_count"))
        .select(
            "category", benign_total().alias("total_benign_count"), "category_count"
        )
        .filter(is_flagged())
        .withColumn("ratio", percentage("category_count", "total_benign_count"))
    )


def daily_summaries(classified: DataFrame) -> DataFrame:
    """Compute the article count and a title sketch for each category and arrival day.

    Summaries from separate loads can be appended to one table and merged on read.
    """
    return classified.groupBy("category", utc_day("received_at").alias("day")).agg(
        count("*").alias("article_count"), _title_sketch(col("title")).alias("titles")
    )


def estimate_rolling_headlines(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate totals over the trailing `window_days` for each category and day with articles."""
    return (
        summaries.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("category", date_add("day", "age").alias("day"))
        .agg(
            F.sum("article_count").alias("article_count"),
            hll_sketch_estimate(hll_union_agg("titles")).alias("distinct_titles"),
            bool_or(col("age") == 0).alias("has_articles"),
        )
        .filter("has_articles")
        .drop("has_articles")
    )


def find_frequent_headlines(
    articles: DataFrame, rules: Rules, min_support: float = 0.002
) -> DataFrame:
    """Find and classify frequent titles using an approximate top-k sketch.

    Returns every title that makes up at least `min_support` of the feed, and none below half of
    that. Each task keeps a fixed number of counters, and only those are shuffled. With 20 counters
    per expected title, the frequency error is less than a quarter of `min_support`.
    """
    top_k = int(2 / min_support)
    sketch = expr(f"approx_top_k_accumulate(title, {10 * top_k})")
    merged_sketch_sql = f"approx_top_k_combine(sketch, {10 * top_k})"
    titles = articles.filter(isnotnull("title")).withColumn("feed", lit("all"))
    top_titles = _pre_aggregate_sketches(titles, sketch, "feed").agg(
        expr(f"approx_top_k_estimate({merged_sketch_sql}, {top_k})").alias("top"),
        F.sum("rows").alias("total"),
    )
    frequent_titles = (
        top_titles.select("total", inline("top").alias("title", "article_count"))
        .filter(col("article_count") >= 0.75 * min_support * col("total"))
        .drop("total")
    )
    return classify(frequent_titles, "title", rules).select(
        "title", "category", "article_count"
    )


def estimate_delay_quantiles(classified: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 publication-to-arrival delay in hours for each category."""
    delay = hours_since_midnight(publication_day("date"), "received_at")
    delays = with_column_evaluated_once(
        classified, "delay", delay.cast("double")
    ).dropna(subset="delay")
    sketch = kll_sketch_agg_double("delay", _QUANTILE_SKETCH_SIZE)
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = [
        kll_sketch_get_quantile_double(merged_sketch, lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in (50, 90, 99)
    ]
    article_count = F.sum("rows").alias("article_count")
    return _pre_aggregate_sketches(delays, sketch, "category").agg(
        article_count, *quantiles
    )


def flag_possible_duplicates(articles: DataFrame, bloom_table: Table) -> DataFrame:
    """Flag possible duplicate content in each delivery using a persisted Bloom filter.

    Content that is definitely new can skip the merge lookup. Each delivery is checked against
    the filter only, then added to it.
    """
    hashes = articles.select("batch_no", row_hash(*ARTICLE_FIELDS).alias("row_hash"))
    bloom_filter = BloomFilter(bloom_table)
    results = []
    for delivery in split_by_delivery(
        materialize(hashes.distinct(), partition_by=["batch_no"])
    ):
        results.append(materialize(bloom_filter.screen(delivery.rows, "row_hash")))
        bloom_filter.add(delivery.rows, "row_hash", delivery.size, delivery.receipt)
    return reduce(DataFrame.unionByName, results)


def _pre_aggregate_sketches(df: DataFrame, sketch: Column, key: str) -> GroupedData:
    """Aggregate a sketch and row count per key and bucket, then group by key for the final merge."""
    bucketed = df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        key, "lane"
    )
    return bucketed.agg(sketch.alias("sketch"), count("*").alias("rows")).groupBy(key)


def _title_sketch(title: Column) -> Column:
    # Hash the title first, because the HLL sketch ignores empty strings.
    return hll_sketch_agg(when(title.isNotNull(), xxhash64(title)), _SKETCH_BITS)
