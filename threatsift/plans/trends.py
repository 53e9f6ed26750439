"""Threat trends by time, subject and source. Inputs must already be classified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count_distinct,
    date_add,
    desc,
    explode,
    get,
    grouping,
    isnotnull,
    lit,
    lower,
    map_from_entries,
    nullif,
    struct,
    trim,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from threatsift.functions.constants import typed_literal
from threatsift.functions.dates import MICROS_PER_DAY, utc_day, week_start
from threatsift.functions.ratios import percentage, two_proportion_z_score
from threatsift.operators.bags import EMPTY_WORD, count_words
from threatsift.operators.classify import UNKNOWN, is_flagged
from threatsift.operators.ranking import top_n_per_key
from threatsift.operators.skew import skew_safe_join
from threatsift.operators.time_range import match_events_in_range
from threatsift.sources.storage import materialize

_DAYS_PER_WEEK = 7


def threat_spikes(
    articles: DataFrame, min_count: int = 3, factor: int = 2
) -> DataFrame:
    """Find days when a threat category's count is at least `factor` times its prior 7-day mean.

    The feed's first week is excluded because its lookback window is incomplete.
    """
    # Aggregate to one row per category and day, so window size depends on the date range only.
    daily_counts = articles.groupBy(
        "category", utc_day("received_at").alias("day")
    ).agg(F.count("*").alias("num_count"))
    day_window = Window.partitionBy("category").orderBy(unix_date("day"))
    trailing_sum = F.sum("num_count").over(day_window.rangeBetween(-_DAYS_PER_WEEK, -1))
    count = F.col("num_count")
    prior_week_count = F.col("before")
    return (
        daily_counts.withColumn("first_day", F.min("day").over(Window.partitionBy()))
        .withColumn("before", coalesce(trailing_sum, lit(0)))
        .filter(
            is_flagged()
            & (count >= min_count)
            & (count * _DAYS_PER_WEEK >= prior_week_count * factor)
        )
        .filter(F.col("day") >= date_add("first_day", _DAYS_PER_WEEK))
        .select(
            "category",
            "day",
            count,
            (prior_week_count / _DAYS_PER_WEEK).alias("baseline"),
        )
    )


def compute_weekly_ratios(
    articles: DataFrame, threat_categories: Sequence[str]
) -> DataFrame:
    """Compute each category's weekly distinct titles per 100 benign articles.

    Each row includes the previous week's ratio. A category that occurs at least once gets a row
    for every week that has articles.
    """
    weekly_counts = (
        articles.groupBy(
            week_start(utc_day("received_at")).alias("week_start"), "category"
        )
        .agg(
            F.count("*").alias("articles"),
            count_distinct(when(is_flagged(), F.col("title"))).alias("titles"),
        )
        .groupBy("week_start")
        .agg(
            map_from_entries(collect_list(struct("category", "titles"))).alias(
                "titles"
            ),
            F.sum(
                when(F.col("category") == UNKNOWN, F.col("articles")).otherwise(0)
            ).alias("total_benign_count"),
        )
    )
    category_window = Window.partitionBy("category")
    prior_week_window = category_window.orderBy(unix_date("week_start")).rangeBetween(
        -_DAYS_PER_WEEK, -_DAYS_PER_WEEK
    )
    return (
        weekly_counts.withColumn(
            "category", explode(typed_literal(threat_categories, "array<string>"))
        )
        .select(
            "week_start",
            "category",
            coalesce(try_element_at("titles", "category"), lit(0)).alias(
                "category_count"
            ),
            "total_benign_count",
        )
        .withColumn("ratio", percentage("category_count", "total_benign_count"))
        .withColumn("previous_ratio", F.max("ratio").over(prior_week_window))
        .withColumn("occurs", F.max("category_count").over(category_window) > 0)
        .filter("occurs")
        .drop("occurs")
    )


def delivery_drift(articles: DataFrame, threat_categories: Sequence[str]) -> DataFrame:
    """Compare each category's `share` of a batch with its `earlier_share` of all prior batches.

    A `z_score` far from 0 suggests a changed or broken feed. Categories missing from a batch
    still get a row.
    """
    batch_counts = (
        articles.groupBy("batch_no", "category")
        .count()
        .groupBy("batch_no")
        .agg(
            map_from_entries(collect_list(struct("category", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
    )
    categories = typed_literal([UNKNOWN, *threat_categories], "array<string>")
    batch_window = Window.partitionBy("category").orderBy("batch_no")
    current = F.col("article_count"), F.col("total")
    prior = [
        F.sum(col).over(batch_window.rowsBetween(Window.unboundedPreceding, -1))
        for col in current
    ]
    return (
        batch_counts.withColumn("category", explode(categories))
        .withColumn(
            "article_count", coalesce(try_element_at("counts", "category"), lit(0))
        )
        .select(
            "batch_no",
            "category",
            "article_count",
            try_divide(*current).alias("share"),
            try_divide(*prior).alias("earlier_share"),
            two_proportion_z_score(*current, *prior).alias("z_score"),
        )
    )


def find_emerging_words(articles: DataFrame, top_n: int = 10) -> DataFrame:
    """Find each week's `top_n` words by week-over-week rise in share of distinct benign titles.

    These may indicate topics that no rule covers yet. Titles are deduplicated so that a single
    reposted story cannot create a trend. Words are ranked by `z_score`; with thousands of words,
    scores of 3 to 4 occur by chance alone.
    """
    titles = (
        articles.filter(~is_flagged() & isnotnull("title"))
        .select(week_start(utc_day("received_at")).alias("week_start"), "title")
        .distinct()
    )
    # Each word has only one row per week, so frequent words do not skew this window.
    word_window = Window.partitionBy("word").orderBy(unix_date("week_start"))
    prior_week_count = F.sum("count").over(
        word_window.rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    )
    counts = materialize(
        count_words(titles, "title", by="week_start").select(
            "week_start",
            "word",
            F.col("count").alias("title_count"),
            coalesce(prior_week_count, lit(0)).alias("previous_count"),
        )
    )
    is_total = F.col("word") == EMPTY_WORD
    totals = materialize(
        counts.filter(is_total).drop("word").toDF("week_start", "total", "before")
    )
    current = (F.col("title_count"), F.col("total"))
    prior = (F.col("previous_count"), F.col("before"))
    rising_words = (
        skew_safe_join(counts.filter(~is_total), totals, ["week_start"], salt_by="word")
        .select(
            *counts.columns,
            F.round(two_proportion_z_score(*current, *prior), 6).alias("z_score")
        )
        .filter(F.col("z_score") > 0)
    )
    return top_n_per_key(rising_words, ["week_start"], [desc("z_score"), "word"], top_n)


def subject_rollup(articles: DataFrame) -> DataFrame:
    """Aggregate articles by subject and category, with all subtotals. `grain` gives the level.

    A title can appear under several subjects, so titles are deduplicated both within and across
    subjects. Each title has one category, so distinct counts are additive across categories.
    """
    title_group_cols = ["subject", "category", "title"]
    title_counts = (
        articles.withColumn("subject", nullif(lower(trim("subject")), lit("")))
        .groupingSets([title_group_cols, title_group_cols[1:]], *title_group_cols)
        .agg(grouping("subject").alias("across"), F.count("*").alias("articles"))
        .withColumn("flagged", when(is_flagged(), F.col("articles")).otherwise(0))
    )
    grains = lit(["both", "subject", "category", "total"])
    rollup_cols = ["across", "subject", "category"]
    return (
        title_counts.groupingSets([rollup_cols, rollup_cols[:-1]], *rollup_cols)
        .agg(
            get(grains, 2 * F.col("across") + grouping("category")).alias("grain"),
            F.sum("articles").alias("article_count"),
            F.count("title").alias("distinct_titles"),
            (F.sum("flagged") / F.sum("articles")).alias("flagged_share"),
        )
        .select(
            "grain",
            "subject",
            "category",
            "article_count",
            "distinct_titles",
            "flagged_share",
        )
    )


def get_top_headlines(articles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequently delivered titles in each threat category."""
    title_counts = (
        articles.filter(is_flagged())
        .groupBy("category", "title")
        .agg(
            F.count("*").alias("article_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    top_titles = top_n_per_key(
        title_counts, ["category"], [desc("article_count"), "title"], top_n
    )
    return top_titles.select("category", "place", *title_counts.columns[1:])


def find_cross_source_matches(images: DataFrame, articles: DataFrame) -> DataFrame:
    """For each image with a keyword, count same-keyword articles within a day and find the nearest."""

    def to_events(df: DataFrame, id_col: str) -> DataFrame:
        return df.filter(isnotnull("keyword")).select(
            "keyword", F.col(id_col).alias("id"), F.col("received_at").alias("at")
        )

    return match_events_in_range(
        to_events(images, "image_id"),
        to_events(articles, "article_id"),
        "keyword",
        MICROS_PER_DAY,
    ).select(
        F.col("id").alias("image_id"),
        "keyword",
        F.col("event_count").alias("article_count"),
        F.col("nearest_id").alias("nearest_article_id"),
    )
