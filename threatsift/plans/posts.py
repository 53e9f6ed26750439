"""Classify reader-submitted headlines, including those obfuscated to evade the rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    least,
    lower,
    size,
    transform,
)

from threatsift.functions.ratios import percentage
from threatsift.operators.classify import UNKNOWN, Rules, classify, is_flagged
from threatsift.operators.disguises import with_obfuscated_match_ranks


def classify_posts(posts: DataFrame, rules: Rules) -> DataFrame:
    """Classify each post by the first rule with a literal or obfuscated match in its title.

    `plain_category` uses literal matching only, and `evaded` flags the threats it misses.
    `disguised_keywords` lists, in priority order, keywords that appear only in obfuscated form,
    even if another keyword matches literally. A null or blank title is classified as 'Unknown'.
    """
    plain_classified = classify(
        posts.select("post_id", "batch_no", "title"), "title", rules
    )
    best_rank = least(rules.rank("keyword"), get("ranks", 0))
    obfuscated_keywords = F.filter(
        transform("ranks", lambda rank: rules.keyword(rank)),
        lambda keyword: ~lower("title").contains(keyword),
    )
    classified_posts = with_obfuscated_match_ranks(
        plain_classified, "title", rules
    ).select(
        "post_id",
        "batch_no",
        "title",
        col("category").alias("plain_category"),
        rules.keyword(best_rank).alias("keyword"),
        rules.category(best_rank).alias("category"),
        obfuscated_keywords.alias("disguised_keywords"),
    )
    return classified_posts.withColumn(
        "evaded", is_flagged() & (col("plain_category") == UNKNOWN)
    )


def compute_evasion_rates(classified_posts: DataFrame) -> DataFrame:
    """Compute post, obfuscation and evasion counts and the evasion rate per delivery and threat category."""
    return (
        classified_posts.filter(is_flagged())
        .groupBy("batch_no", "category")
        .agg(
            count("*").alias("post_count"),
            count_if(size("disguised_keywords") > 0).alias("disguised_count"),
            count_if("evaded").alias("evaded_count"),
        )
        .withColumn("evaded_pct", percentage("evaded_count", "post_count"))
    )
