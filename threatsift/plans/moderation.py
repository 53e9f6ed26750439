"""Sample articles for moderator review and evaluate the rules against moderator verdicts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from threatsift.functions.dates import utc_day
from threatsift.functions.ratios import wilson_upper_bound
from threatsift.operators.classify import UNKNOWN, is_flagged
from threatsift.operators.ranking import first_per_key, top_n_per_key
from threatsift.operators.skew import skew_safe_join
from threatsift.sources.storage import materialize


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest moderator label for each reviewed article as its `verdict`."""
    return _get_latest_labels(reviews, "article_id").withColumnRenamed(
        "label", "verdict"
    )


def agreement(df: DataFrame, predicted: str, actual: str) -> DataFrame:
    """Compute predicted, labelled and true positive counts, precision and recall per category."""
    confusion_counts = df.groupBy(
        col(predicted).alias("guess"), col(actual).alias("truth")
    ).count()
    is_predicted, is_actual = (
        col(name) == col("category") for name in ("guess", "truth")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        confusion_counts.withColumn(
            "category", explode(array_distinct(array("guess", "truth")))
        )
        .groupBy("category")
        .agg(
            count_where(is_predicted).alias("predicted"),
            count_where(is_actual).alias("labelled"),
            count_where(is_predicted & is_actual).alias("agreed"),
        )
        .withColumn("precision_rate", try_divide("agreed", "predicted"))
        .withColumn("recall_rate", try_divide("agreed", "labelled"))
    )


def rule_accuracy(classified: DataFrame, reviews: DataFrame) -> DataFrame:
    """Evaluate the title categories of reviewed articles against moderator verdicts."""
    reviewed = classified.select("article_id", "category").join(
        verdicts(reviews), "article_id"
    )
    return agreement(reviewed, predicted="category", actual="verdict")


def compute_keyword_precision(classified: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each keyword's precision over the reviewed articles it classified.

    `precision_at_most` is the Wilson upper bound, which accounts for small samples. A keyword
    with a low upper bound mostly produces false positives.
    """
    matched = classified.dropna(subset="keyword").select(
        "article_id", "keyword", "category"
    )
    reviewed_count = col("reviewed")
    confirmed_count = col("confirmed")
    return (
        matched.join(verdicts(reviews), "article_id")
        .groupBy("keyword", "category")
        .agg(
            count("*").alias("reviewed"),
            count_if(col("verdict") == col("category")).alias("confirmed"),
            count_if(col("verdict") == UNKNOWN).alias("harmless"),
        )
        .withColumn("precision_rate", confirmed_count / reviewed_count)
        .withColumn(
            "precision_at_most", wilson_upper_bound(confirmed_count, reviewed_count)
        )
    )


def compute_moderator_agreement(reviews: DataFrame) -> DataFrame:
    """Compute the fraction of co-reviewers who agree with each moderator, averaged over articles.

    Each label is compared with the article's label counts to avoid a pairwise self-join, so the
    cost stays linear in the number of reviews, even for heavily reviewed articles.
    """
    latest_labels = materialize(
        _get_latest_labels(reviews, "article_id", "reviewer_id")
    )
    other_reviewer_count = F.sum("count").over(Window.partitionBy("article_id")) - 1
    label_counts = (
        latest_labels.groupBy("article_id", "label")
        .count()
        .withColumn("support", try_divide(col("count") - 1, other_reviewer_count))
        .dropna(subset="support")
    )
    return (
        skew_safe_join(
            latest_labels,
            label_counts,
            ["article_id", "label"],
            salt_by="reviewer_id",
            how="left",
        )
        .groupBy("reviewer_id")
        .agg(
            count("*").alias("articles"),
            count("support").alias("shared_articles"),
            avg("support").alias("agreement"),
        )
    )


def compute_review_backlog(classified: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count `flagged`, `cleared` and end-of-day `waiting` articles per threat category and day.

    An article is cleared at its first labelled review or on arrival, whichever is later. Days
    with no activity are omitted.
    """
    first_reviews = (
        reviews.dropna(subset="label")
        .groupBy("article_id")
        .agg(F.min("reviewed_at").alias("done"))
    )
    cleared_at = when(isnotnull("done"), greatest("done", "received_at"))
    daily_counts = (
        classified.filter(is_flagged())
        .join(first_reviews, "article_id", "left")
        .select(
            "category", posexplode(array("received_at", cleared_at)).alias("step", "at")
        )
        .dropna(subset="at")
        .groupBy("category", utc_day("at").alias("day"))
        .agg(
            count_if(col("step") == 0).alias("flagged"),
            count_if(col("step") == 1).alias("cleared"),
        )
    )
    cumulative_window = Window.partitionBy("category").orderBy("day")
    return daily_counts.withColumn(
        "waiting", F.sum(col("flagged") - col("cleared")).over(cumulative_window)
    )


def sample_for_review(results: DataFrame, sample_size: int = 50) -> DataFrame:
    """Draw a stratified sample of up to `sample_size` articles per category, with sampling weights.

    Taking the smallest content hashes gives a pseudo-random but reproducible sample.
    """
    results = materialize(results.select("row_hash", "category", "title"))
    weights = results.groupBy("category").agg(
        (count("*") / least(count("*"), lit(sample_size))).alias("weight")
    )
    sample = top_n_per_key(results, ["category"], ["row_hash"], sample_size)
    return sample.join(weights, "category").select(
        "row_hash", "category", "title", "weight"
    )


def _get_latest_labels(reviews: DataFrame, *key_cols: str) -> DataFrame:
    latest_first = [desc("reviewed_at"), desc("review_id")]
    return first_per_key(reviews.dropna(subset="label"), key_cols, latest_first).select(
        *key_cols, "label"
    )
