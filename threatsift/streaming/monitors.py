"""Alerts, counts and dashboard tables over a stream of articles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    min_by,
    struct,
    unhex,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from threatsift.functions.dates import MICROS_PER_HOUR, period_number, publication_day
from threatsift.functions.hashing import exact_hash
from threatsift.operators.classify import Rules, is_flagged
from threatsift.operators.merge import merge, stored
from threatsift.operators.skew import skew_safe_join
from threatsift.plans.enrichment import classify_titles
from threatsift.schemas import ARTICLE_FIELDS
from threatsift.session import cached, run_concurrently
from threatsift.sources.storage import materialize
from threatsift.sources.tables import REPLACES, TransactionId, Table
from threatsift.streaming.runner import StreamRunner, aggregate_with_seen_flag

SESSION_GAP_MICROS = 6 * MICROS_PER_HOUR
REVIEW_DEADLINE_MICROS = 72 * MICROS_PER_HOUR


def raise_alerts(
    runner: StreamRunner, articles: DataFrame, rules: Rules, alerts: Table
) -> StreamingQuery:
    """Append one alert for the first occurrence of each flagged `title`."""
    flagged = classify_titles(articles, rules).filter(is_flagged())
    new_alerts = classify_titles(
        aggregate_with_seen_flag(flagged, ["title"]).filter(~col("seen_before")), rules
    )
    return runner.follow(
        new_alerts.select("title", "category", "keyword"), alerts.append
    )


def count_daily(
    runner: StreamRunner,
    articles: DataFrame,
    rules: Rules,
    counts: Table,
    undated: Table,
) -> StreamingQuery:
    """Count distinct articles per publication `day` and `category`.

    Articles without a parseable date are quarantined in `undated` with their ID and raw date.
    """
    classified = classify_titles(articles, rules).withColumn(
        "day", publication_day("date")
    )
    content_hash = unhex(exact_hash(*ARTICLE_FIELDS)).alias("content")
    unparsed_date = when(isnull("day"), col("date")).alias("date")
    distinct_articles = aggregate_with_seen_flag(
        classified,
        [content_hash, "day", "category", unparsed_date],
        F.min("article_id").alias("article_id"),
    )
    update_exprs = {"num_count": stored("num_count") + col("num_count")}

    def process_batch(new_articles: DataFrame, txn_id: TransactionId) -> None:
        daily_groups = new_articles.dropna(subset="day").groupBy("day", "category")
        undated_articles = new_articles.filter(isnull("day")).select(
            "article_id", "category", "date"
        )
        run_concurrently(
            counts.spark,
            lambda: merge(
                counts,
                daily_groups.agg(count("*").alias("num_count")),
                update_exprs,
                txn_id,
            ),
            lambda: undated.append(undated_articles, txn_id),
        )

    return runner.follow(
        distinct_articles.filter(~col("seen_before")).drop("content"), process_batch
    )


def track_latest(
    runner: StreamRunner, articles: DataFrame, rules: Rules, board: Table
) -> StreamingQuery:
    """Upsert the latest article and running article count for each `category` into `board`."""
    latest = (
        classify_titles(articles, rules)
        .groupBy("category")
        .agg(
            F.max(struct("received_at", "article_id", "title")).alias("latest"),
            count("*").alias("seen_count"),
        )
        .select(
            "category",
            "latest.article_id",
            "latest.title",
            "latest.received_at",
            "seen_count",
        )
    )
    return runner.follow(latest, board.upsert)


def count_windows(
    runner: StreamRunner, articles: DataFrame, rules: Rules, counts: Table
) -> StreamingQuery:
    """Count articles per `window_start` and `category` in six-hour windows that slide hourly."""
    window_counts = (
        classify_titles(articles, rules)
        .groupBy(window("received_at", "6 hours", "1 hour"), "category")
        .agg(count("*").alias("num_count"))
        .select(col("window.start").alias("window_start"), "category", "num_count")
    )
    return runner.follow(window_counts, counts.upsert)


def compute_window_shares(counts: DataFrame) -> DataFrame:
    """Compute each threat category's share of all articles in a window."""
    window_total = F.sum("num_count").over(Window.partitionBy("window_start"))
    return (
        counts.withColumn("total_count", window_total)
        .withColumn("share", col("num_count") / col("total_count"))
        .filter(is_flagged())
    )


def track_waves(
    runner: StreamRunner, articles: DataFrame, rules: Rules, slots: Table
) -> StreamingQuery:
    """Maintain aggregates per flagged `title` and six-hour `slot` for `sessionize_headlines`.

    No gap within a slot can exceed the session gap, so pre-aggregating preserves the sessions.
    """
    flagged = classify_titles(articles, rules).filter(is_flagged())
    slot = period_number(unix_micros("received_at"), SESSION_GAP_MICROS)
    slot_stats = aggregate_with_seen_flag(
        flagged,
        ["title", slot.alias("slot")],
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        count("*").alias("articles"),
    )
    updates = classify_titles(slot_stats, rules).drop("keyword")
    return runner.follow(
        updates.withColumnRenamed("seen_before", REPLACES), slots.upsert
    )


def sessionize_headlines(slots: DataFrame) -> DataFrame:
    """Return sessions of two or more deliveries of a title with no gap longer than six hours.

    The input has at most four rows per title per day, regardless of delivery volume.
    """
    title_window = Window.partitionBy("title").orderBy("slot")
    gap_micros = unix_micros("first_seen") - unix_micros(
        lag("last_seen").over(title_window)
    )
    return (
        slots.withColumn("breaks", gap_micros > SESSION_GAP_MICROS)
        .withColumn("wave", count_if("breaks").over(title_window))
        .groupBy("title", "wave")
        .agg(
            F.min("first_seen").alias("wave_start"),
            min_by("category", "slot").alias("category"),
            F.max("last_seen").alias("wave_end"),
            F.sum("articles").alias("article_count"),
        )
        .filter(col("article_count") > 1)
        .drop("wave")
    )


def join_reviews(
    runner: StreamRunner,
    articles: DataFrame,
    reviews: DataFrame,
    rules: Rules,
    seen_articles: Table,
    seen_reviews: Table,
    joined: Table,
) -> StreamingQuery:
    """Join flagged articles to labelled reviews from the following three days, once per match.

    Either side may arrive first, so both are stored: flagged articles by `article_id` and reviews
    by `review_id`. A match is emitted in the micro-batch where its second side arrives. Only
    history within three days of the micro-batch's event times is scanned, regardless of table size.
    """
    flagged = classify_titles(articles, rules).filter(is_flagged())
    labelled = reviews.filter(isnotnull("label"))
    # Store timestamps as integers so that scans can use Parquet statistics to skip old files.
    flagged = flagged.select(
        "article_id", "category", unix_micros("received_at").alias("came")
    )
    labelled = labelled.select(
        "review_id", "article_id", "label", unix_micros("reviewed_at").alias("judged")
    )
    seen_articles.create_if_missing(flagged.schema)
    seen_reviews.create_if_missing(labelled.schema)

    def join_within_deadline(
        reviews_df: DataFrame, articles_df: DataFrame
    ) -> DataFrame:
        return (
            skew_safe_join(reviews_df, articles_df, ["article_id"], salt_by="review_id")
            .filter((col("judged") - col("came")).between(0, REVIEW_DEADLINE_MICROS))
            .select("review_id", "article_id", "category", "label")
            .withColumn("confirmed", col("category") == col("label"))
        )

    def materialize_new_rows(df: DataFrame, seen_df: DataFrame, key: str) -> DataFrame:
        return materialize(
            df.select(*seen_df.columns).distinct().join(seen_df, key, "left_anti")
        )

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        is_review = isnotnull("review_id")
        event_time = coalesce("judged", "came")
        with cached(batch_df):
            time_bounds = batch_df.agg(
                F.min(event_time) - REVIEW_DEADLINE_MICROS,
                F.max(event_time) + REVIEW_DEADLINE_MICROS,
            ).first()
            old_articles = seen_articles.read().filter(
                col("came").between(*time_bounds)
            )
            old_reviews = seen_reviews.read().filter(
                col("judged").between(*time_bounds)
            )
            new_articles, new_reviews = run_concurrently(
                joined.spark,
                lambda: materialize_new_rows(
                    batch_df.filter(~is_review), old_articles, "article_id"
                ),
                lambda: materialize_new_rows(
                    batch_df.filter(is_review), old_reviews, "review_id"
                ),
            )
        all_articles = old_articles.unionByName(new_articles)
        matches = join_within_deadline(new_reviews, all_articles).union(
            join_within_deadline(old_reviews, new_articles)
        )
        joined.append(matches, txn_id)
        # Update the state tables last, so a retried micro-batch identifies the same rows as new.
        run_concurrently(
            joined.spark,
            lambda: seen_articles.append(new_articles, txn_id),
            lambda: seen_reviews.append(new_reviews, txn_id),
        )

    return runner.start(
        flagged.unionByName(labelled, allowMissingColumns=True), process_batch
    )
