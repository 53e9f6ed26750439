"""Streaming queries that replay the archive incrementally, restarting after each increment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threatsift.plans.articles import TEXT_LAYOUT
from threatsift.queries.archive import Archive
from threatsift.queries.shared_sql import CLASSIFIED_SQL, DAYS_SQL, STORED_SQL
from threatsift.sources.storage import new_scratch_path
from threatsift.sources.storage import new_scratch_path
from threatsift.sources.tables import Table
from threatsift.streaming import ingest, monitors
from threatsift.streaming.ratio import RatioTables, maintain_ratio_report
from threatsift.streaming.replay import ReplayFeed, NewsFileFeed, replay


def stream_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream articles into the text table, deduplicating by content."""
    text_table = Table.scratch(spark, "text", **TEXT_LAYOUT)
    replay(
        partial(ingest.ingest_articles, text=text_table),
        [ReplayFeed(Archive(spark, data_dir).articles)],
    )
    return text_table.read().select(
        "row_hash", "article_id", "title", "text", "subject", "date_hash"
    )


STREAM_TEXT_INGEST_SQL = f"""
WITH {STORED_SQL} SELECT row_hash, article_id, title, text, subject, date_hash FROM stored
"""


def stream_csv_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, classify and store the records of each CSV file arriving in a landing folder."""
    archive = Archive(spark, data_dir)
    results = Table.scratch(spark, "results")
    quarantine = Table.scratch(spark, "quarantine")
    landing_path = new_scratch_path(spark, "landing")
    job = partial(
        ingest.enrich_news_files,
        landing=landing_path,
        rules=archive.rules,
        results=results,
        quarantine=quarantine,
    )
    replay(job, [NewsFileFeed(archive.news_files, landing=landing_path)])
    return results.read()


def stream_image_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and classify the text of incoming images, upserting results by filename."""
    archive = Archive(spark, data_dir)
    results = Table.scratch(spark, "image_results", key=["filename"])
    job = partial(
        ingest.enrich_images,
        rules=archive.rules,
        extractor=archive.typeface.text,
        results=results,
    )
    replay(job, [ReplayFeed(archive.image_files)])
    return results.read().select("filename", "image_id", "category")


def stream_category_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the threat-to-benign ratio report from the article and image streams."""
    archive = Archive(spark, data_dir)
    tables = RatioTables.in_folder(spark, new_scratch_path(spark, "ratio"))
    job = partial(
        maintain_ratio_report,
        rules=archive.rules,
        extractor=archive.typeface.text,
        tables=tables,
    )
    replay(job, [ReplayFeed(archive.articles), ReplayFeed(archive.image_files)])
    return tables.threat_ratios()


def stream_threat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise exactly one alert for each distinct flagged headline."""
    archive = Archive(spark, data_dir)
    alerts = Table.scratch(spark, "alerts", key=["title"])
    replay(
        partial(monitors.raise_alerts, rules=archive.rules, alerts=alerts),
        [_build_title_feed(archive)],
    )
    return alerts.read()


STREAM_THREAT_ALERTS_SQL = f"""
WITH {CLASSIFIED_SQL}
SELECT DISTINCT title, category, keyword FROM classified WHERE category <> 'Unknown'
"""


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by publication date and category, handling duplicates and late data."""
    archive = Archive(spark, data_dir)
    counts = Table.scratch(spark, "daily_counts", key=["day", "category"])
    job = partial(
        monitors.count_daily,
        rules=archive.rules,
        counts=counts,
        undated=Table.scratch(spark, "undated_articles"),
    )
    replay(job, [ReplayFeed(archive.articles)])
    return counts.read()


STREAM_DAILY_COUNTS_SQL = f"""
WITH {CLASSIFIED_SQL}, {DAYS_SQL}
SELECT day, category, count(*) AS num_count
FROM (SELECT DISTINCT title, text, subject, date, category FROM classified) JOIN days USING (date)
GROUP BY day, category
"""


def stream_latest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest article in each category."""
    archive = Archive(spark, data_dir)
    latest_table = Table.scratch(spark, "board", key=["category"])
    replay(
        partial(monitors.track_latest, rules=archive.rules, board=latest_table),
        [_build_title_feed(archive)],
    )
    return latest_table.read()


STREAM_LATEST_PER_CATEGORY_SQL = f"""
WITH {CLASSIFIED_SQL}
SELECT category, article_id, title, received_at, count(*) OVER (PARTITION BY category) AS seen_count
FROM classified
QUALIFY row_number() OVER (PARTITION BY category ORDER BY received_at DESC, article_id DESC) = 1
"""


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each threat category's share of articles over six-hour windows sliding hourly."""
    archive = Archive(spark, data_dir)
    counts = Table.scratch(spark, "window_counts", key=["window_start", "category"])
    replay(
        partial(monitors.count_windows, rules=archive.rules, counts=counts),
        [_build_title_feed(archive)],
    )
    return monitors.compute_window_shares(counts.read())


STREAM_SLIDING_COUNTS_SQL = f"""
WITH {CLASSIFIED_SQL},
counts AS (
    SELECT to_timestamp((floor(epoch(received_at) / 3600) - back) * 3600) AS window_start, category,
        count(*) AS num_count
    FROM classified, range(6) AS hours (back) GROUP BY ALL)
SELECT *, (sum(num_count) OVER (PARTITION BY window_start))::BIGINT AS total_count,
    num_count / total_count AS share
FROM counts QUALIFY category <> 'Unknown'
"""


def stream_headline_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated flagged headlines into waves, using a six-hour inactivity gap."""
    archive = Archive(spark, data_dir)
    slots = Table.scratch(spark, "headline_slots", key=["title", "slot"])
    replay(
        partial(monitors.track_waves, rules=archive.rules, slots=slots),
        [_build_title_feed(archive)],
    )
    return monitors.sessionize_headlines(slots.read())


STREAM_HEADLINE_WAVES_SQL = f"""
WITH {CLASSIFIED_SQL},
gaps AS (
    SELECT title, category, received_at, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
        PARTITION BY title ORDER BY received_at) AS gap
    FROM classified WHERE category <> 'Unknown'),
numbered AS (
    SELECT *, count(*) FILTER (gap > 6 * 3600e6) OVER (
        PARTITION BY title ORDER BY received_at) AS wave
    FROM gaps)
SELECT title, min(received_at) AS wave_start, category, max(received_at) AS wave_end,
    count(*) AS article_count
FROM numbered GROUP BY title, category, wave HAVING article_count > 1
"""


def stream_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flagged articles to reviews in the next 72 hours and check if the labels agree."""
    archive = Archive(spark, data_dir)
    joined = Table.scratch(spark, "reviewed_alerts")
    job = partial(
        monitors.join_reviews,
        rules=archive.rules,
        seen_articles=Table.scratch(spark, "flagged_articles", key=["article_id"]),
        seen_reviews=Table.scratch(spark, "reviews", key=["review_id"]),
        joined=joined,
    )
    replay(
        job,
        [
            _build_title_feed(archive),
            ReplayFeed(archive.reviews, arrival="reviewed_at"),
        ],
    )
    return joined.read()


STREAM_REVIEW_JOIN_SQL = f"""
WITH {CLASSIFIED_SQL}
SELECT DISTINCT review_id, article_id, category, label, category = label AS confirmed
FROM classified JOIN article_reviews USING (article_id)
WHERE category <> 'Unknown' AND label IS NOT NULL
    AND epoch_us(reviewed_at) - epoch_us(received_at) BETWEEN 0 AND 72 * 3600e6
"""


def _build_title_feed(archive: Archive) -> ReplayFeed:
    """Build an article feed with only the columns that the headline jobs need."""
    return ReplayFeed(archive.articles.select("article_id", "received_at", "title"))
