"""Queries for threat trends over time, by subject and across sources."""

from pyspark.sql import DataFrame, SparkSession

from threatsift.operators.skew import repartition_if_small
from threatsift.plans import trends
from threatsift.plans.enrichment import classify_files
from threatsift.queries.archive import Archive
from threatsift.queries.shared_sql import ARRIVAL_DAY_SQL, CLASSIFIED_SQL


def threat_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a threat category's count is at least twice its trailing seven-day mean."""
    return trends.threat_spikes(Archive(spark, data_dir).classified_articles())


THREAT_SPIKES_SQL = f"""
WITH {CLASSIFIED_SQL},
counts AS (
    SELECT category, {ARRIVAL_DAY_SQL} AS day, count(*) AS num_count FROM classified GROUP BY ALL),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(num_count), 0) FROM counts b
        WHERE b.category = c.category AND b.day BETWEEN c.day - 7 AND c.day - 1) AS week_before
    FROM counts c)
SELECT category, day, num_count, week_before / 7 AS baseline FROM compared
WHERE category <> 'Unknown' AND num_count >= 3 AND 7 * num_count >= 2 * week_before
    AND day >= (SELECT min(day) + 7 FROM counts)
"""


def weekly_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's threat-to-benign ratio week over week."""
    archive = Archive(spark, data_dir)
    return trends.compute_weekly_ratios(
        archive.text_results(), archive.rules.threat_categories
    )


WEEKLY_RATIO_TREND_SQL = f"""
WITH {CLASSIFIED_SQL},
dated AS (SELECT *, date_trunc('week', {ARRIVAL_DAY_SQL})::DATE AS week_start FROM text_results),
ratios AS (
    SELECT week_start, c.category,
        count(DISTINCT title) FILTER (d.category = c.category) AS category_count,
        count(*) FILTER (d.category = 'Unknown') AS total_benign_count,
        100 * category_count / nullif(total_benign_count, 0) AS ratio
    FROM dated d, (SELECT DISTINCT category FROM dated WHERE category <> 'Unknown') c
    GROUP BY week_start, c.category)
SELECT r.*, p.ratio AS previous_ratio
FROM ratios r LEFT JOIN ratios p ON p.category = r.category AND p.week_start = r.week_start - 7
"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's category distribution with that of all earlier deliveries."""
    archive = Archive(spark, data_dir)
    return trends.delivery_drift(
        archive.classified_articles(), archive.rules.threat_categories
    )


DELIVERY_DRIFT_SQL = f"""
WITH {CLASSIFIED_SQL},
counts AS (
    SELECT b.batch_no, c.category,
        count(*) FILTER (a.batch_no = b.batch_no AND a.category = c.category) AS hits,
        count(*) FILTER (a.batch_no = b.batch_no) AS total,
        count(*) FILTER (a.batch_no < b.batch_no AND a.category = c.category) AS earlier_hits,
        nullif(count(*) FILTER (a.batch_no < b.batch_no), 0) AS earlier_total,
        (hits + earlier_hits) / (total + earlier_total) AS pooled
    FROM classified a, (SELECT DISTINCT batch_no FROM classified) b,
        (SELECT category FROM rules UNION SELECT 'Unknown') c
    GROUP BY b.batch_no, c.category)
SELECT batch_no, category, hits AS article_count, hits / total AS share,
    earlier_hits / earlier_total AS earlier_share,
    (share - earlier_share)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / total + 1 / earlier_total)), 0) AS z_score
FROM counts
"""


def emerging_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten trending words in benign headlines, ranked by z-score."""
    return trends.find_emerging_words(Archive(spark, data_dir).classified_articles())


EMERGING_WORDS_SQL = rf"""
WITH {CLASSIFIED_SQL},
titles AS (
    SELECT DISTINCT date_trunc('week', {ARRIVAL_DAY_SQL})::DATE AS week_start, title
    FROM classified WHERE category = 'Unknown' AND title IS NOT NULL),
weeks AS (SELECT week_start, count(*) AS total FROM titles GROUP BY ALL),
counts AS (
    SELECT week_start, word, count(DISTINCT title) AS hits
    FROM (SELECT *, unnest(regexp_extract_all(lower(title), '\pL+')) AS word FROM titles)
    GROUP BY ALL),
compared AS (
    SELECT c.week_start, c.word, c.hits AS title_count, coalesce(p.hits, 0) AS previous_count,
        (title_count + previous_count) / (w.total + v.total) AS pooled,
        round((title_count / w.total - previous_count / v.total)
            / nullif(sqrt(pooled * (1 - pooled) * (1 / w.total + 1 / v.total)), 0), 6) AS z_score
    FROM counts c
    JOIN weeks w ON w.week_start = c.week_start
    JOIN weeks v ON v.week_start = c.week_start - 7
    LEFT JOIN counts p ON p.word = c.word AND p.week_start = v.week_start)
SELECT week_start, word, title_count, previous_count, z_score,
    (row_number() OVER (PARTITION BY week_start ORDER BY z_score DESC, word))::INT AS place
FROM compared WHERE z_score > 0 QUALIFY place <= 10
"""


def subject_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article counts and flagged share by subject and category, with all subtotals."""
    return trends.subject_rollup(Archive(spark, data_dir).classified_articles())


SUBJECT_ROLLUP_SQL = f"""
WITH {CLASSIFIED_SQL},
sections AS (
    SELECT nullif(lower(trim(subject, ' ')), '') AS subject, category, title,
        category <> 'Unknown' AS flagged
    FROM classified)
SELECT ['both', 'subject', 'category', 'total'][grouping(subject, category) + 1] AS grain,
    subject, category, count(*) AS article_count, count(DISTINCT title) AS distinct_titles,
    avg(flagged::INT) AS flagged_share
FROM sections GROUP BY CUBE (subject, category) HAVING article_count > 0
"""


def top_flagged_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent headlines in each threat category."""
    return trends.get_top_headlines(Archive(spark, data_dir).classified_articles())


TOP_FLAGGED_HEADLINES_SQL = f"""
WITH {CLASSIFIED_SQL}
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, title))::INT AS place,
    title, count(*) AS article_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM classified WHERE category <> 'Unknown' GROUP BY category, title QUALIFY place <= 10
"""


def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each flagged image to articles flagged by the same keyword within one day."""
    archive = Archive(spark, data_dir)
    images = classify_files(
        repartition_if_small(archive.image_files), archive.rules, archive.typeface.text
    )
    return trends.find_cross_source_matches(images, archive.classified_articles())
