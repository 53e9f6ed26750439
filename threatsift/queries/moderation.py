"""Moderation queries: review sampling, rule accuracy, story grouping and missed threats."""

from pyspark.sql import DataFrame, SparkSession

from threatsift.plans import keyword_discovery, learning, moderation, stories
from threatsift.queries.archive import Archive
from threatsift.queries.shared_sql import CLASSIFIED_SQL, VERDICTS_SQL
from threatsift.sources.storage import new_scratch_path


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 50 stored articles per category, with weights."""
    return moderation.sample_for_review(Archive(spark, data_dir).text_results())


REVIEW_SAMPLE_SQL = f"""
WITH {CLASSIFIED_SQL}
SELECT row_hash, category, title, total / least(total, 50) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY category) AS total FROM text_results)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY row_hash) <= 50
"""


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-category precision and recall of the keyword rules against moderator labels."""
    archive = Archive(spark, data_dir)
    return moderation.rule_accuracy(archive.classified_articles(), archive.reviews)


RULE_ACCURACY_SQL = f"""
WITH {CLASSIFIED_SQL}, {VERDICTS_SQL},
judged AS (SELECT category AS guess, verdict FROM classified JOIN verdicts USING (article_id)),
categories AS (SELECT guess AS category FROM judged UNION SELECT verdict FROM judged)
SELECT category, count(*) FILTER (guess = category) AS predicted,
    count(*) FILTER (verdict = category) AS labelled, count(*) FILTER (guess = verdict) AS agreed,
    agreed / nullif(predicted, 0) AS precision_rate, agreed / nullif(labelled, 0) AS recall_rate
FROM categories JOIN judged ON category IN (guess, verdict) GROUP BY category
"""


def keyword_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword precision against moderator labels to find sources of false positives."""
    archive = Archive(spark, data_dir)
    return moderation.compute_keyword_precision(
        archive.classified_articles(), archive.reviews
    )


KEYWORD_PRECISION_SQL = f"""
WITH {CLASSIFIED_SQL}, {VERDICTS_SQL},
judged AS (
    SELECT keyword, category, count(*) AS n, count(*) FILTER (verdict = category) AS confirmed,
        count(*) FILTER (verdict = 'Unknown') AS harmless, confirmed / n AS p, 1.96::DOUBLE AS z
    FROM classified JOIN verdicts USING (article_id)
    WHERE keyword IS NOT NULL GROUP BY keyword, category)
SELECT keyword, category, n AS reviewed, confirmed, harmless, p AS precision_rate,
    (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        AS precision_at_most
FROM judged
"""


def moderator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-rater agreement per moderator to identify unreliable reviewers."""
    return moderation.compute_moderator_agreement(Archive(spark, data_dir).reviews)


MODERATOR_AGREEMENT_SQL = """
WITH opinions AS (
    SELECT article_id, reviewer_id, last(label ORDER BY reviewed_at, review_id) AS label
    FROM article_reviews WHERE label IS NOT NULL GROUP BY article_id, reviewer_id),
supported AS (
    SELECT own.reviewer_id, avg((own.label = other.label)::INT) AS support
    FROM opinions own LEFT JOIN opinions other
        ON other.article_id = own.article_id AND other.reviewer_id <> own.reviewer_id
    GROUP BY own.reviewer_id, own.article_id)
SELECT reviewer_id, count(*) AS articles, count(support) AS shared_articles,
    avg(support) AS agreement
FROM supported GROUP BY reviewer_id
"""


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged articles awaiting review by category and day."""
    archive = Archive(spark, data_dir)
    return moderation.compute_review_backlog(
        archive.classified_articles(), archive.reviews
    )


REVIEW_BACKLOG_SQL = f"""
WITH {CLASSIFIED_SQL},
cases AS (
    SELECT category, make_timestamp(epoch_us(received_at))::DATE AS opened, (
        SELECT make_timestamp(min(epoch_us(greatest(reviewed_at, received_at))))::DATE
        FROM article_reviews r WHERE r.article_id = c.article_id AND label IS NOT NULL) AS closed
    FROM classified c WHERE category <> 'Unknown'),
days AS (SELECT DISTINCT category, unnest([opened, closed]) AS day FROM cases)
SELECT category, day, count(*) FILTER (opened = day) AS flagged,
    count(*) FILTER (closed = day) AS cleared,
    count(*) FILTER (closed IS NULL OR closed > day) AS waiting
FROM days JOIN cases USING (category) WHERE opened <= day GROUP BY category, day
"""


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into stories by shared title or body and count flagged articles per story."""
    return stories.group_stories(Archive(spark, data_dir).classified_articles())


def flag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benign articles that are direct or transitive reposts of a flagged article."""
    return stories.propagate_flags(Archive(spark, data_dir).classified_articles())


def keyword_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keywords from words that appear mostly in flagged headlines."""
    archive = Archive(spark, data_dir)
    return keyword_discovery.expand_keywords(archive.articles, archive.rules)


def watchlist_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 10 watchlist keywords that together cover the most missed threats."""
    archive = Archive(spark, data_dir)
    return keyword_discovery.shortlist_watch_terms(
        archive.articles, archive.reviews, archive.watch_terms, archive.rules
    )


def learned_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's category with a model trained on moderator labels."""
    archive = Archive(spark, data_dir)
    model_dir = new_scratch_path(spark, "category_model")
    return learning.train_and_predict_categories(
        archive.articles, archive.reviews, model_dir
    )


def missed_threat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each benign article by its similarity to flagged articles."""
    archive = Archive(spark, data_dir)
    return learning.score_missed_threats(archive.classified_articles(), archive.reviews)


def learned_doc_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each readable scan's document type with a model trained on labelled scans."""
    archive = Archive(spark, data_dir)
    return learning.train_and_predict_document_types(
        archive.image_files, archive.typeface
    )


def unknown_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster benign articles by topic to reveal gaps in taxonomy coverage."""
    return learning.cluster_benign_articles(
        Archive(spark, data_dir).classified_articles()
    )
