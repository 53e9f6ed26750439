"""Keyword matching queries that extend first-match title classification."""

from pyspark.sql import DataFrame, SparkSession

from threatsift.plans import matches, posts
from threatsift.queries.archive import Archive
from threatsift.queries.shared_sql import (
    CLASSIFIED_SQL,
    RULES_SQL,
    build_classification_sql,
)


def body_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify both bodies and titles to detect threats absent from the headline."""
    archive = Archive(spark, data_dir)
    return matches.classify_bodies(archive.articles, archive.rules)


BODY_ENRICHMENT_SQL = f"""
WITH {CLASSIFIED_SQL}
SELECT article_id, t.category AS title_category, b.category AS text_category,
    if(t.category = 'Unknown', b.category, t.category) AS category
FROM classified t JOIN {build_classification_sql("news_articles", "text")} b USING (article_id)
"""


def whole_word_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare whole-word and substring title matches to expose substring false positives."""
    archive = Archive(spark, data_dir)
    return matches.compare_whole_word_matches(archive.articles, archive.rules)


WHOLE_WORD_ENRICHMENT_SQL = rf"""
WITH {CLASSIFIED_SQL},
candidates AS MATERIALIZED (
    SELECT * FROM news_articles JOIN rules ON contains(lower(title), keyword)),
by_word AS (
    SELECT article_id, arg_min(category, rule_rank) AS word_category,
        arg_min(keyword, rule_rank) AS word_keyword
    FROM candidates
    WHERE regexp_matches(
        lower(title), '(^|[^\pL\p{{Nd}}])' || regexp_escape(keyword) || '([^\pL\p{{Nd}}]|$)')
    GROUP BY article_id)
SELECT article_id, category, coalesce(word_category, 'Unknown') AS word_category, word_keyword
FROM classified LEFT JOIN by_word USING (article_id)
"""

_TOUCHES_SQL = f"""{RULES_SQL},
touches AS (
    SELECT article_id, category, keyword, rule_rank, occurrences
    FROM (
        SELECT *, coalesce(len(split(lower(title), keyword)) - 1, 0)
            + coalesce(len(split(lower(text), keyword)) - 1, 0) AS occurrences
        FROM news_articles, rules)
    WHERE occurrences > 0)
"""


def all_category_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every matching category per article, with its keywords and occurrence count."""
    archive = Archive(spark, data_dir)
    return matches.match_all_categories(archive.articles, archive.rules)


ALL_CATEGORY_MATCHES_SQL = f"""
WITH {_TOUCHES_SQL}
SELECT article_id, category, list(keyword ORDER BY rule_rank) AS keywords,
    sum(occurrences)::BIGINT AS occurrences
FROM touches GROUP BY article_id, category
"""


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure category co-occurrence within articles, which first-match classification hides."""
    archive = Archive(spark, data_dir)
    return matches.compute_category_overlap(archive.articles, archive.rules)


CATEGORY_OVERLAP_SQL = f"""
WITH {_TOUCHES_SQL},
touched AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS total
    FROM (SELECT DISTINCT article_id, category FROM touches))
SELECT a.category AS category_a, b.category AS category_b, a.total AS count_a, b.total AS count_b,
    count(*) AS both_count, count(*) / (a.total + b.total - count(*)) AS overlap
FROM touched a JOIN touched b ON a.article_id = b.article_id AND a.category < b.category
GROUP BY a.category, b.category, a.total, b.total
"""


def keyword_hit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles each rule matches and those where it is the highest-priority match."""
    archive = Archive(spark, data_dir)
    return matches.count_keyword_hits(archive.articles, archive.rules)


KEYWORD_HIT_STATS_SQL = f"""
WITH {CLASSIFIED_SQL}
SELECT r.keyword, r.rule_rank, r.category, count(c.title) AS matched,
    count(*) FILTER (c.keyword = r.keyword) AS won, count(DISTINCT c.title) AS distinct_titles
FROM rules r LEFT JOIN classified c ON contains(lower(c.title), r.keyword) GROUP BY ALL
"""


def rule_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how removing each keyword from the taxonomy would reclassify its articles."""
    archive = Archive(spark, data_dir)
    return matches.compute_rule_removal_impact(archive.articles, archive.rules)


RULE_REMOVAL_IMPACT_SQL = f"""
WITH {CLASSIFIED_SQL}
SELECT keyword, category, new_category, count(*) AS article_count
FROM (
    SELECT c.keyword, c.category,
        coalesce(arg_min(r.category, r.rule_rank), 'Unknown') AS new_category
    FROM classified c
    LEFT JOIN rules r ON r.keyword <> c.keyword AND contains(lower(title), r.keyword)
    WHERE c.keyword IS NOT NULL GROUP BY article_id, c.keyword, c.category)
GROUP BY ALL
"""


def disguised_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines that evade the rules through diacritics, spacing or homoglyphs."""
    archive = Archive(spark, data_dir)
    return matches.disguised_keywords(archive.classified_articles(), archive.rules)


def post_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reader-posted headlines, including those with obfuscated keywords."""
    archive = Archive(spark, data_dir)
    return posts.classify_posts(archive.posts, archive.rules)


def evasion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which threat posts evade the plain rules, by delivery and category."""
    return posts.compute_evasion_rates(post_screening(spark, data_dir))


def match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged body's highest-priority keyword, its position and a context snippet."""
    archive = Archive(spark, data_dir)
    return matches.match_evidence(archive.articles, archive.rules)


MATCH_EVIDENCE_SQL = f"""
WITH {RULES_SQL}
SELECT article_id, keyword, category, strpos(lower(text), keyword)::INT AS match_pos,
    lower(text)[greatest(match_pos - 30, 1):match_pos + length(keyword) + 29] AS snippet
FROM {build_classification_sql("news_articles", "text")} WHERE keyword IS NOT NULL
"""


def watchlist_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify full article bodies by their first match in a watchlist of thousands of keywords."""
    archive = Archive(spark, data_dir)
    return matches.classify_by_watch_list(archive.articles, archive.watch_terms)


WATCHLIST_ENRICHMENT_SQL = """
WITH terms AS (
    SELECT lower(keyword) AS keyword, min(term_id) AS place, arg_max(category, term_id) AS category
    FROM watch_terms WHERE keyword <> '' AND category IS NOT NULL GROUP BY lower(keyword)),
bodies AS MATERIALIZED (SELECT article_id, lower(text) AS body FROM news_articles)
SELECT article_id, arg_min(keyword, place) AS keyword,
    coalesce(arg_min(category, place), 'Unknown') AS category, count(keyword)::INT AS match_count
FROM bodies LEFT JOIN terms ON contains(body, keyword) GROUP BY article_id
"""
