"""Queries for loading, validating and comparing versions of the keyword taxonomy."""

from pyspark.sql import DataFrame, SparkSession

from threatsift.plans import taxonomy, taxonomy_history
from threatsift.queries.archive import Archive
from threatsift.queries.shared_sql import RULES_SQL
from threatsift.sources import deliveries
from threatsift.sources.storage import new_scratch_path
from threatsift.sources.tables import Table
from threatsift.sources.taxonomy import parse_taxonomies


def taxonomy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the taxonomy's JSON files into the category table and list its categories."""
    folder = new_scratch_path(spark, "taxonomy")
    categories = Table.scratch(spark, "categories")
    deliveries.unpack_taxonomies(Archive(spark, data_dir).taxonomy_files, folder)
    taxonomy.load_taxonomy(deliveries.read_taxonomies(spark, folder), categories)
    return taxonomy.list_categories(categories.read())


TAXONOMY_LOAD_SQL = f"""
WITH {RULES_SQL}
SELECT version_no, category_pos::INT AS category_pos, element.category, element.keywords
FROM elements WHERE version_no = (SELECT max(version_no) FROM entries)
"""


def taxonomy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every version to one row per keyword, with its category and position in the file."""
    return taxonomy.flatten(parse_taxonomies(Archive(spark, data_dir).taxonomy_files))


TAXONOMY_FLATTEN_SQL = f"WITH {RULES_SQL} SELECT * FROM entries"


def taxonomy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked rules of the latest valid taxonomy version."""
    current_taxonomy = taxonomy.get_current_taxonomy(
        Archive(spark, data_dir).taxonomy_files
    )
    return taxonomy.build_rule_rows(current_taxonomy).drop("version_no")


TAXONOMY_RULES_SQL = f"WITH {RULES_SQL} SELECT keyword, rule_rank, category FROM rules"


def taxonomy_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxonomy and watchlist keywords that are duplicated or shadowed by an earlier rule."""
    archive = Archive(spark, data_dir)
    current_taxonomy = taxonomy.get_current_taxonomy(archive.taxonomy_files)
    return taxonomy.lint_keyword_lists(current_taxonomy, archive.watch_terms)


TAXONOMY_LINT_SQL = f"""
WITH {RULES_SQL},
listed AS (
    SELECT 'taxonomy' AS list_name, [category_pos, keyword_pos]::BIGINT[] AS place,
        keyword, category
    FROM entries WHERE version_no = (SELECT max(version_no) FROM entries)
    UNION ALL
    SELECT 'watchlist', [term_id], lower(keyword), category
    FROM watch_terms WHERE keyword <> '' AND category IS NOT NULL),
keywords AS (
    SELECT list_name, keyword, min(place) AS place, count(*) AS entry_count,
        count(DISTINCT category) AS category_count
    FROM listed GROUP BY ALL),
shadows AS (
    SELECT k.list_name, k.keyword, arg_min(e.keyword, e.place) AS shadowed_by
    FROM keywords k JOIN keywords e
        ON e.list_name = k.list_name AND contains(k.keyword, e.keyword) AND e.place < k.place
    GROUP BY ALL)
SELECT list_name, keyword, entry_count, category_count, shadowed_by
FROM keywords LEFT JOIN shadows USING (list_name, keyword)
WHERE entry_count > 1 OR shadowed_by IS NOT NULL
"""

_BY_VERSION_SQL = f"""{RULES_SQL},
versions AS (SELECT * FROM taxonomy_files WHERE version_no IN (SELECT version_no FROM entries)),
by_version AS (
    SELECT article_id, version_no, arg_min(category, rule_rank) AS category
    FROM news_articles JOIN version_rules ON contains(lower(title), keyword) GROUP BY ALL)
"""


def taxonomy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count article category transitions between consecutive taxonomy versions."""
    archive = Archive(spark, data_dir)
    versions = taxonomy.collect_valid_versions(archive.taxonomy_files)
    return taxonomy_history.backtest(archive.articles, versions)


TAXONOMY_BACKTEST_SQL = f"""
WITH {_BY_VERSION_SQL},
steps AS (
    SELECT lag(version_no) OVER (ORDER BY version_no) AS old_version, version_no AS new_version
    FROM versions)
SELECT old_version, new_version, coalesce(o.category, 'Unknown') AS old_category,
    coalesce(n.category, 'Unknown') AS new_category, count(*) AS article_count
FROM news_articles a JOIN steps ON old_version IS NOT NULL
LEFT JOIN by_version o ON o.article_id = a.article_id AND o.version_no = old_version
LEFT JOIN by_version n ON n.article_id = a.article_id AND n.version_no = new_version
GROUP BY ALL
"""


def as_of_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each article using the taxonomy version in effect at its arrival time."""
    archive = Archive(spark, data_dir)
    versions = taxonomy.collect_valid_versions(archive.taxonomy_files)
    return taxonomy_history.classify_as_of(archive.articles, versions)


AS_OF_ENRICHMENT_SQL = f"""
WITH {_BY_VERSION_SQL},
in_force AS (
    SELECT article_id, first(version_no ORDER BY valid_from DESC, version_no DESC) AS version_no
    FROM news_articles LEFT JOIN versions ON valid_from <= received_at GROUP BY article_id)
SELECT article_id, version_no, coalesce(category, 'Unknown') AS category
FROM in_force LEFT JOIN by_version USING (article_id, version_no)
"""
