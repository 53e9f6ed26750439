"""Ingestion and pre-load data quality queries for articles and news files."""

from pyspark.sql import DataFrame, SparkSession

from threatsift.plans import article_quality, articles, csv_quality
from threatsift.queries.archive import Archive
from threatsift.queries.shared_sql import ARRIVAL_DAY_SQL, DAYS_SQL, STORED_SQL
from threatsift.schemas import ARTICLE_FIELDS
from threatsift.sources.tables import Table


def text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files into a text table, deduplicating by content."""
    text_table = Table.scratch(spark, "text", **articles.TEXT_LAYOUT)
    quarantine_table = Table.scratch(
        spark, "text_quarantine", key=articles.QUARANTINE_KEY
    )
    articles.ingest_news_files(
        Archive(spark, data_dir).news_files, text_table, quarantine_table
    )
    return text_table.read().select("row_hash", "title", "text", "subject", "date_hash")


def text_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into the text table, inserting only new content."""
    text_table = Table.scratch(spark, "text", **articles.TEXT_LAYOUT)
    articles.merge_deliveries(Archive(spark, data_dir).articles, text_table)
    return text_table.read().select(
        "row_hash", "article_id", "batch_no", "title", "text", "subject", "date_hash"
    )


TEXT_MERGE_SQL = f"""
WITH {STORED_SQL}
SELECT row_hash, article_id, batch_no, title, text, subject, date_hash FROM stored
"""


def date_key_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated articles partitioned by date key and count the rows per partition."""
    text_table = Table.scratch(
        spark, "text", key=["row_hash"], partition_by=["date_key"]
    )
    deduplicated_df = articles.deduplicate_articles(Archive(spark, data_dir).articles)
    text_table.overwrite(articles.with_date_key(deduplicated_df))
    return articles.count_by_date_key(text_table.read())


DATE_KEY_WRITE_SQL = f"""
WITH {STORED_SQL}
SELECT
    nullif(left(lower(regexp_replace(trim(date, ' '), '[^a-zA-Z0-9_-]', '_', 'g')), 100), '')
        AS date_key,
    count(*) AS article_count, count(DISTINCT date) AS spellings
FROM stored GROUP BY date_key
"""


def text_table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text table and describe its partitions from the data files."""
    text_table = Table.scratch(spark, "text", **articles.TEXT_LAYOUT)
    text_table.overwrite(
        articles.deduplicate_articles(Archive(spark, data_dir).articles)
    )
    return articles.describe_partitions(text_table)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file's header, bad records and multiline records; quarantine bad records."""
    quarantine_table = Table.scratch(spark, "csv_quarantine")
    return csv_quality.audit_files(
        Archive(spark, data_dir).news_files, quarantine_table
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's CSV records as rejected, duplicate or stored."""
    return csv_quality.reconcile_load(Archive(spark, data_dir).news_files)


def csv_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column names and types to detect schema drift before loading."""
    return csv_quality.infer_schemas(Archive(spark, data_dir).news_files)


def csv_conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the records of all CSV files to a common schema and write them to one table."""
    conformed_table = Table.scratch(spark, "conformed")
    conformed_table.overwrite(
        csv_quality.conform_records(Archive(spark, data_dir).news_files)
    )
    return conformed_table.read()


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-batch duplicates, previously stored articles and new articles per delivery."""
    return article_quality.count_duplicates(Archive(spark, data_dir).articles)


DUPLICATE_COUNT_SQL = f"""
WITH {STORED_SQL},
offered AS (
    SELECT batch_no, count(*) AS row_count, count(DISTINCT row_hash) AS contents,
        count(*) FILTER (article_id IN (SELECT article_id FROM stored)) AS inserted
    FROM hashed GROUP BY batch_no)
SELECT batch_no, row_count, row_count - contents AS repeats_removed,
    contents - inserted AS already_stored, inserted
FROM offered
"""


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions between distinct articles, of which ingestion would keep only one."""
    return article_quality.find_hash_collisions(Archive(spark, data_dir).articles)


ROW_HASH_COLLISIONS_SQL = f"""
WITH {STORED_SQL}
SELECT row_hash, count(DISTINCT [title, text, subject, date]) AS variants, count(*) AS row_count,
    min(article_id) AS first_article_id
FROM hashed GROUP BY row_hash HAVING variants > 1
"""


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit undated, future-dated and late-arriving articles by delivery and date format."""
    return article_quality.audit_dates(Archive(spark, data_dir).articles)


DATE_AUDIT_SQL = rf"""
WITH {DAYS_SQL},
dated AS (
    SELECT batch_no, date, trim(date, ' ') AS spelled, {ARRIVAL_DAY_SQL} - day AS days_late
    FROM news_articles LEFT JOIN days USING (date))
SELECT batch_no, CASE
        WHEN coalesce(spelled, '') = '' THEN 'missing'
        WHEN regexp_full_match(spelled, '[A-Za-z]{{3,9}} \d\d?, \d{{4}}')
            AND spelled NOT LIKE '%0000' THEN 'month_first'
        WHEN regexp_full_match(spelled, '\d\d?-[A-Za-z]{{3}}-\d\d') THEN 'day_first'
        WHEN regexp_full_match(spelled, '\d{{4}}-\d\d-\d\d') AND spelled NOT LIKE '0000%' THEN 'iso'
        ELSE 'other' END AS spelling,
    count(*) AS article_count, count(DISTINCT [date]) AS partitions,
    count(*) FILTER (days_late IS NULL) AS undated, count(*) FILTER (days_late < 0) AS postdated,
    max(days_late)::INT AS max_days_late
FROM dated GROUP BY ALL
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the article columns for nulls, blanks, distinct values and lengths."""
    return article_quality.profile_columns(
        Archive(spark, data_dir).articles, ARTICLE_FIELDS
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
        coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
        count(*) AS distinct_count, max(length(value))::INT AS max_length,
        coalesce(max(n), 0) AS top_count
    FROM (SELECT {name} AS value, count(*) AS n FROM news_articles GROUP BY value)
    """ for name in ARTICLE_FIELDS)
