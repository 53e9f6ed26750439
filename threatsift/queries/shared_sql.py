"""Common table expressions (CTEs) shared by the SQL queries."""

# elements: one row per category in each parseable taxonomy file. entries: their valid keywords.
# version_rules: ranked rules for every version. rules: ranked rules for the latest valid version.
RULES_SQL = """
elements AS (
    SELECT version_no, unnest(listed) AS element, generate_subscripts(listed, 1) AS category_pos
    FROM (
        SELECT version_no, from_json(
            try_cast(content AS JSON),
            '{"threat_categories": [{"category": "VARCHAR", "keywords": ["VARCHAR"]}]}'
        ).threat_categories AS listed
        FROM taxonomy_files)),
entries AS (
    SELECT version_no, category_pos::INT AS category_pos, keyword_pos::INT AS keyword_pos,
        category, lower(keyword) AS keyword
    FROM (
        SELECT version_no, category_pos, element.category, unnest(element.keywords) AS keyword,
            generate_subscripts(element.keywords, 1) AS keyword_pos
        FROM elements)
    WHERE category IS NOT NULL AND keyword <> ''),
version_rules AS (
    SELECT version_no, keyword, arg_max(category, [category_pos, keyword_pos]) AS category,
        row_number() OVER (
            PARTITION BY version_no ORDER BY min([category_pos, keyword_pos]))::INT AS rule_rank
    FROM entries GROUP BY version_no, keyword),
rules AS (SELECT * FROM version_rules WHERE version_no = (SELECT max(version_no) FROM entries))
"""

# hashed: all articles with their hashes. stored: deduplicated by content, keeping the earliest.
STORED_SQL = """
hashed AS (
    SELECT *, sha256(concat_ws('||', title, text, subject, date)) AS row_hash,
        sha256(date) AS date_hash
    FROM news_articles),
stored AS (
    SELECT * FROM hashed
    QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY batch_no, article_id) = 1)
"""

# days: maps each distinct, parseable date string to its publication date.
DAYS_SQL = r"""
days AS (
    SELECT date, day FROM (
        SELECT date, trim(date, ' ') AS spelled, CASE
            WHEN regexp_full_match(spelled, '[A-Za-z]+ \d\d?, \d{4}')
                THEN try_strptime(spelled, ['%B %d, %Y', '%b %d, %Y'])
            WHEN regexp_full_match(spelled, '\d\d?-[A-Za-z]{3}-\d\d')
                THEN try_strptime(regexp_replace(spelled, '\d\d$', '20\0'), '%d-%b-%Y')
            WHEN regexp_full_match(spelled, '\d{4}-\d\d-\d\d')
                THEN try_strptime(spelled, '%Y-%m-%d')
            END::DATE AS day
        FROM (SELECT DISTINCT date FROM news_articles))
    WHERE year(day) > 0)
"""

# The UTC date of `received_at`.
ARRIVAL_DAY_SQL = "make_timestamp(epoch_us(received_at))::DATE"

# verdicts: the latest non-null label for each reviewed article.
VERDICTS_SQL = """
verdicts AS (
    SELECT article_id, label AS verdict FROM article_reviews WHERE label IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY article_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
"""


def build_classification_sql(relation: str, text: str) -> str:
    """Build a subquery that adds the `keyword` and `category` of the first rule matching `text`."""
    return f"""(
    SELECT t.*, hit.keyword, coalesce(hit.category, 'Unknown') AS category
    FROM {relation} t LEFT JOIN (
        SELECT value, arg_min(keyword, rule_rank) AS keyword,
            arg_min(category, rule_rank) AS category
        FROM (SELECT DISTINCT {text} AS value FROM {relation})
        JOIN rules ON contains(lower(value), keyword)
        GROUP BY value) hit ON hit.value = t.{text})"""


# classified: all articles, classified by title. text_results: the same for deduplicated articles.
CLASSIFIED_SQL = f"""{RULES_SQL}, {STORED_SQL},
classified AS {build_classification_sql("hashed", "title")},
text_results AS {build_classification_sql("stored", "title")}
"""
