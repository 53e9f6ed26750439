"""Parse taxonomy files: `{"threat_categories": [{"category": ..., "keywords": [...]}, ...]}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    from_json,
    get,
    sha2,
    size,
    when,
)

from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.schemas import THREAT_CATEGORIES_TYPE

# Parsing as string would coerce numbers and objects into keywords. Variants keep their JSON type.
_FILE_SCHEMA = f"threat_categories {THREAT_CATEGORIES_TYPE.replace('string', 'variant')}, malformed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

_CATEGORIES_FIELD = "parsed.threat_categories"
_IS_WELL_FORMED_SQL = f"""
    parsed.malformed IS NULL AND forall({_CATEGORIES_FIELD}, element -> forall(
        array_append(coalesce(element.keywords, array()), element.category),
        value -> value IS NULL OR schema_of_variant(value) IN ('STRING', 'VOID')))
"""
_HAS_ENTRY_SQL = """
    exists(threat_categories, element -> element.category IS NOT NULL
        AND exists(element.keywords, keyword -> keyword != ''))
"""


def parse_taxonomies(files: DataFrame) -> DataFrame:
    """Parse each file's `content`, replacing it with `threat_categories` and `problem` columns.

    `problem` is 'malformed' for invalid JSON or a schema mismatch, 'no_keywords' if no category
    has a non-empty keyword, and null for a valid file.
    """
    taxonomy = when(
        _is_single_json_value(col("content")),
        from_json("content", _FILE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    parsed_df = with_column_evaluated_once(files, "parsed", taxonomy)
    categories = when(
        expr(_IS_WELL_FORMED_SQL), col(_CATEGORIES_FIELD).cast(THREAT_CATEGORIES_TYPE)
    )
    problem = when(col("threat_categories").isNull(), "malformed").when(
        ~expr(_HAS_ENTRY_SQL).eqNullSafe(True), "no_keywords"
    )
    return (
        with_column_evaluated_once(parsed_df, "threat_categories", categories)
        .withColumn("problem", problem)
        .drop("content", "parsed")
    )


def _is_single_json_value(content: Column) -> Column:
    """Check that the text is exactly one JSON value, since `from_json` ignores trailing content.

    The text is wrapped in an array with its own hash as a sentinel, which it cannot contain.
    """
    sentinel = sha2(content, 256)
    values = from_json(
        format_string('[%s, "%s"]', content, sentinel),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return (size(values) == 2) & (get(values, 1) == sentinel)
