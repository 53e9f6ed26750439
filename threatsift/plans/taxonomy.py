"""Load taxonomy files and build the ordered rules used for all classification."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_distinct,
    desc,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    raise_error,
    row_number,
    shiftleft,
    size,
    unix_micros,
    when,
)

from threatsift.operators.classify import Rules
from threatsift.operators.keywords import (
    MAX_SHIPPED_KEYWORDS,
    resolve_keywords,
    with_matching_terms,
)
from threatsift.sources.storage import materialize
from threatsift.sources.tables import Table
from threatsift.sources.taxonomy import parse_taxonomies

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TaxonomyVersion:
    """A valid taxonomy version and the time it took effect."""

    number: int
    valid_from_micros: int
    rules: Rules


def load_taxonomy(files: DataFrame, category_table: Table) -> dict[int, str]:
    """Overwrite the category table with the latest valid taxonomy, in nested form.

    This is equivalent to loading the files sequentially in `version_no` order. If no file is valid,
    the table is left unchanged. Returns the rejection reason for each invalid version. Raises
    ValueError on duplicate version numbers, since their order would be ambiguous.
    """
    parsed = parse_taxonomies(files.select("version_no", "content"))
    statuses = parsed.select("version_no", "problem").collect()
    if len({row.version_no for row in statuses}) < len(statuses):
        raise ValueError(
            "taxonomy files need different numbers, as in '2~keywords.json'"
        )
    rejected = {row.version_no: row.problem for row in statuses if row.problem}
    for version_no, reason in sorted(rejected.items()):
        log.warning("refused taxonomy version %d: %s", version_no, reason)
    latest = _get_latest_valid_taxonomy(parsed)
    if any(row.problem is None for row in statuses):
        category_table.overwrite(latest)
    else:
        category_table.create_if_missing(latest.schema)
    return rejected


def list_categories(taxonomies: DataFrame) -> DataFrame:
    """Explode `threat_categories` into one row per element, without filtering or normalising."""
    return taxonomies.select(
        "version_no", posexplode("threat_categories").alias("index", "element")
    ).select(
        "version_no",
        (col("index") + 1).alias("category_pos"),
        "element.category",
        "element.keywords",
    )


def flatten(taxonomies: DataFrame) -> DataFrame:
    """Return one row per non-empty keyword of a non-null category, lower-cased, with positions."""
    return (
        list_categories(taxonomies)
        .filter(col("category").isNotNull())
        .select("*", posexplode("keywords").alias("index", "keyword"))
        .filter(col("keyword") != "")
        .select(
            "version_no",
            "category_pos",
            (col("index") + 1).alias("keyword_pos"),
            "category",
            lower("keyword").alias("keyword"),
        )
    )


def get_current_taxonomy(files: DataFrame) -> DataFrame:
    """Return the latest valid taxonomy as one nested row, as stored in the category table."""
    return _get_latest_valid_taxonomy(parse_taxonomies(files))


def build_rule_rows(taxonomies: DataFrame) -> DataFrame:
    """Return each version's distinct keywords with their `rule_rank` and `category`."""
    rank_window = Window.partitionBy("version_no").orderBy("position")
    return resolve_keywords(_flatten_with_position(taxonomies), "version_no").select(
        "version_no",
        "keyword",
        row_number().over(rank_window).alias("rule_rank"),
        "category",
    )


def collect_rules(taxonomy: DataFrame) -> Rules:
    """Collect one nested taxonomy, such as the category table's row, into classification rules."""
    return _build_rules(_collect_entries(taxonomy))


def collect_valid_versions(
    files: DataFrame, newest: int | None = None
) -> list[TaxonomyVersion]:
    """Collect valid versions in ascending version order. `newest` limits them to the latest N."""
    valid_taxonomies = parse_taxonomies(files).filter(col("problem").isNull())
    if newest is not None:
        valid_taxonomies = valid_taxonomies.orderBy(desc("version_no")).limit(newest)
    valid_from = dict(files.select("version_no", unix_micros("valid_from")).collect())
    return [
        TaxonomyVersion(version_no, valid_from[version_no], _build_rules(entries))
        for version_no, entries in groupby(
            _collect_entries(valid_taxonomies), lambda entry: entry.version_no
        )
    ]


def normalise_watch_terms(watch_terms: DataFrame) -> DataFrame:
    """Return the watch list's non-empty keywords, lower-cased, with `position` and `category`."""
    return watch_terms.filter(col("keyword") != "").select(
        col("term_id").alias("position"), lower("keyword").alias("keyword"), "category"
    )


def lint_keyword_lists(taxonomy: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Find duplicate or shadowed keywords within the taxonomy and within the watch list."""
    keyword_lists = {
        "taxonomy": _flatten_with_position(taxonomy),
        "watchlist": normalise_watch_terms(watch_terms).filter(
            col("category").isNotNull()
        ),
    }
    taxonomy_issues, watchlist_issues = (
        _lint_entries(entries).select(lit(name).alias("list_name"), "*")
        for name, entries in keyword_lists.items()
    )
    return taxonomy_issues.unionByName(watchlist_issues)


def _lint_entries(entries: DataFrame) -> DataFrame:
    keywords = materialize(
        entries.groupBy("keyword").agg(
            F.min("position").alias("position"),
            F.max("category").alias("category"),
            count("*").alias("entry_count"),
            count_distinct("category").alias("category_count"),
        )
    )
    # Match each keyword against its own list to find the earliest-listed keyword it contains,
    # avoiding a pairwise comparison. If that is a different keyword, this one is always shadowed.
    first_match = get("terms", 0).getField("keyword")
    return (
        with_matching_terms(keywords, "position", "keyword", keywords)
        .select(
            "keyword",
            "entry_count",
            "category_count",
            nullif(first_match, col("keyword")).alias("shadowed_by"),
        )
        .filter((col("entry_count") > 1) | col("shadowed_by").isNotNull())
    )


def _get_latest_valid_taxonomy(parsed: DataFrame) -> DataFrame:
    valid_taxonomies = parsed.filter(col("problem").isNull()).select(
        "version_no", "threat_categories"
    )
    return valid_taxonomies.orderBy(desc("version_no"), "threat_categories").limit(1)


def _flatten_with_position(taxonomies: DataFrame) -> DataFrame:
    position = shiftleft(col("category_pos").cast("bigint"), 32) + col("keyword_pos")
    return flatten(taxonomies).withColumn("position", position)


def _collect_entries(taxonomies: DataFrame) -> list[Row]:
    """Collect the rows of `flatten`, sorted by version and position. Fail on oversized versions."""
    keyword_count = size(F.flatten(array_compact("threat_categories.keywords")))
    size_error = raise_error(
        f"more than {MAX_SHIPPED_KEYWORDS} taxonomy keywords; keep a list this long as a "
        "watch list, which may have any length"
    )
    validated = taxonomies.filter(
        when(keyword_count > MAX_SHIPPED_KEYWORDS, size_error).otherwise(True)
    )
    return sorted(flatten(validated).collect())


def _build_rules(entries: Iterable[Row]) -> Rules:
    return Rules.from_entries((entry.keyword, entry.category) for entry in entries)
