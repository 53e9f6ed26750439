"""Classify titles against multiple taxonomy versions.

Each title is scanned once for the combined keywords of all versions. Its category under each
version is then derived from those matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lit,
    lower,
    size,
    transform,
    unix_micros,
)

from threatsift.functions.constants import typed_literal
from threatsift.operators.classify import UNKNOWN
from threatsift.operators.keywords import matching_ranks
from threatsift.plans.taxonomy import TaxonomyVersion


def classify_as_of(
    articles: DataFrame, versions: Sequence[TaxonomyVersion]
) -> DataFrame:
    """Classify each article using the taxonomy version in effect when it was received."""
    history = _VersionHistory(
        sorted(versions, key=lambda v: (v.valid_from_micros, v.number))
    )
    start_times = typed_literal(
        [version.valid_from_micros for version in history.versions], "array<bigint>"
    )
    past_start_times = F.filter(
        start_times, lambda start: start <= unix_micros("received_at")
    )
    index = col("index")
    return articles.select(
        "article_id",
        history.hits("title").alias("hits"),
        (size(past_start_times) - 1).alias("index"),
    ).select(
        "article_id",
        history.number(index).alias("version_no"),
        history.category(index, col("hits")).alias("category"),
    )


def backtest(articles: DataFrame, versions: Sequence[TaxonomyVersion]) -> DataFrame:
    """Count articles per category transition between consecutive versions, including no change."""
    history = _VersionHistory(sorted(versions, key=lambda version: version.number))
    new_indices = typed_literal(list(range(1, len(versions))), "array<int>")
    new_index, hits = col("index"), col("hits")
    return (
        articles.select(history.hits("title").alias("hits"))
        .groupBy("hits")
        .count()
        .withColumn("index", explode(new_indices))
        .groupBy(
            history.number(new_index - 1).alias("old_version"),
            history.number(new_index).alias("new_version"),
            history.category(new_index - 1, hits).alias("old_category"),
            history.category(new_index, hits).alias("new_category"),
        )
        .agg(F.sum("count").alias("article_count"))
    )


class _VersionHistory:
    """Taxonomy versions encoded as array literals for lookup by index. -1 means no version."""

    def __init__(self, versions: list[TaxonomyVersion]):
        self.versions = versions
        self._keywords = sorted(
            {keyword for version in versions for keyword in version.rules.keywords}
        )

    def hits(self, text: str) -> Column:
        return matching_ranks(lower(text), self._keywords)

    def number(self, index: Column) -> Column:
        return get(
            typed_literal([v.number for v in self.versions], "array<bigint>"), index
        )

    def category(self, index: Column, hits: Column) -> Column:
        ranks = [
            {keyword: rank for rank, keyword in enumerate(v.rules.keywords)}
            for v in self.versions
        ]
        ranks = [
            [rank_map.get(keyword) for keyword in self._keywords] for rank_map in ranks
        ]
        version_ranks = get(typed_literal(ranks, "array<array<int>>"), index)
        min_rank = array_min(
            transform(hits, lambda hit: element_at(version_ranks, hit))
        )
        categories = typed_literal(
            [v.rules.categories for v in self.versions], "array<array<string>>"
        )
        return coalesce(get(get(categories, index), min_rank), lit(UNKNOWN))
