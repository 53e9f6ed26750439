"""Multi-keyword substring matching.

A keyword matches anywhere in the lowercased text, including inside a word. Keywords are
literal strings and must already be lowercase and in priority order.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lower,
    max_by,
    regexp_extract_all,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from threatsift.functions.constants import typed_literal
from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.functions.text import literal_pattern
from threatsift.operators.skew import skew_safe_join

# Maximum number of keywords to serialize to every task. Longer lists are matched with a join.
MAX_SHIPPED_KEYWORDS = 200_000

# Up to this many keywords, a regex prefilter rejects non-matching texts faster than the
# Aho-Corasick automaton can scan them.
_MAX_SCREENED_KEYWORDS = 300

_TERM = pa.struct(
    [("position", pa.int64()), ("keyword", pa.string()), ("category", pa.string())]
)


def matching_ranks(lowercase_text: Column, keywords: Sequence[str]) -> Column:
    """Return the ascending 1-based ranks of all keywords in the text; empty for null text."""
    return _search(keywords, pa.array(range(1, len(keywords) + 1), pa.int32()))(
        lowercase_text
    )


def resolve_keywords(entries_df: DataFrame, *scope: str) -> DataFrame:
    """Deduplicate a keyword list (`position`, `keyword`, `category`) to one row per keyword.

    A duplicated keyword keeps its first position and its last category.
    `scope` names the columns that identify each list when there are several.
    """
    return entries_df.groupBy(*scope, "keyword").agg(
        F.min("position").alias("position"),
        max_by("category", "position").alias("category"),
    )


def with_matching_terms(
    rows: DataFrame, id_col: str, text: str, terms_df: DataFrame
) -> DataFrame:
    """Add `terms`, an array of all terms whose keyword occurs in the text, ordered by position.

    `terms_df` has one row per `keyword`, with `position` and `category`, and can be any size.
    `id_col` must uniquely identify each row.
    """
    terms_df = terms_df.select(*_TERM.names)
    collected_terms = terms_df.limit(MAX_SHIPPED_KEYWORDS + 1).toArrow()
    if collected_terms.num_rows > MAX_SHIPPED_KEYWORDS:
        return _join_terms(rows, id_col, text, terms_df)
    collected_terms = pa.array(collected_terms.sort_by("position").to_pylist(), _TERM)
    search_udf = _search(collected_terms.field("keyword").to_pylist(), collected_terms)
    return with_column_evaluated_once(rows, "terms", search_udf(lower(text)))


def _search(keywords: Sequence[str], labels: pa.Array):
    """Build a UDF that returns the labels of all matching keywords in one Aho-Corasick pass."""
    keywords = list(keywords)
    prefilter = None
    if len(keywords) <= _MAX_SCREENED_KEYWORDS:
        prefilter = "|".join(map(literal_pattern, keywords))

    @arrow_udf(from_arrow_type(pa.list_(labels.type)))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, keyword in enumerate(keywords):
            automaton.add_word(keyword, index)
        automaton.make_automaton()
        for texts in batches:
            is_candidate = (
                pc.match_substring_regex(texts, prefilter)
                if prefilter
                else texts.is_valid()
            )
            row_indices = pc.indices_nonzero(
                pc.and_(is_candidate, bool(keywords))
            ).to_numpy()
            matches = [
                sorted({index for _, index in automaton.iter(text)})
                for text in texts.take(row_indices).to_numpy(zero_copy_only=False)
            ]
            sizes = np.zeros(len(texts) + 1, np.int32)
            sizes[row_indices + 1] = [len(row_matches) for row_matches in matches]
            matched_labels = labels.take(
                np.fromiter(chain.from_iterable(matches), np.int32)
            )
            yield pa.ListArray.from_arrays(sizes.cumsum(dtype=np.int32), matched_labels)

    return search


def _join_terms(
    rows: DataFrame, id_col: str, text: str, terms_df: DataFrame
) -> DataFrame:
    """Match a list too large to send to tasks by joining on keyword-length character n-grams."""
    lengths = [
        row[0] for row in terms_df.select(F.length("keyword")).distinct().collect()
    ]
    patterns = typed_literal(
        [f"(?s)(?=(.{{{length}}}))." for length in lengths], "array<string>"
    )
    ngrams = array_distinct(regexp_extract_all("lowered", col("pattern"), 1))
    ngrams_df = rows.select(
        id_col, lower(text).alias("lowered"), explode(patterns).alias("pattern")
    ).select(id_col, explode(ngrams).alias("keyword"))
    # The collected list is bounded by the row's text: each n-gram matches at most one keyword.
    matches_df = (
        skew_safe_join(ngrams_df, terms_df, ["keyword"], salt_by=id_col)
        .groupBy(id_col)
        .agg(array_sort(collect_list(struct(*_TERM.names))).alias("terms"))
    )
    return rows.join(matches_df, id_col, "left").withColumn(
        "terms", coalesce("terms", array())
    )
