"""Rule-based classification: assign each text the category of the first matching rule."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    flatten,
    get,
    lit,
    lower,
    rlike,
    transform,
    try_element_at,
)

from threatsift.functions.constants import typed_literal
from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.functions.text import literal_pattern
from threatsift.operators.keywords import matching_ranks

UNKNOWN = "Unknown"

# Minimum keyword length, in code points, for fuzzy matching to allow one substitution.
MIN_FUZZY_LENGTH = 7

# Up to this many rules, a CASE expression is about as fast as Aho-Corasick on headline-length
# text and needs no Python workers.
_MAX_INLINE_RULES = 64

# (prefilter substrings, regex). Every regex match must imply at least one prefilter match.
SearchSpec = tuple[list[str], str]


@dataclass(frozen=True)
class Rules:
    """Distinct lowercase keywords in priority order, with their categories. Ranks are 1-based."""

    keywords: Sequence[str] = ()
    categories: Sequence[str] = ()

    @classmethod
    def from_entries(cls, entries: Iterable[tuple[str, str]]) -> "Rules":
        """Build from (keyword, category) pairs. Duplicates keep their first position and last category."""
        categories = dict(entries)
        return cls(list(categories), list(categories.values()))

    def keyword(self, rank: Column | str) -> Column:
        return try_element_at(typed_literal(self.keywords, "array<string>"), rank)

    def rank(self, keyword: Column | str) -> Column:
        """Return the rank of a rule's keyword, or null if the keyword is null."""
        keyword = col(keyword) if isinstance(keyword, str) else keyword
        return array_position(
            typed_literal(self.keywords, "array<string>"), keyword
        ).cast("int")

    def category(self, rank: Column | str) -> Column:
        """Return the category of the rule at `rank`, or 'Unknown' if the rank is null."""
        category = try_element_at(typed_literal(self.categories, "array<string>"), rank)
        return coalesce(category, lit(UNKNOWN))

    @property
    def threat_categories(self) -> list[str]:
        return sorted(set(self.categories) - {UNKNOWN})


def is_flagged() -> Column:
    """Return a predicate that is true for rows classified into a threat category."""
    return col("category") != UNKNOWN


def classify(
    rows: DataFrame, text: str, rules: Rules, long_text: bool = False
) -> DataFrame:
    """Add the `keyword` and `category` of the first rule whose keyword occurs in the text.

    Uses case-insensitive substring matching and requires no shuffle. Unmatched or null text gets
    a null keyword and 'Unknown'. `long_text` selects an implementation that is faster for texts
    longer than a line or two; the result is the same.
    """
    if not rules.keywords:
        rank = lit(None).cast("int")
    elif long_text or len(rules.keywords) > _MAX_INLINE_RULES:
        rank = get(matching_ranks(col("lowered"), rules.keywords), 0)
    else:
        # Use hex literals so special characters in keywords need no escaping.
        when_clauses = [
            f"WHEN contains(lowered, string(X'{keyword.encode().hex()}')) THEN {rank}"
            for rank, keyword in enumerate(rules.keywords, start=1)
        ]
        rank = expr(f"CASE {' '.join(when_clauses)} END")
    return _apply_rank(rows, text, rules, rank)


def classify_whole_words(rows: DataFrame, text: str, rules: Rules) -> DataFrame:
    """Like `classify`, but only match keywords that have no adjacent letter or digit."""
    boundary = r"[^\p{L}\p{Nd}]"

    def build_whole_word_spec(keyword: str) -> tuple[list[str], str]:
        return [
            keyword
        ], rf"(?:\A|{boundary}){literal_pattern(keyword)}(?:{boundary}|\z)"

    return _apply_rank(
        rows, text, rules, _first_matching_rank(rules, build_whole_word_spec)
    )


def classify_tolerantly(rows: DataFrame, text: str, rules: Rules) -> DataFrame:
    """Like `classify`, but fuzzy-match long keywords, allowing one code point substitution."""

    def build_fuzzy_spec(keyword: str) -> tuple[list[str], str]:
        if len(keyword) < MIN_FUZZY_LENGTH:
            return [keyword], literal_pattern(keyword)
        variants = [
            f"{literal_pattern(keyword[:i])}.{literal_pattern(keyword[i + 1 :])}"
            for i in range(len(keyword))
        ]
        # A single substitution leaves at least one half intact, so prefilter on the halves.
        midpoint = len(keyword) // 2
        return [keyword[:midpoint], keyword[midpoint:]], "(?s)" + "|".join(variants)

    return _apply_rank(rows, text, rules, _first_matching_rank(rules, build_fuzzy_spec))


def matching_patterns(
    text: Column, prefilter_text: Column, specs: Iterable[SearchSpec]
) -> Column:
    """Return the 1-based ranks of all search specs whose regex matches the text.

    A single pass over `prefilter_text` selects candidate specs; only their regexes are evaluated.
    """
    patterns = []
    ranks_by_substring = defaultdict(list)
    for rank, (substrings, pattern) in enumerate(specs, start=1):
        patterns.append(pattern)
        for substring in substrings:
            ranks_by_substring[substring].append(rank)
    ranks = typed_literal(list(ranks_by_substring.values()), "array<array<int>>")
    prefilter_hits = matching_ranks(prefilter_text, list(ranks_by_substring))
    return F.filter(
        array_distinct(
            flatten(transform(prefilter_hits, lambda index: element_at(ranks, index)))
        ),
        lambda rank: rlike(
            text, element_at(typed_literal(patterns, "array<string>"), rank)
        ),
    )


def _first_matching_rank(
    rules: Rules, build_spec: Callable[[str], SearchSpec]
) -> Column:
    """Return the rank of the first matching rule, using `build_spec` for each keyword's search."""
    lowered = col("lowered")
    return array_min(
        matching_patterns(lowered, lowered, map(build_spec, rules.keywords))
    )


def _apply_rank(rows: DataFrame, text: str, rules: Rules, rank: Column) -> DataFrame:
    ranked_df = with_column_evaluated_once(
        rows.withColumn("lowered", lower(text)), "matched_rank", rank
    )
    return ranked_df.withColumns(
        {
            "keyword": rules.keyword("matched_rank"),
            "category": rules.category("matched_rank"),
        }
    ).drop("lowered", "matched_rank")
