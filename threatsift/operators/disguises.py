"""Detect keywords that were obfuscated to evade the rules.

Text is first normalized with `fold_to_latin`, which handles accents, styled letters, homoglyphs
and invisible characters. Other obfuscations are ambiguous: '1' may be an i, an l or a digit, and
a separator may fall within a word or between two. A regex per keyword resolves these:

- Any letter may be repeated, or replaced by a lookalike digit or symbol (leetspeak).
- Separators between a keyword's words may be replaced by other separators, or omitted.
- Separators may also appear between letters, but then the match must align with word boundaries,
  apart from a plural s. 'ar son' and 'a.r.s.o.n' match arson; 'car song' doesn't.

A regex is only evaluated if the text's skeleton (canonical form) contains the keyword's skeleton.
This prefilter checks all keywords in a single pass, so additional rules add little cost.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_sort, col, regexp_replace, translate

from threatsift.functions.constants import create_literal_df
from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.functions.text import fold_to_latin, literal_pattern
from threatsift.operators.classify import Rules, matching_patterns

# Leetspeak digits and symbols that can replace each letter.
CHAR_SUBSTITUTIONS = {
    "a": "4@",
    "e": "3€",
    "i": "1!|",
    "l": "1!|",
    "o": "0",
    "s": "5$",
    "t": "7+",
}

_SEPARATOR = r"[\s\p{Z}\p{Pd}._*]"

# Bounded quantifiers keep matching time linear in the length of the text.
_MAX_SEPARATOR_LENGTH = 4
_MAX_REPEATS = 8


def with_obfuscated_match_ranks(df: DataFrame, text: str, rules: Rules) -> DataFrame:
    """Add `ranks`, the ascending ranks of all rules whose keyword occurs verbatim or obfuscated.

    The array is empty for null text. Requires no shuffle.
    """
    keyword_records = [{"keyword": keyword} for keyword in rules.keywords]
    keywords_df = create_literal_df(
        df.sparkSession, keyword_records, "keyword string"
    ).select(fold_to_latin("keyword").alias("bare"))
    specs = [
        ([skeleton] if skeleton else [], _build_obfuscation_pattern(normalized_keyword))
        for normalized_keyword, skeleton in keywords_df.select(
            "bare", _skeleton("bare")
        ).collect()
    ]
    normalized_df = with_column_evaluated_once(df, "bare_text", fold_to_latin(text))
    ranks = matching_patterns(col("bare_text"), _skeleton("bare_text"), specs)
    return with_column_evaluated_once(normalized_df, "ranks", array_sort(ranks)).drop(
        "bare_text"
    )


def _skeleton(normalized_text: Column | str) -> Column:
    """Canonicalize text: undo substitutions, map l to i, strip separators and collapse repeats."""
    char_map = {
        symbol: letter
        for letter, symbols in CHAR_SUBSTITUTIONS.items()
        for symbol in symbols
    } | {"l": "l"}
    translated = translate(
        normalized_text, "".join(char_map), "".join(char_map.values()).replace("l", "i")
    )
    return regexp_replace(
        regexp_replace(translated, f"{_SEPARATOR}+", ""), r"(?s)(.)(?=\1)", ""
    )


def _build_obfuscation_pattern(keyword: str) -> str:
    separator = f"{_SEPARATOR}{{0,{_MAX_SEPARATOR_LENGTH}}}"
    stripped = keyword.strip(" -_")
    prefix, _, suffix = keyword.partition(stripped) if stripped else (keyword, "", "")

    def build_pattern(letter_separator: str) -> str:
        parts = []
        for char, run in groupby(stripped.replace("-", " ").replace("_", " ")):
            run_length = len(list(run))
            variants = literal_pattern(char + CHAR_SUBSTITUTIONS.get(char, ""))
            run_pattern = f"(?:{letter_separator}[{variants}]){{{run_length},{run_length + _MAX_REPEATS}}}"
            parts.append(separator if char == " " else run_pattern)
        return "".join(parts)

    separated_pattern = (
        rf"(?<![\p{{L}}\p{{N}}]){build_pattern(separator)}s?(?![\p{{L}}\p{{N}}])"
    )
    return f"{literal_pattern(prefix)}(?:{build_pattern('')}|{separated_pattern}){literal_pattern(suffix)}"
