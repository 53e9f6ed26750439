"""Text cleaning and tokenization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

MAX_FOLDER_KEY_LENGTH = 100

# Leetspeak characters mapped to the letters they replace.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Lowercase Cyrillic and Greek letters mapped to the Latin letters they resemble in either case.
_HOMOGLYPHS = dict(
    zip("авекмнорстухѕіј" + "αβεζηικμνορτυχ", "abekmhopctyxsij" + "abezhikmnoptyx")
)
# Unicode blocks of accented, letter-like, circled, full-width and mathematical characters.
_DECOMPOSABLE_RANGES = [
    range(0xC0, 0x250),
    range(0x1E00, 0x1F00),
    range(0x2100, 0x2150),
    range(0x2460, 0x2500),
    range(0xFF00, 0xFF5F),
    range(0x1D400, 0x1D800),
]


def is_blank(value: Column | str) -> Column:
    """Return whether a string is empty or contains only spaces, or null for null input."""
    return trim(value) == ""


def folder_key(value: Column | str) -> Column:
    """Sanitize text into a readable directory name, or null if the result is empty.

    For example, 'March 5, 2024 ' becomes 'march_5__2024'.
    """
    sanitized = lower(regexp_replace(trim(value), "[^a-zA-Z0-9_-]", "_"))
    return nullif(substring(sanitized, 1, MAX_FOLDER_KEY_LENGTH), lit(""))


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    content = col(content) if isinstance(content, str) else content
    return make_valid_utf8(content.cast("string"))


def strip_tags(html: Column) -> Column:
    """Replace each tag, from a '<' to the next '>', with a single space."""
    # No tag can close after the last '>'. Excluding that tail keeps the regex search linear on
    # pages with many unclosed '<'.
    tail = substring_index(html, ">", -1)
    head = left(html, length(html) - length(tail))
    return concat(regexp_replace(head, "<[^>]*+>", " "), tail)


def fold_to_latin(text: Column | str) -> Column:
    """Lowercase text and map accented letters, styled letters and homoglyphs to plain Latin.

    Removes combining marks and invisible characters. 'ＲⓘÖТ' becomes 'riot'.
    """
    lowered = lower(text)
    translated = translate(
        lowered, "".join(_build_folding_map()), "".join(_build_folding_map().values())
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowered).otherwise(
        regexp_replace(translated, r"[\p{M}\p{Cf}]", "")
    )


def plain_spelling(text: Column | str) -> Column:
    """Apply `fold_to_latin`, decode leetspeak and collapse separators into single spaces.

    For example, 'ÉM3UTE' becomes 'emeute', and 'armed -- raid' becomes 'armed raid'.
    """
    translated = translate(
        fold_to_latin(text),
        "".join(_LEET_SUBSTITUTIONS),
        "".join(_LEET_SUBSTITUTIONS.values()),
    )
    return regexp_replace(translated, r"[\s\p{Z}\p{Pd}_]+", " ")


def words(text: Column | str, letter: str = r"\p{L}") -> Column:
    """Tokenize lowercased text into maximal runs of letters. Null input yields an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(f"{letter}+"), 0)


def literal_pattern(text: str) -> str:
    """Escape text so that it matches literally in both Java and RE2 regular expressions."""
    return "".join(
        c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text
    )


@cache
def _build_folding_map() -> dict[str, str]:
    """Build the character-to-ASCII translation map.

    Covers homoglyphs and characters whose NFKD form is one ASCII base plus any combining marks.
    """
    mapping = dict(_HOMOGLYPHS)
    for character in (
        chr(code_point) for block in _DECOMPOSABLE_RANGES for code_point in block
    ):
        base, *marks = unicodedata.normalize("NFKD", character)
        if base.isascii() and all(map(unicodedata.combining, marks)):
            mapping[character] = base.lower()
    return mapping
