"""Date and time column functions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    length,
    lit,
    lower,
    pmod,
    replace,
    split_part,
    trim,
    try_element_at,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from threatsift.functions.constants import typed_literal

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Items without a timestamp use their length modulo this value as a synthetic day index.
FALLBACK_DAYS = 364

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_MONTH_NUMBERS = {
    month_name: str(number)
    for number, full_name in enumerate(_MONTHS, start=1)
    for month_name in (full_name, full_name[:3])
}

_ISO = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_MONTH_FIRST = r"^[A-Za-z]{3,9} \d\d?, (?!0000)\d{4}\z"
_DAY_FIRST = r"^\d\d?-[A-Za-z]{3}-\d\d\z"


def publication_day(raw: Column | str) -> Column:
    """Parse a date formatted as 'March 5, 2024', 'Mar 5, 2024', '5-Mar-24' or '2024-03-05'.

    Parsing is case-insensitive and ignores leading and trailing spaces. Unsupported formats
    and invalid dates return null.
    """
    trimmed = trim(raw)
    month_lookup = typed_literal(_MONTH_NUMBERS, "map<string, string>")

    def build_date_string(year: Column, month_name: Column, day: Column) -> Column:
        month = try_element_at(month_lookup, lower(month_name))
        return concat(year, lit("-"), month, lit("-"), day)

    def get_part(separator: str, position: int) -> Column:
        return split_part(trimmed, lit(separator), lit(position))

    month_first = build_date_string(
        get_part(" ", 3), get_part(" ", 1), replace(get_part(" ", 2), lit(","))
    )
    day_first = build_date_string(
        concat(lit("20"), get_part("-", 3)), get_part("-", 2), get_part("-", 1)
    )
    return (
        when(trimmed.rlike(_MONTH_FIRST), month_first)
        .when(trimmed.rlike(_DAY_FIRST), day_first)
        .when(trimmed.rlike(_ISO), trimmed)
        .try_cast("date")
    )


def detect_date_format(raw: Column | str) -> Column:
    """Classify a date string as 'month_first', 'day_first', 'iso', 'missing' or 'other'."""
    trimmed = trim(raw)
    return (
        when(trimmed.rlike(_MONTH_FIRST), "month_first")
        .when(trimmed.rlike(_DAY_FIRST), "day_first")
        .when(trimmed.rlike(_ISO), "iso")
        .when(trimmed != "", "other")
        .otherwise("missing")
    )


def period_number(micros: Column, width: int) -> Column:
    """Return the time bucket index, using buckets of `width` microseconds from the Unix epoch."""
    return call_function("div", micros - pmod(micros, lit(width)), lit(width))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        period_number(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(date_col, weekday(date_col))


def hours_since_midnight(date_col: Column | str, instant: Column | str) -> Column:
    """Return hours from 00:00 UTC on `date_col` to `instant`; negative if `instant` is earlier."""
    midnight_micros = unix_date(date_col).cast("bigint") * MICROS_PER_DAY
    return (unix_micros(instant) - midnight_micros) / MICROS_PER_HOUR


def fallback_day(item: Column | str) -> Column:
    """Return a synthetic day index for an undated item: its length in code points, modulo 364."""
    return length(item) % FALLBACK_DAYS
