"""Parse CSV files into records, retaining and flagging malformed ones.

Dialect: comma-delimited, with LF or CRLF line endings. A field that starts with a double quote may
contain commas, line breaks and doubled quotes. Backslashes, and quotes inside unquoted fields, are
literal characters. Empty lines are skipped, empty fields are null and whitespace is preserved.

Spark's CSV source is unsuitable here: it uses one header for all files, rewrites line endings
inside quoted fields and accepts files truncated inside a quoted field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
    zip_with,
)

from threatsift.functions.evaluation import with_column_evaluated_once

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field size.
# A field's two capture groups hold its quoted and unquoted parts.
QUOTED_PATTERN = r'"((?:[^"]++|"")*+)'
FIELD_PATTERN = rf'(?:{QUOTED_PATTERN}"?)?+((?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
_UNCLOSED_RECORD_PATTERN = rf"^(?:{FIELD_PATTERN},)*+{QUOTED_PATTERN}\z"


def read_records(files_df: DataFrame) -> DataFrame:
    """Parse each file's `content` into records, passing through the other columns.

    Each file produces one header row, with `record_no` 0, and one row per data record.
    - `header`: the file's column names, or null if the file has no records.
    - `record`: the raw record. `fields`: its parsed values.
    - `problem`: 'unclosed_quote', 'field_count' (mismatch with the header) or null.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    split_df = with_column_evaluated_once(
        files_df, "records", split_records(col("content"))
    )
    with_header_df = with_column_evaluated_once(
        split_df, "header", _fields(get("records", 0))
    )
    records_df = with_header_df.withColumn("last_no", size("records") - 1).select(
        *passthrough_cols,
        "header",
        "last_no",
        posexplode_outer("records").alias("record_no", "record"),
    )
    values = transform(_fields(col("record")), lambda field: nullif(field, lit("")))
    records_df = with_column_evaluated_once(records_df, "fields", values)
    # An unclosed quote runs to the end of the file, so only the last record can have one.
    is_unclosed = (col("record_no") == col("last_no")) & col("record").rlike(
        _UNCLOSED_RECORD_PATTERN
    )
    parse_error = when(is_unclosed, "unclosed_quote").when(
        size("fields") != size("header"), "field_count"
    )
    return with_column_evaluated_once(records_df, "problem", parse_error).select(
        *passthrough_cols,
        "header",
        coalesce("record_no", lit(0)).alias("record_no"),
        "record",
        "fields",
        "problem",
    )


def split_records(content: Column) -> Column:
    """Split file content into an array of raw records, including the header."""
    return array_remove(regexp_extract_all(content, lit(_RECORD_PATTERN), 1), "")


def is_header() -> Column:
    return col("record_no") == 0


def is_valid_record() -> Column:
    return ~is_header() & col("problem").isNull()


def has_header(expected_cols: Sequence[str]) -> Column:
    """Check whether the header of a record's file exactly matches `expected_cols`."""
    is_not_malformed_header = col("problem").isNull() | ~is_header()
    return is_not_malformed_header & col("header").eqNullSafe(lit(list(expected_cols)))


def get_field_by_name(name: str) -> Column:
    """Return the value of the first field named exactly `name`, or null if there is none."""
    return get("fields", (array_position("header", name) - 1).cast("int"))


def other_fields(known_cols: Sequence[str]) -> Column:
    """Return a map of a record's non-null values for all named columns not in `known_cols`."""

    def get_value(name: Column) -> Column:
        return get("fields", (array_position("header", name) - 1).cast("int"))

    extra_cols = array_except("header", lit([*known_cols, ""]))
    extra_fields = map_from_arrays(extra_cols, transform(extra_cols, get_value))
    return map_filter(extra_fields, lambda _, value: value.isNotNull())


def _fields(record: Column) -> Column:
    def extract_field_parts(group: int) -> Column:
        return regexp_extract_all(
            concat(lit(","), record), lit(f",{FIELD_PATTERN}"), group
        )

    return zip_with(
        extract_field_parts(1),
        extract_field_parts(2),
        lambda quoted, unquoted: concat(replace(quoted, lit('""'), lit('"')), unquoted),
    )
