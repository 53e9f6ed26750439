"""Content hashes that identify records and files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    octet_length,
    sha2,
    substring,
    to_json,
    unhex,
)


def content_hash(value: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of bytes or UTF-8 text, or null for null input."""
    return sha2(value, 256)


def row_hash(*fields: Column | str) -> Column:
    """Compute a stored record's key by hashing its non-null fields joined with '||'.

    Nulls are skipped, so ("a", null) and (null, "a") collide. Use `exact_hash` to distinguish
    such records.
    """
    return content_hash(concat_ws("||", *fields))


def field_lengths(*fields: Column | str) -> Column:
    """Return each field's length in bytes, or null for a null field.

    Records with the same `row_hash` differ if and only if these lengths differ.
    """
    return array(*[octet_length(field) for field in fields])


def exact_hash(*fields: Column | str) -> Column:
    """Compute a hash that distinguishes null from empty and is sensitive to field position."""
    return row_hash(to_json(field_lengths(*fields)), *fields)


def compact_key(value: Column | str) -> Column:
    """Return a 128-bit SHA-256 prefix, for grouping and joining without shuffling long strings."""
    return substring(unhex(content_hash(value)), 1, 16)
