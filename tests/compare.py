"""Helpers for comparing results, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    if isinstance(expected, (DataFrame, pa.Table)):
        expected = collect_rows(expected)
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows))
        for rows in (collect_rows(actual), expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"extra: {extra[:3]!r:.900}\nmissing: {missing[:3]!r:.900}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return float(f"{value:.11g}") if isinstance(value, float) else value
