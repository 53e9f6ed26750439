"""Helpers for converting small Python values to Spark literals."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single typed literal, constant-folded during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(inline(typed_literal(rows, f"array<struct<{schema}>>")))
