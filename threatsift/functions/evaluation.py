"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate the expression only once per row.

    The optimizer inlines a column's expression into every downstream filter that references it.
    Exploding a single-element array acts as an optimization barrier without changing the rows.
    """
    return df.withColumn(name, explode_outer(array(expr)))
