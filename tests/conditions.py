"""Helpers for simulating large-cluster conditions on small datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when

from threatsift.session import default_settings

INJECTED_FAILURE_MESSAGE = "failure made up for the test"


def disable_partition_coalescing(spark: SparkSession):
    """Prevent AQE from coalescing a small shuffle into a single partition."""
    return default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def inject_failure(df: DataFrame, column: str, where: str) -> DataFrame:
    """Return a DataFrame that raises when `column` is evaluated for a row matching `where`."""
    return df.withColumn(
        column,
        when(expr(where), raise_error(INJECTED_FAILURE_MESSAGE)).otherwise(col(column)),
    )
