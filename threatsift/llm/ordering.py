"""Compute global running totals without shuffling all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    spark_partition_id,
    when,
)

from threatsift.functions.constants import typed_literal
from threatsift.sources.storage import MaterializeFn, materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
    materialize_fn: MaterializeFn = materialize,
) -> DataFrame:
    """Add a column per expression with its sum over all preceding rows (exclusive prefix sum).

    Rows are range-partitioned by `order_by`, and each partition is summed by one task. End
    `order_by` with a high-cardinality column so that a skewed leading key spans partitions. The
    partitions are materialized because Spark would otherwise resample the range boundaries on
    each evaluation. This scans `df` twice.
    """
    partitioned = materialize_fn(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    window = (
        Window.partitionBy("range_no").orderBy(*order_by).rowsBetween(*_PRECEDING_ROWS)
    )
    totals = {
        name: col(name) + coalesce(F.sum(expr).over(window), lit(0))
        for name, expr in sum_exprs.items()
    }
    return (
        with_partition_offsets(partitioned, sum_exprs)
        .withColumns(totals)
        .drop("range_no")
    )


def with_partition_offsets(df: DataFrame, sum_exprs: Mapping[str, Column]) -> DataFrame:
    """Add each expression's sum over all rows with a lower partition id (`range_no`).

    Only one aggregate row per partition goes through the unpartitioned window and is broadcast.
    """
    sums = df.groupBy("range_no").agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    window = Window.orderBy("range_no").rowsBetween(*_PRECEDING_ROWS)
    offsets = sums.withColumns(
        {name: coalesce(F.sum(name).over(window), lit(0)) for name in sum_exprs}
    )
    return df.join(broadcast(offsets), "range_no")


def find_interval(position: Column, starts: list[int]) -> Column:
    """Binary search the sorted `starts` for the index of the last value <= `position`."""
    starts_array = typed_literal(starts, "array<long>")
    strides = [1 << bit for bit in reversed(range(len(starts).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(starts_array, index + stride) <= position, index + stride
        ).otherwise(index)

    return aggregate(typed_literal(strides, "array<int>"), lit(0), advance)
