"""Broadcast thresholds and DataFrame size estimates based on query plan statistics."""

from pyspark.sql import DataFrame

# Broadcast a table only if its known size is within the limit, and a key set only after counting
# it. Above these thresholds, joins fall back to a shuffle.
MAX_BROADCAST_BYTES = 8 << 20
MAX_BROADCAST_KEYS = 250_000

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the plan's size estimate: file size for scans, biased high after filters and joins."""
    return _get_plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def leaves_cores_idle(df: DataFrame) -> bool:
    """Return whether the input is too small for Spark to use all available cores."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        _get_plan_size_bytes(leaf_nodes.apply(i)) for i in range(leaf_nodes.size())
    )
    return (
        total_bytes < df.sparkSession.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES
    )


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
