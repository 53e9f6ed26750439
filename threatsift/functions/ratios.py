"""Ratios between counts. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    nullif,
    regexp_replace,
    sqrt,
    try_divide,
    try_multiply,
)

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def percentage(count: Column | str, total: Column | str) -> Column:
    """Return 100 * count / total, unrounded."""
    return try_divide(try_multiply(count, lit(100.0)), total)


def format_percentage(count: Column, total: Column) -> Column:
    """Format a percentage rounded half up to two decimals, e.g. '12.0%', '6.2%' or '0.35%'.

    Integer arithmetic keeps ties exact; in floating point, 1.005 would round down.
    """
    basis_points = call_function(
        "div", count * 20_000 + total, nullif(total * 2, lit(0))
    )
    formatted = (
        (basis_points.cast("decimal(20, 0)") / 100)
        .cast("decimal(22, 2)")
        .cast("string")
    )
    return concat(regexp_replace(formatted, "0$", ""), lit("%"))


def two_proportion_z_score(
    count: Column, total: Column, baseline_count: Column, baseline_total: Column
) -> Column:
    """Return the two-proportion z-score, positive when the proportion exceeds the baseline."""
    pooled = try_divide(count + baseline_count, total + baseline_total)
    weight = try_divide(lit(1), total) + try_divide(lit(1), baseline_total)
    difference = try_divide(count, total) - try_divide(baseline_count, baseline_total)
    return try_divide(difference, sqrt(pooled * (1 - pooled) * weight))


def wilson_upper_bound(count: Column, total: Column) -> Column:
    """Return the upper bound of the 95% Wilson score interval for a proportion."""
    margin = _Z_95 * sqrt(try_divide(count, total) * (total - count) + _Z_95**2 / 4)
    return (count + _Z_95**2 / 2 + margin) / (total + _Z_95**2)
