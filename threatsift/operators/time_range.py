"""Count events in a time range around each timestamp without a range join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from threatsift.functions.dates import period_number
from threatsift.operators.skew import skew_safe_join
from threatsift.sources.storage import materialize

_TIME_BUCKET_MICROS = 60_000_000

# Timeline marker roles, in the order they sort when timestamps are equal.
_RANGE_START, _EVENTS, _PROBE, _RANGE_END = range(4)


def match_events_in_range(
    probes: DataFrame, events: DataFrame, key: str, tolerance_micros: int
) -> DataFrame:
    """Match each probe to events with the same key within +/- `tolerance_micros`, inclusive.

    Both inputs need the key column, an `id` and a timestamp `at`. Returns the probes with
    `event_count` and `nearest_id`, the id of the closest event. Ties are broken by lowest id.

    Each count is the difference of two running totals over the key's timeline, so the cost scales
    with probes plus events rather than with their product.
    """
    probes = materialize(probes.withColumn("probe", unix_micros("at")))
    offset = when(_has_role(_RANGE_START), -tolerance_micros).when(
        _has_role(_RANGE_END), tolerance_micros
    )
    probe_markers = (
        probes.select(key, "probe")
        .distinct()
        .withColumn("role", explode(lit([_RANGE_START, _PROBE, _RANGE_END])))
        .withColumn("instant", col("probe") + offset.otherwise(0))
    )
    event_markers = (
        events.groupBy(key, unix_micros("at").alias("instant"))
        .agg(count("*").alias("events"), F.min("id").alias("id"))
        .select(key, "instant", "events", struct("instant", "id").alias("event"))
        .withColumn("role", lit(_EVENTS))
    )
    timeline = _add_running_event_stats(
        event_markers.unionByName(probe_markers, allowMissingColumns=True), key
    )

    def build_candidate(event_col: str) -> Column:
        gap = F.abs(col(f"{event_col}.instant") - col("probe"))
        in_range = _has_role(_PROBE) & (gap <= tolerance_micros)
        return when(in_range, struct(gap.alias("gap"), f"{event_col}.id"))

    signed_total = when(_has_role(_RANGE_END), col("total")).when(
        _has_role(_RANGE_START), -col("total")
    )
    probe_stats = (
        timeline.filter(~_has_role(_EVENTS))
        .groupBy(key, "probe")
        .agg(
            F.sum(signed_total).alias("event_count"),
            F.min(least(build_candidate("previous"), build_candidate("next")))[
                "id"
            ].alias("nearest_id"),
        )
    )
    return skew_safe_join(
        probes, materialize(probe_stats), [key, "probe"], salt_by="id"
    ).drop("probe")


def _has_role(role: int) -> Column:
    return col("role") == role


def _add_running_event_stats(markers: DataFrame, key: str) -> DataFrame:
    """Add the per-key running event `total` and the `previous` and `next` event to each marker.

    Rows are sorted only within one-minute buckets per key. Values from earlier and later buckets
    come from one aggregate row per bucket, so a hot key is not processed by a single task.
    """
    markers = materialize(
        markers.withColumn("slot", period_number(col("instant"), _TIME_BUCKET_MICROS))
    )

    def build_windows(partition_by: list[str], order_by: list[str], frame_end: int):
        window = Window.partitionBy(*partition_by).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return window.orderBy(*order_by), window.orderBy(*map(desc, order_by))

    earlier_buckets, later_buckets = build_windows([key], ["slot"], frame_end=-1)
    bucket_stats = (
        markers.groupBy(key, "slot")
        .agg(
            F.sum("events").alias("events"),
            F.max("event").alias("latest"),
            F.min("event").alias("earliest"),
        )
        .select(
            key,
            "slot",
            F.sum("events").over(earlier_buckets).alias("events_before"),
            F.max("latest").over(earlier_buckets).alias("last_before"),
            F.min("earliest").over(later_buckets).alias("first_after"),
        )
    )
    asc_window, desc_window = build_windows(
        [key, "slot"], ["instant", "role"], frame_end=Window.currentRow
    )
    zero = lit(0)
    return markers.join(bucket_stats, [key, "slot"]).withColumns(
        {
            "total": coalesce("events_before", zero)
            + coalesce(F.sum("events").over(asc_window), zero),
            "previous": coalesce(F.max("event").over(asc_window), "last_before"),
            "next": coalesce(F.min("event").over(desc_window), "first_after"),
        }
    )
