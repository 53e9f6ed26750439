"""Skew-handling operators return the same rows as their naive equivalents."""

import random

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    spark_partition_id,
    timestamp_seconds,
)

from tests.brute_force import group_by
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.conditions import disable_partition_coalescing
from threatsift.operators import bloom, graph, skew
from threatsift.operators.ranking import first_per_key, top_n_per_key
from threatsift.operators.time_range import match_events_in_range
from threatsift.session import default_settings
from threatsift.sources.tables import Table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_edges() -> list[tuple[int, int]]:
    rng = random.Random(2)
    hub = [(0, leaf) for leaf in range(1, 100)]
    chain = [(node, node + 1) for node in range(99, 130)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(70)
    ]
    return hub + chain + random_edges + [(500, 500), (0, 1)]


def brute_force_nearest_sources(
    edges, sources: dict[int, int]
) -> dict[int, tuple[int, int]]:
    """Return (hops, origin) for each reachable node by relaxing edges until convergence."""
    best = {node: (0, origin) for node, origin in sources.items()}
    previous = None
    while best != previous:
        previous = dict(best)
        for src, dst in edges + [edge[::-1] for edge in edges]:
            if src in best:
                candidate = (best[src][0] + 1, best[src][1])
                best[dst] = min(candidate, best.get(dst, candidate))
    return best


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(900).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 50), 7) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    with disable_partition_coalescing(spark), default_settings(spark, NO_BROADCAST):
        joined_df = skew.skew_safe_join(df, lookup_df, ["key"], salt_by="id", how=how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        key_partitions = collect_rows(joined_df.select("key", spark_partition_id()))
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_duplicates_are_dropped_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    deduplicated_df = first_per_key(df, ["key"], [desc("id")])
    before_shuffle = get_executed_plan(deduplicated_df).split("Exchange")[1]
    assert "WindowGroupLimit" in before_shuffle
    assert_same_rows(deduplicated_df, [(98, 0), (99, 1)])
    with pytest.raises(ValueError, match="whole groups"):
        top_n_per_key(df, ["key"], ["id"], limit=5000)


def test_connected_components_across_partitions(spark):
    edges = make_skewed_edges()
    with disable_partition_coalescing(spark):
        edges_df = spark.createDataFrame(edges, "a long, b long").repartition(4)
        components = group_by(
            collect_rows(graph.connected_components(edges_df)), lambda row: row[1]
        )
    assert sum(map(len, components.values())) == len(
        {node for edge in edges for node in edge}
    )
    for component, members in components.items():
        assert {node for node, _ in members} == set(
            brute_force_nearest_sources(edges, {component: 0})
        )


@pytest.mark.parametrize("task_edges", [40, 1000])
def test_nearest_sources_in_large_and_small_components(spark, task_edges):
    edges = make_skewed_edges()
    sources = {5: 2**62 + 1, 6: 2**62, 210: 3, 230: -1, 999: 4}
    result_df = graph.nearest_sources(
        spark.createDataFrame(edges, "a long, b long"),
        spark.createDataFrame(sources.items(), "node long, origin long"),
        task_edges,
    )
    expected = [
        (node, *best)
        for node, best in brute_force_nearest_sources(edges, sources).items()
    ]
    assert_same_rows(result_df.select("node", "hops", "origin"), expected)


def test_time_range_join_matches_brute_force(spark):
    rng, max_gap_seconds = random.Random(4), 90

    def make_events(count: int, keys: str) -> list[tuple]:
        return [
            (rng.choice(keys), n, rng.randrange(-600, 600, 15)) for n in range(count)
        ]

    def to_df(rows):
        df = spark.createDataFrame(rows, "key string, id long, at long")
        return df.withColumn("at", timestamp_seconds("at"))

    probes = make_events(80, "abc")
    events = make_events(90, "aaaaaaaaab")
    expected = []
    for key, probe_id, probe_ts in probes:
        gaps = [
            (abs(ts - probe_ts), event_id) for k, event_id, ts in events if k == key
        ]
        in_range = [gap for gap in gaps if gap[0] <= max_gap_seconds]
        expected.append(
            (probe_id, len(in_range), min(in_range)[1] if in_range else None)
        )
    result_df = match_events_in_range(
        to_df(probes), to_df(events), "key", max_gap_seconds * 1_000_000
    )
    assert_same_rows(result_df.select("id", "event_count", "nearest_id"), expected)


def test_bloom_filter_scales_with_no_false_negatives_and_few_false_positives(spark):
    table = Table.scratch(spark, "filter", key=bloom.KEY_COLUMNS)
    for start, end in [(0, 10), (10, 9_000), (9_000, 16_000), (16_000, 60_000)]:
        bloom.BloomFilter(table).add(spark.range(start, end), "id", end - start)
    hits_df = (
        bloom.BloomFilter(table).screen(spark.range(120_000), "id").filter("maybe_seen")
    )
    is_added = col("id") < 60_000
    ((true_pos, false_pos),) = hits_df.agg(
        count_if(is_added), count_if(~is_added)
    ).collect()
    assert true_pos == 60_000 and false_pos < 0.02 * 60_000
    assert table.read().count() < 60_000 / 8
