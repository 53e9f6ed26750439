"""Connected components and multi-source BFS for graphs with high-degree nodes and long paths.

A graph is a DataFrame of undirected edges (`a`, `b`) whose node IDs share a sortable type.
Each iteration is checkpointed to shared storage, which keeps query plans short and limits
recomputation after an executor loss to one iteration.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from threatsift.operators.skew import skew_safe_join
from threatsift.sources.storage import MaterializeFn, materialize, temporary_steps

# A component is traversed in a single task only if it is known to have at most this many edges.
MAX_EDGES_PER_TASK = 250_000

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CONTRACTION = 25

# Number of distributed BFS hops before the remaining edges are split by component size again.
_HOPS_BETWEEN_SPLITS = 8


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `node` and `component` for every edge endpoint. A component's ID is one of its nodes.

    In each iteration, every task contracts its local edges into stars rooted at their
    minimum-weight node. A node assigned different roots by different tasks links those roots,
    and these links form the next, smaller graph. Weights are rehashed every iteration, so a path
    of n nodes takes about log n iterations. A task emits one row for a high-degree node rather
    than one per edge.
    """
    with temporary_steps(edges_df.sparkSession) as checkpoint:
        return materialize(_compute_components(edges_df, checkpoint))


def _compute_components(edges_df: DataFrame, checkpoint: MaterializeFn) -> DataFrame:
    node_type = edges_df.schema["a"].dataType.simpleString()
    min_weight_root = min_by("root", "weight").over(Window.partitionBy("node"))
    mappings = []
    while True:
        weights = {
            f"weight_{endpoint}": xxhash64(endpoint, lit(len(mappings)))
            for endpoint in "ab"
        }
        # Sort so that a retried task contracts its edges in the same batches.
        stars_df = checkpoint(
            edges_df.sortWithinPartitions("a", "b")
            .withColumns(weights)
            .mapInPandas(
                _contract_edges, f"node {node_type}, root {node_type}, weight long"
            )
            .withColumn("component", min_weight_root)
        )
        mappings.append(stars_df.select("node", "component").distinct())
        links_df = stars_df.where(col("root") != col("component")).select(
            "root", "component"
        )
        if links_df.isEmpty():
            break
        edges_df = links_df.distinct().toDF("a", "b")
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        final_labels_df = checkpoint(labels_df).toDF("component", "final")
        joined_df = skew_safe_join(
            mapping_df, final_labels_df, ["component"], salt_by="node", how="left"
        )
        labels_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels_df


def nearest_sources(
    edges_df: DataFrame,
    sources_df: DataFrame,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return each reachable node's distance in `hops` to its nearest source, and that `origin`.

    `sources_df` has one row per `node`, with an integer `origin`; the lowest origin breaks ties.
    Small components are partitioned across tasks and traversed in one step, regardless of their
    diameter. Large ones use distributed BFS until the remaining edges form small components.
    """
    with temporary_steps(edges_df.sparkSession) as checkpoint:
        edges_df, frontier_df = checkpoint(edges_df.select("a", "b")), checkpoint(
            sources_df
        )
        visited_dfs, hops = [frontier_df.withColumn("hops", lit(0))], 0
        while True:
            small_components_df, edges_df = _split_by_size(
                edges_df, max_edges_per_task, checkpoint
            )
            visited_dfs.append(
                _bfs_per_partition(small_components_df, frontier_df, hops)
            )
            for _ in range(_HOPS_BETWEEN_SPLITS):
                if edges_df.isEmpty() or frontier_df.isEmpty():
                    return materialize(reduce(DataFrame.unionByName, visited_dfs))
                edges_df, frontier_df = _advance_frontier(
                    edges_df, frontier_df, checkpoint
                )
                hops += 1
                visited_dfs.append(frontier_df.withColumn("hops", lit(hops)))


def _contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the minimum-weight node connected to it within each chunk of edges."""
    for edges_pdf in map(pd.concat, batched(batches, _BATCHES_PER_CONTRACTION)):
        codes, nodes = pd.factorize(pd.concat([edges_pdf["a"], edges_pdf["b"]]))
        weights = np.empty(len(nodes), np.int64)
        weights[codes] = pd.concat([edges_pdf["weight_a"], edges_pdf["weight_b"]])
        weight_order = weights.argsort()
        nodes = nodes[weight_order]
        weights = weights[weight_order]
        endpoints = weight_order.argsort()[codes].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame(
            {"node": nodes, "root": nodes[root], "weight": weights[root]}
        )


def _split_by_size(
    edges_df: DataFrame, max_edges_per_task: int, checkpoint: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return the edges of small components, hashed by component into `piece`, and of large ones."""
    components_df = connected_components(edges_df).toDF("a", "component")
    labelled_df = checkpoint(
        skew_safe_join(edges_df, components_df, ["a"], salt_by="b")
    )
    large_df = checkpoint(
        labelled_df.groupBy("component")
        .count()
        .where(col("count") > max_edges_per_task)
    )
    salted_df = labelled_df.withColumn("edge", xxhash64("a", "b"))
    sized_df = skew_safe_join(
        salted_df, large_df, ["component"], salt_by="edge", how="left"
    )
    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, 4 * labelled_df.count() // max_edges_per_task)
    partition_id = pmod(xxhash64("component"), lit(num_partitions)).alias("piece")
    is_small = isnull("count")
    return sized_df.where(is_small).select("a", "b", partition_id), sized_df.where(
        ~is_small
    ).select("a", "b")


def _advance_frontier(
    edges_df: DataFrame, frontier_df: DataFrame, checkpoint: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Run one BFS hop and return (edges not incident to the frontier, next frontier)."""
    joined_df = checkpoint(_with_origins(edges_df, frontier_df))
    a_in_frontier = col("origin_a").isNotNull()
    b_in_frontier = col("origin_b").isNotNull()
    next_frontier_df = (
        joined_df.where(a_in_frontier != b_in_frontier)
        .groupBy(when(a_in_frontier, col("b")).otherwise(col("a")).alias("node"))
        .agg(F.min(coalesce("origin_a", "origin_b")).alias("origin"))
    )
    return joined_df.where(~a_in_frontier & ~b_in_frontier).select(
        "a", "b"
    ), checkpoint(next_frontier_df)


def _with_origins(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Add `origin_a` and `origin_b`, which are null for endpoints that are not sources."""
    sources_df = sources_df.select("node", "origin")
    edges_df = skew_safe_join(
        edges_df, sources_df.toDF("a", "origin_a"), ["a"], salt_by="b", how="left"
    )
    return skew_safe_join(
        edges_df, sources_df.toDF("b", "origin_b"), ["b"], salt_by="a", how="left"
    )


def _bfs_per_partition(
    edges_df: DataFrame, sources_df: DataFrame, initial_hops: int
) -> DataFrame:
    """Run breadth-first search within each `piece`, counting distances from `initial_hops`."""
    # Cast to string so nullable 64-bit origins don't lose precision as floats in pandas.
    joined_df = _with_origins(
        edges_df, sources_df.withColumn("origin", col("origin").cast("string"))
    )

    def run_bfs(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        adjacency, frontier = {}, {}
        for a, b, origin_a, origin_b in edges_pdf[
            ["a", "b", "origin_a", "origin_b"]
        ].values:
            for node, neighbour, origin in ((a, b, origin_a), (b, a, origin_b)):
                adjacency.setdefault(node, []).append(neighbour)
                if origin is not None:
                    frontier[node] = int(origin)
        visited, results, distance = set(frontier), [], initial_hops
        while frontier:
            next_frontier, distance = {}, distance + 1
            for node, origin in frontier.items():
                for neighbour in adjacency[node]:
                    if neighbour not in visited:
                        next_frontier[neighbour] = min(
                            origin, next_frontier.get(neighbour, origin)
                        )
            visited.update(next_frontier)
            results += [
                (node, origin, distance) for node, origin in next_frontier.items()
            ]
            frontier = next_frontier
        return pd.DataFrame(results, columns=["node", "origin", "hops"])

    node_type = edges_df.schema["a"].dataType.simpleString()
    return joined_df.groupBy("piece").applyInPandas(
        run_bfs, f"node {node_type}, origin long, hops int"
    )
