"""Near-duplicate clustering: min-max hash LSH candidates, verified by exact Jaccard similarity.

All-pairs comparison within a bucket is quadratic for texts with many near duplicates or shared
boilerplate. To avoid this, documents already in the same connected component are never compared,
and candidate pairs are generated in three passes:

1. Documents with identical shingle sets collapse into one node. Each node is compared only with
   the smallest node that shares a band with it. This connects most of every large cluster.
2. Members of oversized buckets that still span several components are rebucketed by their rarest
   shingles. Similar sets must share one of these (prefix filtering), and boilerplate is never
   among them. Members are compared with each bucket's best candidate, and those still in other
   components with progressively more of the top candidates.
3. Remaining cross-component pairs in both bucket types are compared if they pass the size filter.

Candidates are never capped, so a match is missed only if the two documents share no band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    least,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from threatsift.llm.minmax_hash import Banding, ShingleSets
from threatsift.llm.tasks import rebatch_by_text_size
from threatsift.operators.graph import MAX_EDGES_PER_TASK, connected_components
from threatsift.operators.ranking import first_per_key
from threatsift.operators.skew import (
    broadcast_if_small,
    skew_safe_join,
    repartition_if_small,
)
from threatsift.sources.storage import MaterializeFn, materialize, temporary_steps

# Maximum anchors per prefix bucket in each round, before comparing all remaining pairs.
_ATTEMPT_LIMITS = (1, 16, 256)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least `percent`.

    `miss_probability` is the false negative rate at the threshold; it is far lower above it.
    Buckets larger than `crowded` use prefix filtering, which affects only performance.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    crowded: int = 8


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and that document is kept. Texts
    without words never match. Rows with a null id never match and are always kept. Rows with the
    same id and text get the same result.
    """
    texts = repartition_if_small(docs.select(col("doc_id").cast("long"), "text"))
    with temporary_steps(docs.sparkSession) as materialize_fn:
        signatures = materialize_fn(_compute_signatures(texts, config))
        by_digest = signatures.filter(col("digest").isNotNull()).groupBy("digest")
        duplicate_sets = by_digest.agg(
            F.min("doc_id").alias("node"), count("*").alias("n")
        )
        duplicate_sets = materialize_fn(duplicate_sets.filter(col("n") > 1).drop("n"))
        signatures = skew_safe_join(
            signatures, duplicate_sets, ["digest"], salt_by="doc_id", how="left"
        )
        signatures = signatures.withColumn("node", coalesce("node", "doc_id"))
        nodes = signatures.filter(
            col("digest").isNotNull() & (col("node") == col("doc_id"))
        )
        components = _cluster_nodes(nodes, texts, config, materialize_fn)
        component_id = coalesce("component", "node")
        result = skew_safe_join(
            signatures.drop("buckets"), components, ["node"], "doc_id", how="left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            col("doc_id").eqNullSafe(component_id).alias("kept"),
        )
        return materialize(result)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per cluster and at most one row per id, preserving all columns."""
    by_id = (
        find_near_duplicates(docs, config)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(bool_or("kept").alias("kept"), count("*").alias("n"))
    affected_ids = materialize(id_stats.filter(~col("kept") | (col("n") > 1)))
    unaffected_docs = docs.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs.select(*docs)
    duplicate_rows = docs.join(duplicate_ids, "doc_id", "left_semi").select(
        struct(*docs).alias("row")
    )
    deduplicated = first_per_key(
        duplicate_rows, ["row.doc_id"], ["row.text", to_json("row")]
    )
    return unaffected_docs.select(*docs).union(deduplicated.select("row.*"))


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each set's `size`, LSH `buckets` and 128-bit `digest` (null if empty or no id)."""
    banding = Banding.for_similarity(config.percent / 100, config.miss_probability)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = ShingleSets.of(batch["text"], config.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(sets.shingles[start:end])
                for start, end in pairwise(sets.edges)
            ]
            is_excluded = (sets.sizes == 0) | np.asarray(batch["doc_id"].is_null())
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * banding.bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sets.sizes,
                    "digest": pa.array(digests, pa.binary(), mask=is_excluded),
                    "buckets": pa.ListArray.from_arrays(
                        offsets, banding.buckets(sets).ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches, "doc_id long, size long, digest binary, buckets array<long>"
    )


def _compute_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = ShingleSets.of(batch["text"], shingle_words)
            shingle_lists = pa.ListArray.from_arrays(
                sets.edges.astype(np.int32), sets.shingles.view("i8")
            )
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingle_lists})

    return texts.mapInArrow(shingle_batches, "node long, shingles array<long>")


def _cluster_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return `node` and `component` for every node with at least one match."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = materialize_fn(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    members = materialize_fn(
        skew_safe_join(members, shared_buckets, ["bucket"], salt_by="node").withColumn(
            "reach", col("size")
        )
    )
    candidate_ids = materialize_fn(
        members.select(col("node").alias("doc_id")).distinct()
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    )
    linker = _Linker(
        materialize_fn(_compute_shingles(candidate_texts, config.shingle_words)),
        config.percent,
        materialize_fn,
    )

    linker.confirm(linker.first_partners(linker.labelled(members)))
    unresolved = linker.unsettled(members)
    is_oversized = col("count") > config.crowded
    remaining = unresolved.filter(~is_oversized).drop("count")
    if not unresolved.filter(is_oversized).isEmpty():
        prefix_members = linker.prefix_buckets(unresolved.filter(is_oversized))
        for max_anchors in _ATTEMPT_LIMITS:
            linker.confirm(
                linker.promising_pairs(linker.labelled(prefix_members), max_anchors)
            )
        remaining = linker.unsettled(
            remaining.drop("component").unionByName(prefix_members)
        )
    if not remaining.isEmpty():
        linker.confirm(linker.possible_pairs(remaining))
    return linker.components


class _Linker:
    """Generates and verifies candidate pairs, tracking the resulting connected components.

    Bucket members are rows of `bucket`, `node`, the shingle set `size`, and `reach`: an upper
    bound on the node's overlap with any match that must be found through this bucket.
    """

    def __init__(
        self,
        shingle_sets: DataFrame,
        threshold_percent: int,
        materialize_fn: MaterializeFn,
    ):
        self._sets = shingle_sets
        self._percent = threshold_percent
        self._store = materialize_fn
        self.components = shingle_sets.select(
            "node", col("node").alias("component")
        ).limit(0)

    def labelled(self, members: DataFrame) -> DataFrame:
        """Label each member with its current `component`."""
        members = members.drop("component")
        joined = members.join(broadcast_if_small(self.components), "node", "left")
        return joined.withColumn("component", coalesce("component", "node"))

    def unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span more than one component."""
        members = self.labelled(members)
        is_mixed = F.min("component") < F.max("component")
        mixed_buckets = (
            members.groupBy("bucket").agg(is_mixed.alias("is_mixed")).filter("is_mixed")
        )
        return self._store(
            skew_safe_join(
                members, self._store(mixed_buckets.select("bucket")), ["bucket"], "node"
            )
        )

    def prefix_buckets(self, members: DataFrame) -> DataFrame:
        """Rebucket members by each shingle that could be the rarest one shared with a match."""
        nodes = broadcast_if_small(self._store(members.select("node").distinct()))
        sets = self._sets.join(nodes, "node", "left_semi")
        size = F.size("shingles").cast("long").alias("size")
        shingles = sets.select("node", size, "shingles").withColumn(
            "bucket", explode("shingles")
        )
        shingles = shingles.drop("shingles")
        shared_buckets = self._store(
            shingles.groupBy("bucket").count().filter(col("count") > 1)
        )
        frequency_window = Window.partitionBy("node", "size").orderBy(
            desc("count"), "bucket"
        )
        ranked = skew_safe_join(
            shingles, shared_buckets, ["bucket"], salt_by="node"
        ).withColumn("reach", dense_rank().over(frequency_window).cast("long"))
        is_in_prefix = 100 * col("reach") >= self._percent * col("size")
        return self._store(ranked.filter(is_in_prefix).drop("count"))

    def first_partners(self, members: DataFrame) -> DataFrame:
        """Pair each node with at most one candidate: the smallest member of one of its buckets."""
        anchors = members.groupBy("bucket").agg(F.min(_anchor_struct()).alias("anchor"))
        candidates = skew_safe_join(
            members, self._store(anchors), ["bucket"], salt_by="node"
        )
        best_candidates = (
            candidates.filter(self._is_open())
            .groupBy("node")
            .agg(F.min("anchor").alias("anchor"))
        )
        return best_candidates.select("node", col("anchor.node").alias("partner"))

    def promising_pairs(self, members: DataFrame, max_anchors: int) -> DataFrame:
        """Pair members with up to `max_anchors` anchors per bucket, preferring high overlap slack.

        Each bucket's anchors are salted into `max_anchors` groups and the best of each is chosen.
        Ranking the whole bucket instead would send an oversized bucket to a single task.
        """
        overlap_slack = (100 + self._percent) * col("reach") - self._percent * col(
            "size"
        )
        salt = pmod(xxhash64("node"), lit(max_anchors))
        anchors = self._anchors(members).withColumn("lane", salt)
        top_anchors = first_per_key(
            anchors, ["bucket", "lane"], [overlap_slack.desc(), "node"]
        )
        top_anchors = self._store(
            top_anchors.select("bucket", _anchor_struct().alias("anchor"))
        )
        candidates = skew_safe_join(
            members, top_anchors, ["bucket"], salt_by="node"
        ).filter(self._is_open())
        return candidates.select("node", col("anchor.node").alias("partner")).distinct()

    def possible_pairs(self, members: DataFrame) -> DataFrame:
        """Return all cross-component pairs that share a bucket and pass the size filter.

        Members are joined to one summary row per component before that component's anchors, so
        a member's own component and those that cannot match are pruned without being expanded.
        """
        anchors = self._anchors(members)
        bounds = struct(
            F.min("size").alias("size"), F.max("reach").alias("reach"), "component"
        )
        summaries = anchors.groupBy("bucket", "component").agg(bounds.alias("anchor"))
        candidates = (
            skew_safe_join(
                members,
                self._store(summaries.drop("component")),
                ["bucket"],
                salt_by="node",
            )
            .filter(self._is_open())
            .withColumn("other", col("anchor.component"))
            .drop("anchor")
        )
        anchors = anchors.select(
            "bucket", col("component").alias("other"), _anchor_struct().alias("anchor")
        )
        is_larger = struct("size", "node") > struct("anchor.size", "anchor.node")
        pairs = skew_safe_join(candidates, anchors, ["bucket", "other"], salt_by="node")
        pairs = pairs.filter(self._is_open() & is_larger)
        return pairs.select("node", col("anchor.node").alias("partner")).distinct()

    def confirm(self, pairs: DataFrame) -> None:
        """Verify candidate pairs on their full shingle sets and merge the components of matches."""
        pairs = self._store(pairs)
        if pairs.isEmpty():
            return
        pairs_with_shingles = pairs.join(self._sets, "node")
        partner_sets = self._sets.toDF("partner", "partner_shingles")
        joined = skew_safe_join(
            pairs_with_shingles, partner_sets, ["partner"], salt_by="node"
        )
        overlap = F.size(array_intersect("shingles", "partner_shingles")).cast("long")
        total_size = F.size("shingles").cast("long") + F.size("partner_shingles")
        is_match = self._is_enough(overlap, total_size)
        matches = self._store(joined.filter(is_match).select("node", "partner"))
        if not matches.isEmpty():
            self._merge(matches)

    def _merge(self, matches: DataFrame) -> None:
        edges = matches.union(self.components).toDF("a", "b")
        labels = connected_components(
            edges.repartition(1 + edges.count() // MAX_EDGES_PER_TASK)
        )
        min_nodes = self._store(
            labels.groupBy("component").agg(F.min("node").alias("smallest"))
        )
        joined = skew_safe_join(labels, min_nodes, ["component"], salt_by="node")
        self.components = self._store(
            joined.select("node", col("smallest").alias("component"))
        )

    def _anchors(self, members: DataFrame) -> DataFrame:
        """Return the members that can be the smaller set in a matching pair."""
        return members.filter(self._is_enough(col("reach"), 2 * col("size")))

    def _is_open(self) -> Column:
        """Check whether a member and its `anchor` are in different components and could match."""
        max_overlap = least("reach", "anchor.reach")
        is_cross_component = col("component") != col("anchor.component")
        return is_cross_component & self._is_enough(
            max_overlap, col("size") + col("anchor.size")
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold given two sets' overlap and the sum of their sizes."""
        return (100 + self._percent) * overlap >= self._percent * total_size


def _anchor_struct() -> Column:
    return struct("size", "node", "reach", "component")
