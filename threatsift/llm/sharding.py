"""Partition a corpus into contiguous shards, minimizing the size of the largest.

Documents are ordered by a hash of their group key, which keeps each group together and randomizes
the group order. The minimum feasible capacity is found by binary search; a capacity is feasible
if greedily filling the shards in order places all groups.

There are too many group boundaries to collect on the driver, so the search runs on a summary that
holds some of them and allows cuts anywhere in the unresolved ranges between. When a cut lands in
such a range, Spark summarizes that range at a finer resolution and the search is repeated. This
relaxation can only lower the capacity, so once all cuts are true boundaries they are optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    shiftright,
    struct,
)

from threatsift.functions.hashing import compact_key
from threatsift.llm.ordering import find_interval, with_running_totals
from threatsift.operators.skew import repartition_if_small
from threatsift.sources.storage import materialize, temporary_steps

# Each refinement splits a range into up to 2^8 cells.
_DETAIL_BITS = 8


class Cell(NamedTuple):
    """Summary of the groups whose start offsets differ only in the lowest `bits` bits."""

    first_start: int
    last_start: int
    end: int
    groups: int
    bits: int


class BoundarySummary:
    """Known group boundaries, plus the cells that still contain unresolved ones."""

    def __init__(self, cells: Iterable[Cell]):
        self.cells = sorted(cells)
        self._known = sorted({offset for cell in self.cells for offset in cell[:3]})
        self._vague = [cell for cell in self.cells if cell.groups > 2]
        self._vague_starts = [cell.first_start for cell in self._vague]
        self.total = self._known[-1]

    def smallest_capacity(self, n_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            return self.latest_cuts(capacity, n_shards)[-1] == self.total

        return bisect_left(
            range(self.total), True, lo=-(-self.total // n_shards), key=is_feasible
        )

    def latest_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return the shard boundaries from filling shards greedily, first to last."""
        cuts = [0]
        for _ in range(n_shards):
            cuts.append(self._floor(cuts[-1] + capacity))
        return cuts

    def earliest_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return the shard boundaries from filling shards greedily, last to first."""
        cuts = [self.total]
        for _ in range(n_shards):
            cuts.append(self._ceil(cuts[-1] - capacity))
        return cuts[::-1]

    def even_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return boundaries that split the remaining data as evenly as `capacity` allows.

        The greedy boundaries are also feasible, but leave the last shards underfilled or empty.
        """
        cuts = [0]
        for shards_left, earliest in zip(
            range(n_shards, 0, -1), self.earliest_cuts(capacity, n_shards)[1:]
        ):
            start = cuts[-1]
            target = start + (self.total - start) // shards_left
            nearest = min(
                self._floor(target),
                self._ceil(target),
                key=lambda cut: abs(cut - target),
            )
            cuts.append(
                min(
                    max(nearest, earliest, self._ceil(start + 1)),
                    self._floor(start + capacity),
                )
            )
        return cuts

    def vague_around(self, cuts: Iterable[int]) -> set[Cell]:
        """Return the unresolved cells that contain a cut, plus a few of their neighbours."""
        unresolved = set()
        for index in {self._vague_at(cut) for cut in cuts} - {None}:
            radius = 1 + (1 << _DETAIL_BITS) // self._vague[index].groups
            unresolved.update(self._vague[max(0, index - radius) : index + radius + 1])
        return unresolved

    def _vague_at(self, offset: int) -> int | None:
        index = bisect_left(self._vague_starts, offset) - 1
        return index if index >= 0 and offset < self._vague[index].last_start else None

    def _floor(self, offset: int) -> int:
        if self._vague_at(offset) is not None:
            return offset
        return self._known[bisect_right(self._known, offset) - 1]

    def _ceil(self, offset: int) -> int:
        if self._vague_at(offset) is not None:
            return offset
        return self._known[bisect_left(self._known, min(offset, self.total))]


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group_key: Column
) -> DataFrame:
    """Add each row's zero-based `shard` and `slot`, its zero-based row number within the shard.

    `size` is a positive integer; null or smaller values count as 1. Rows with the same `group_key`
    (string or binary) stay in one shard, ordered by `doc_id`; null keys form one group. With fewer
    groups than shards, the last shards stay empty. All columns are passed through, so select only
    what is needed first. Existing `shard` and `slot` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = repartition_if_small(df.drop("shard", "slot")).select(
        struct("*").alias("row"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        compact_key(group_key).alias("group"),
    )
    with temporary_steps(df.sparkSession) as store:
        increments = {"start": col("size"), "rank": lit(1)}
        with_offsets = materialize(
            with_running_totals(
                store(keyed), ["group", "row.doc_id"], increments, store
            )
        )
        end = F.max(col("start") + col("size")).alias("end")
        groups = (
            with_offsets.groupBy("group")
            .agg(F.min("start").alias("start"), end)
            .drop("group")
        )
        cuts = minimax_cuts(store(groups), n_shards)
    sharded = with_offsets.withColumn("shard", find_interval(col("start"), cuts[:-1]))
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = col("rank") - col("first_rank")
    return sharded.join(broadcast(first_ranks), "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard. File name order matches row order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def minimax_cuts(groups: DataFrame, n_shards: int) -> list[int]:
    """Find the boundaries that minimize the largest shard over contiguous (`start`, `end`) groups.

    Each pass over the groups collects a bounded number of cells per shard.
    """
    total = groups.agg(F.max("end")).first()[0]
    if total is None:
        return [0] * (n_shards + 1)
    summary = BoundarySummary(
        _summarize_cells(groups, (total // n_shards).bit_length())
    )
    while True:
        capacity = summary.smallest_capacity(n_shards)
        cuts = summary.even_cuts(capacity, n_shards)
        greedy_cuts = summary.latest_cuts(capacity, n_shards) + summary.earliest_cuts(
            capacity, n_shards
        )
        if not (unresolved := summary.vague_around(cuts + greedy_cuts)):
            return cuts
        cells = set(summary.cells) - unresolved
        for bits in {cell.bits for cell in unresolved}:
            prefixes = [
                cell.first_start >> bits for cell in unresolved if cell.bits == bits
            ]
            matches_prefix = expr(
                f"shiftright(start, {bits}) IN ({', '.join(map(str, prefixes))})"
            )
            cells.update(_summarize_cells(groups.filter(matches_prefix), bits))
        summary = BoundarySummary(cells)


def _summarize_cells(groups: DataFrame, parent_bits: int) -> list[Cell]:
    bits = max(parent_bits - _DETAIL_BITS, 0)
    summaries = groups.groupBy(shiftright("start", bits)).agg(
        F.min("start"), F.max("start"), F.max("end"), count("*")
    )
    return [Cell(*summary[1:], bits) for summary in summaries.collect()]
