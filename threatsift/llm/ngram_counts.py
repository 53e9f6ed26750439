"""Count a corpus's trigrams into bounded-size shards and build a smoothed trie for each shard.

Uses interpolated Kneser-Ney smoothing with a single discount: raw counts for trigrams,
continuation counts for bigrams, and add-one smoothed probabilities for unigrams.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from threatsift.llm import parcels
from threatsift.llm.arrays import sizes_to_offsets, distinct_rows, run_starts, sum_by
from threatsift.llm.ngram_trie import Level, Trie
from threatsift.llm.vocabulary import WordCounts

# Maximum compressed bytes of trigram data that a task deserializes at once.
MAX_BATCH_BYTES = 2 << 20

# The grouping key of a totals row: (v, next word), (v, previous word), or v alone.
_BIGRAM, _CONTEXT, _WORD = range(3)
_TOTALS_COLUMNS = ["kind", "v", "other", "total", "types"]


class ShardLayout:
    """Partitions trigrams (u, v, w) into shards by their middle word.

    To limit skew, a word whose count exceeds the shard size is split over a square grid of shards,
    with u selecting the row and w the column. There are fewer such words than shards.
    """

    def __init__(self, counts: WordCounts, shard_tokens: int):
        self.counts = counts
        self.shards = max(1, -(-counts.n_tokens // shard_tokens))
        self.split_words = counts.words_above(shard_tokens)
        shards_per_word = counts.of(np.arange(self.split_words)) / shard_tokens
        self._sides = np.append(np.ceil(np.sqrt(shards_per_word)), 1).astype(np.int64)
        self._corners = sizes_to_offsets(self._sides**2)

    def grid(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's first cell and grid side length. Cells map to shards round-robin."""
        grid_idx = np.minimum(v, self.split_words)
        return self._corners[grid_idx] + (v - grid_idx), self._sides[grid_idx]

    def shard_of(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        cells, sides = self.grid(v)
        split_idx = np.flatnonzero(sides > 1)
        cells[split_idx] += (
            u[split_idx] % sides[split_idx] * sides[split_idx]
            + w[split_idx] % sides[split_idx]
        )
        return cells % self.shards


class PairTotals(NamedTuple):
    """The sum of counts (`total`) and number of counts (`types`) per (v, other) word pair."""

    v: np.ndarray
    other: np.ndarray
    total: np.ndarray
    types: np.ndarray


def extract_trigrams(
    blocks: pa.RecordBatch, row_idx: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trigram (u, v, w) for each token w in a block, left-padded with end tokens."""
    (w,) = parcels.unwrap(blocks["tokens"][row_idx].as_py())
    u, v = np.roll(w, 2), np.roll(w, 1)
    u[sizes_to_offsets(blocks["n_tokens"][row_idx].values.to_numpy())[:-1]] = w[-1]
    return u, v, w


def count_trigrams(blocks: DataFrame, layout: Broadcast) -> DataFrame:
    """Return a `parcel` of sorted (v, u, w, count) per `shard`, pre-aggregating in each block."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                u, v, w = extract_trigrams(batch, row_idx)
                (v, u, w), inverse = distinct_rows(v, u, w)
                shard_ids = layout.value.shard_of(u, v, w)
                serialized = parcels.serialize_by_key(
                    shard_ids, v, u, w, np.bincount(inverse)
                )
                yield pa.record_batch(list(serialized), ["shard", "parcel"])

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in parcels.deliveries(batches):
            merged = []
            for chunk in parcels.batch_by_bytes(rows, MAX_BATCH_BYTES):
                tables = merged + [parcels.unwrap(payload) for _, payload in chunk]
                *trigram_cols, counts = map(np.concatenate, zip(*tables))
                del tables
                trigram_cols, inverse = distinct_rows(*trigram_cols)
                merged = [
                    [*trigram_cols, sum_by(inverse, counts, len(trigram_cols[0]))]
                ]
            yield pa.record_batch(
                {"shard": [shard], "parcel": [parcels.serialize(*merged[0])]}
            )

    schema = "shard long, parcel binary"
    partial_counts = blocks.select("n_tokens", "tokens").mapInArrow(
        count_per_block, schema
    )
    return (
        partial_counts.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(merge_counts, schema)
    )


def aggregate_split_word_totals(counts: DataFrame, layout: Broadcast) -> DataFrame:
    """Sum split words' totals across shards, keeping each grid's first cell and side length.

    A bigram's trigrams occupy one column of the word's grid, and a context's occupy one row.
    """

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            table = parcels.unwrap(payload.as_py())
            v, u, w, counts = (
                column[table[0] < layout.value.split_words] for column in table
            )
            for kind, other, values in (
                (_BIGRAM, w, np.ones_like(w)),
                (_CONTEXT, u, counts),
            ):
                totals, _ = _aggregate_pairs(v, other, values)
                first_cell, side = layout.value.grid(totals.v)
                columns = [np.full(len(side), kind), *totals, first_cell, side]
                yield pa.record_batch(columns, [*_TOTALS_COLUMNS, "corner", "side"])

    schema = ", ".join(f"{name} long" for name in [*_TOTALS_COLUMNS, "corner", "side"])
    grouped = counts.mapInArrow(compute_partial_totals, schema).groupBy(
        "kind", "v", "other", "corner", "side"
    )
    return grouped.agg(F.sum("total").alias("total"), F.sum("types").alias("types"))


def replicate_totals_to_shards(totals: DataFrame, n_shards: int) -> DataFrame:
    """Replicate each split word's totals to every `shard` that may need them for lookups."""
    kind = col("kind")
    first_cell = col("corner")
    side = col("side")
    word_totals = (
        totals.filter(kind == _BIGRAM)
        .groupBy("v", first_cell, side)
        .agg(F.sum("total").alias("total"), count("*").alias("types"))
        .withColumns({"kind": lit(_WORD), "other": lit(0)})
    )
    coord = col("other") % side
    last_cell = first_cell + side * side - 1
    cells = (
        when(kind == _BIGRAM, sequence(first_cell + coord, last_cell, side))
        .when(
            kind == _CONTEXT,
            sequence(first_cell + coord * side, first_cell + coord * side + side - 1),
        )
        .otherwise(sequence(first_cell, last_cell))
    )
    replicated = totals.unionByName(word_totals).select(
        *_TOTALS_COLUMNS, explode(cells).alias("cell")
    )
    return replicated.select((col("cell") % n_shards).alias("shard"), *_TOTALS_COLUMNS)


def build_trie(
    shard_counts: pa.Table, split_totals: pa.Table, layout: ShardLayout, discount: float
) -> Trie:
    """Build a shard's smoothed trie from `count_trigrams` and `replicate_totals_to_shards` rows."""
    empty = [np.empty(0, np.int64)] * 4
    v, u, w, counts = (
        parcels.unwrap(shard_counts["parcel"][0].as_py())
        if len(shard_counts)
        else empty
    )
    kinds, *columns = (split_totals[name].to_numpy() for name in _TOTALS_COLUMNS)
    global_totals = [
        PairTotals(*[column[kinds == kind] for column in columns]) for kind in range(3)
    ]

    bigrams, bigram_idx = _merge_totals(
        *_aggregate_pairs(v, w, np.ones_like(w)), global_totals[_BIGRAM]
    )
    contexts, context_idx = _merge_totals(
        *_aggregate_pairs(v, u, counts), global_totals[_CONTEXT]
    )
    word_aggregates = _aggregate_pairs(
        bigrams.v, np.zeros_like(bigrams.v), bigrams.total
    )
    words, word_idx = _merge_totals(*word_aggregates, global_totals[_WORD])

    def backoff_weights(totals: PairTotals) -> np.ndarray:
        return discount * totals.types / totals.total

    unigram_probs = layout.counts.probabilities(bigrams.other)
    bigram_probs = (bigrams.total - discount) / words.total[word_idx] + backoff_weights(
        words
    )[word_idx] * unigram_probs
    trigram_probs = (counts - discount) / contexts.total[context_idx]
    trigram_probs += backoff_weights(contexts)[context_idx] * bigram_probs[bigram_idx]
    nodes = np.arange(len(word_idx))
    sibling_ranks = nodes - np.maximum.accumulate(
        np.where(run_starts(word_idx), nodes, 0)
    )
    n_words = len(words.v)
    context_parents = np.searchsorted(words.v, contexts.v)
    return Trie(
        Level.build(1, words.other, words.v, backoff_weights(words)),
        Level.build(n_words, word_idx, bigrams.other, bigram_probs),
        Level.build(
            n_words, context_parents, contexts.other, backoff_weights(contexts)
        ),
        Level.build(
            len(contexts.v), context_idx, sibling_ranks[bigram_idx], trigram_probs
        ),
    )


def _aggregate_pairs(
    v: np.ndarray, other: np.ndarray, values: np.ndarray
) -> tuple[PairTotals, np.ndarray]:
    """Return totals per distinct pair, sorted by pair, and each input row's index into them."""
    pair_cols, inverse = distinct_rows(v, other)
    return (
        PairTotals(
            *pair_cols, sum_by(inverse, values, len(pair_cols[0])), np.bincount(inverse)
        ),
        inverse,
    )


def _merge_totals(
    local_totals: PairTotals, indices: np.ndarray, global_totals: PairTotals
) -> tuple[PairTotals, np.ndarray]:
    """Merge cross-shard totals into a shard's local totals and remap `indices` to the result.

    A global total already includes the local one, so take the maximum where both exist.
    """
    if not len(global_totals.v):
        return local_totals, indices
    v, other, total, types = map(np.concatenate, zip(local_totals, global_totals))
    pair_cols, inverse = distinct_rows(v, other)
    merged = PairTotals(*pair_cols, *np.zeros((2, len(pair_cols[0])), np.int64))
    np.maximum.at(merged.total, inverse, total)
    np.maximum.at(merged.types, inverse, types)
    return merged, inverse[indices]
