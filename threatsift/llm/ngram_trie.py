"""A trigram model shard stored as an Elias-Fano encoded trie (Pibiri and Venturini, 2017).

The trie is rooted at the middle word v of a trigram (u, v, w), so a single shard holds everything
needed to compute P(w | u, v):

    words       v             backoff cost of context v
    bigrams     v -> w        cost of w given v
    contexts    v -> u        backoff cost of context (u, v)
    trigrams    v -> u -> w   cost of w given (u, v)

The last level stores the rank of w among the successors of v, which is far smaller than its id.
A cost is a negative log10 probability, quantised to one byte in steps of `COST_STEP`.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields

import numpy as np
import pyarrow as pa

from threatsift.llm.arrays import (
    sizes_to_offsets,
    distinct_rows,
    run_starts,
    argsort_rows,
)
from threatsift.llm.elias_fano import EliasFano

COST_STEP = 0.05

# Sized so that the arrays for one batch of lookups fit in a core's CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Round probabilities to integer costs. The step is fixed, so sharding never affects scores."""
    return np.rint(np.log10(probabilities) / -COST_STEP).astype(np.int64)


@dataclass(frozen=True)
class Level:
    """One trie level, holding a label and a cost for each child of the previous level's nodes.

    `pointers` holds the start offset of each parent's children. Their sorted labels are offset by
    the last value stored before them, so the whole level forms one increasing sequence.
    """

    pointers: EliasFano
    labels: EliasFano
    costs: np.ndarray

    @classmethod
    def build(
        cls,
        n_parents: int,
        parents: np.ndarray,
        labels: np.ndarray,
        probabilities: np.ndarray,
    ) -> "Level":
        """Build a level from distinct nodes sorted by parent and label."""
        deltas = np.where(run_starts(parents), labels + 1, np.diff(labels, prepend=0))
        return cls(
            EliasFano.encode(
                sizes_to_offsets(np.bincount(parents, minlength=n_parents))
            ),
            EliasFano.encode(np.cumsum(np.append(0, deltas))),
            np.minimum(quantise(probabilities), 255).astype(np.uint8),
        )

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node index and sibling rank for each (parent, label), or -1 if not found.

        A parent or label of -1 never matches.
        """
        nodes, ranks = np.full((2, len(parents)), -1)
        query_idx = np.flatnonzero((parents >= 0) & (labels >= 0))
        query_idx = query_idx[argsort_rows(parents[query_idx], labels[query_idx])]
        parents = parents[query_idx]
        is_run_start = run_starts(parents)
        parents = parents[is_run_start]
        parent_idx = np.cumsum(is_run_start) - 1
        starts, ends = self.pointers[np.stack([parents, parents + 1])]
        positions, is_equal = self.labels.successor(
            self.labels[starts][parent_idx] + 1 + labels[query_idx]
        )
        match_idx = np.flatnonzero(is_equal & (positions <= ends[parent_idx]))
        query_idx = query_idx[match_idx]
        children = positions[match_idx] - 1
        nodes[query_idx], ranks[query_idx] = (
            children,
            children - starts[parent_idx[match_idx]],
        )
        return nodes, ranks

    def cost_of(self, nodes: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        """Return each node's cost, or `default` where the node was not found."""
        costs = np.full(len(nodes), default, np.int64)
        costs[nodes >= 0] = self.costs[nodes[nodes >= 0]]
        return costs


@dataclass(frozen=True)
class Trie:
    words: Level
    bigrams: Level
    contexts: Level
    trigrams: Level

    def costs(
        self, u: np.ndarray, v: np.ndarray, w: np.ndarray, unigram_costs: np.ndarray
    ) -> np.ndarray:
        """Return the cost of each w given (u, v), with `unigram_costs` as the final backoff.

        Lookups are sorted in trie order, so each batch reads only a small part of every level.
        """
        order = argsort_rows(v, u)
        costs = np.empty(len(w), np.int64)
        for start in range(0, len(order), _SEARCH_BATCH_SIZE):
            batch_idx = order[start : start + _SEARCH_BATCH_SIZE]
            costs[batch_idx] = self._search(
                u[batch_idx], v[batch_idx], w[batch_idx], unigram_costs[batch_idx]
            )
        return costs

    def _search(
        self, u: np.ndarray, v: np.ndarray, w: np.ndarray, unigram_costs: np.ndarray
    ) -> np.ndarray:
        word_idx, _ = self.words.find(np.zeros_like(v), v)
        bigram_idx, sibling_ranks = self.bigrams.find(word_idx, w)
        context_idx, _ = self.contexts.find(word_idx, u)
        trigram_idx, _ = self.trigrams.find(context_idx, sibling_ranks)
        bigram_costs = self.bigrams.cost_of(
            bigram_idx, self.words.cost_of(word_idx, 0) + unigram_costs
        )
        return self.trigrams.cost_of(
            trigram_idx, self.contexts.cost_of(context_idx, 0) + bigram_costs
        )

    def to_bytes(self) -> pa.Buffer:
        """Serialize the trie to a single-row Arrow IPC file with one column per array."""
        columns = [
            pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for arr in _flatten(astuple(self))
        ]
        batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue()

    @classmethod
    def open(cls, file: pa.NativeFile) -> "Trie":
        """Load a trie from an Arrow IPC file. This is zero-copy for memory-mapped files."""
        arrays = (
            column.values.to_numpy() for column in pa.ipc.open_file(file).get_batch(0)
        )

        def read_sequence() -> EliasFano:
            return EliasFano(*[next(arrays) for _ in fields(EliasFano)])

        return cls(
            *[
                Level(read_sequence(), read_sequence(), next(arrays))
                for _ in fields(cls)
            ]
        )


def _flatten(nested: tuple) -> Iterator[np.ndarray]:
    for item in nested:
        yield from _flatten(item) if isinstance(item, tuple) else [item]
