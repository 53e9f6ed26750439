"""Small numpy building blocks for the work inside tasks."""

from collections.abc import Iterator

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers in which every bit affects all others (SplitMix64)."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these sizes begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(begins: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after the other."""
    edges = sizes_to_offsets(sizes)
    return np.arange(edges[-1]) + np.repeat(begins - edges[:-1], sizes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list into runs whose sizes add up to at most `limit`. A larger item stands alone."""
    edges, begin = sizes_to_offsets(sizes), 0
    while begin < len(sizes):
        end = max(
            begin + 1, int(np.searchsorted(edges, edges[begin] + limit, "right")) - 1
        )
        yield slice(begin, end)
        begin = end


def run_starts(values: np.ndarray) -> np.ndarray:
    """True wherever a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """The stable order of rows by columns of natural 64-bit numbers, the first column leading.

    Sorting keys that carry their row number is several times faster than `argsort`. As many of
    the last columns as fit into one key are sorted that way first, and then those before them.
    """
    row_bits = len(columns[0]).bit_length()
    keys, used, leading = np.arange(len(columns[0])), row_bits, list(columns)
    while (
        leading and used + (bits := int(leading[-1].max(initial=0)).bit_length()) < 64
    ):
        keys |= leading.pop() << used
        used += bits
    if len(leading) == len(columns):
        return np.lexsort(columns[::-1])
    keys.sort()
    keys &= (1 << row_bits) - 1
    return (
        keys[argsort_rows(*[column[keys] for column in leading])] if leading else keys
    )


def distinct_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted distinct rows of columns of natural numbers, and each row's place among them."""
    order = argsort_rows(*columns)
    in_order = [column[order] for column in columns]
    places = np.empty_like(order)
    is_first = np.logical_or.reduce([*map(run_starts, in_order)])
    places[order] = np.cumsum(is_first) - 1
    firsts = np.flatnonzero(is_first)
    return [column[firsts] for column in in_order], places


def sum_by(groups: np.ndarray, amounts: np.ndarray, n_groups: int) -> np.ndarray:
    """The total of whole amounts in each of the groups 0 to `n_groups` - 1."""
    return np.bincount(groups, amounts, n_groups).astype(np.int64)
