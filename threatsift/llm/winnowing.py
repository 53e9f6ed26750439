"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of code points is hashed, and the minimum of every `window` consecutive hashes is
selected, taking the rightmost on ties. Two texts that share a substring of `window + k - 1` code
points are guaranteed to share a selected hash within it. Matches shorter than `k` are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    transform,
    try_divide,
)

from threatsift.llm.arrays import sizes_to_offsets, run_starts, splitmix64
from threatsift.llm.tasks import prepare_for_python_udf

FINGERPRINT_SCHEMA = "struct<hashes: array<long>, positions: array<int>>"

# Hashes use 48 bits. When computing minima, the other 16 hold the position within a text segment.
_POSITION_BITS = 16
_SEGMENT_LENGTH = 1 << _POSITION_BITS

# Must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Winnower:
    """Fingerprints texts, selecting about two out of every `window` + 1 hashes."""

    k: int = 12
    window: int = 32

    def __post_init__(self):
        if min(self.k, self.window) < 1 or self.k + self.window > _SEGMENT_LENGTH // 2:
            raise ValueError(
                f"k and window must be positive and add up to {_SEGMENT_LENGTH // 2} at most"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a struct of the selected `hashes` and their code point `positions`, in text order.

        A text shorter than `k` is hashed as a whole, and one with fewer than `window` hashes is
        treated as a single window. Only empty or null texts produce no hashes.
        """

        @arrow_udf(FINGERPRINT_SCHEMA)
        def winnow(texts: pa.Array) -> pa.Array:
            powers = _powers(_HASH_BASE), _powers(pow(_HASH_BASE, -1, 1 << 64))
            selected = [self._winnow(text.as_py() or "", *powers) for text in texts]
            offsets = sizes_to_offsets([len(hashes) for hashes, _ in selected]).astype(
                np.int32
            )
            fields = [
                pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
                for arrays in zip(*selected)
            ]
            return pa.StructArray.from_arrays(fields, ["hashes", "positions"])

        return winnow(text)

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `fingerprint` of each document."""
        return prepare_for_python_udf(docs).select(
            "doc_id", self.fingerprint("text").alias("fingerprint")
        )

    def _winnow(self, text: str, powers: np.ndarray, inverses: np.ndarray):
        if not text:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        k = min(self.k, len(text))
        window = min(self.window, len(text) - k + 1)
        window_span = k + window - 1
        hashes, positions = [], []
        for start in range(
            0, len(text) - window_span + 1, _SEGMENT_LENGTH - window_span + 1
        ):
            code_points = np.frombuffer(
                text[start : start + _SEGMENT_LENGTH].encode("utf-32-le"), np.uint32
            )
            # Polynomial rolling hash: a difference of prefix sums, divided by base^offset.
            sums = np.zeros(len(code_points) + 1, np.uint64)
            np.cumsum((code_points + 1) * powers[: len(code_points)], out=sums[1:])
            kgram_hashes = splitmix64(
                (sums[k:] - sums[:-k]) * inverses[: len(code_points) - k + 1]
            )
            reverse_positions = (
                _SEGMENT_LENGTH - 1 - np.arange(len(kgram_hashes), dtype=np.uint64)
            )
            minima = _sliding_minima(
                kgram_hashes << _POSITION_BITS | reverse_positions, window
            )
            minima = minima[run_starts(minima)]
            hashes.append((minima >> _POSITION_BITS).astype(np.int64))
            positions.append(
                (start + _SEGMENT_LENGTH - 1 - minima % _SEGMENT_LENGTH).astype(
                    np.int32
                )
            )
        positions = np.concatenate(positions)
        is_new = run_starts(positions)
        return np.concatenate(hashes)[is_new], positions[is_new]


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the positions in the `left` fingerprint whose hashes also occur in `right`."""

    def filter_positions(shared_hashes: Column) -> Column:
        def is_shared(_: Column, index: Column) -> Column:
            return array_contains(shared_hashes, left["hashes"][index])

        return F.filter(left["positions"], is_shared)

    shared_hashes = array_intersect(left["hashes"], right["hashes"])
    return transform(array(shared_hashes), filter_positions)[0]


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint's hashes as space-separated decimal numbers."""
    return array_join(fingerprint["hashes"].cast("array<string>"), " ")


def _powers(base: int) -> np.ndarray:
    factors = np.full(_SEGMENT_LENGTH, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _sliding_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Compute the minimum of each sliding window by repeatedly doubling the width."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
