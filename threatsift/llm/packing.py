"""Pack documents into training sequences with online sum-of-squares bin packing.

Partially filled bins (sequences) are counted by fill level. Each piece goes to the bin that
minimizes the sum of the squared counts, which keeps gaps of every size available for later
pieces (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006). A document is split only if it is
longer than a sequence.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from threatsift.llm.arrays import concat_ranges
from threatsift.llm.tasks import (
    to_binary_array,
    prepare_for_python_udf,
    share,
    rebatch_by_text_size,
)
from threatsift.llm.tokenizing import BATCH_BYTES, ID_TYPE, TextEncoder

# Wasted capacity grows far more slowly than stream length, so streams should be long.
PIECES_PER_STREAM = 50_000

_REPLICA_SPREAD = 4
_NO_WINDOW = 1 << 40


class SumOfSquaresPacker:
    """Online bin packer that draws the ids of new bins from `bin_ids`."""

    def __init__(self, capacity: int, bin_ids: Iterator[int]):
        self.capacity = capacity
        self._numbers = bin_ids
        self._open: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a bin leaves or reaches each fill level.
        # Empty and full bins are excluded from the sum.
        self._leaving = np.array([0] + [_NO_WINDOW] * (capacity - 1))
        self._reaching = np.array([1] * capacity + [0])

    def place(self, size: int) -> tuple[int, int]:
        """Place a piece and return its bin id and offset. Ties go to the fullest bin."""
        if not 0 < size <= self.capacity:
            raise ValueError(
                f"a piece of {size} tokens doesn't fit windows of {self.capacity}"
            )
        max_level = self.capacity - size
        deltas = self._leaving[: max_level + 1] + self._reaching[size:]
        level = max_level - int(deltas[::-1].argmin())
        if level:
            bin_id = self._open[level].pop()
            self._recount(level)
        else:
            bin_id = next(self._numbers)
        if level < max_level:
            self._open[level + size].append(bin_id)
            self._recount(level + size)
        return bin_id, level

    def _recount(self, level: int) -> None:
        n_bins = len(self._open[level])
        self._leaving[level] = 1 - 2 * n_bins if n_bins else _NO_WINDOW
        self._reaching[level] = 1 + 2 * n_bins


class _PackingStream:
    """Spreads consecutive copies of a piece across packers to avoid sharing a sequence."""

    def __init__(self, capacity: int, bin_ids: Iterator[int]):
        self._packers = [
            SumOfSquaresPacker(capacity, bin_ids) for _ in range(_REPLICA_SPREAD)
        ]
        self._lot, self._copy = None, 0

    def place(self, piece_hash: int, size: int) -> tuple[int, int]:
        self._lot, self._copy = piece_hash, (
            self._copy + 1 if piece_hash == self._lot else 0
        )
        return self._packers[self._copy % _REPLICA_SPREAD].place(size)


def tokenise_and_split(
    docs: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit integers).
    An empty text yields one piece containing only the end-of-text token.
    """
    broadcast_encoder = share(docs.sparkSession, encoder)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            ids, doc_offsets = broadcast_encoder.value.encode(batch["text"])
            doc_tokens = np.diff(doc_offsets)
            n_pieces = -(-doc_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            starts = concat_ranges(0, n_pieces) * capacity
            piece_offsets = np.append(doc_offsets[doc_idx] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(ids, piece_offsets).cast(pa.binary()),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return prepare_for_python_udf(
        docs.select(col("doc_id").cast("long"), "text")
    ).mapInArrow(split_documents, schema)


def pack_pieces(pieces: DataFrame, capacity: int, streams: int) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within it.

    Pieces are hash-partitioned into independent streams, about one per `PIECES_PER_STREAM`, and
    sorted by hash, so the result is deterministic. A stream keeps only its open bins in memory.
    Other columns are passed through; drop `ids` first if only the layout is needed.
    """
    hash_col = xxhash64("doc_id", "start", "length")
    keyed = pieces.drop("sequence_id", "offset").select(
        pmod(hash_col, lit(streams)).alias("stream"),
        hash_col.alias("lot"),
        struct("*").alias("piece"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id = stream = None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            columns = batch["stream"], batch["lot"], batch["piece"].field("length")
            for row, (stream_id, piece_hash, size) in enumerate(
                zip(*[c.to_pylist() for c in columns])
            ):
                if stream_id != current_id:
                    current_id = stream_id
                    stream = _PackingStream(capacity, count(stream_id, streams))
                placements[:, row] = stream.place(piece_hash, size)
            yield pa.record_batch(
                [batch["piece"], *placements], ["piece", "sequence_id", "offset"]
            )

    schema = (
        keyed.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    partitioned = keyed.repartitionById(streams, col("stream").cast("int"))
    packed = partitioned.sortWithinPartitions("stream", "lot", "piece").mapInArrow(
        pack_partition, schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with `ids` (padded to `capacity`), `n_tokens` and `doc_ids`."""
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
    )
