"""Store a corpus as entropy-coded token ids, in files that tasks can decode in parallel.

    frequencies.u32         frequency table shared by all blocks, as little-endian 32-bit integers
    blocks/<start>.rans     blocks of whole documents; file names sort in doc_id order
    checkpoints/            Parquet, written last: the location and token range of each block

Decoding a block requires only the frequency table. The block layout is (all little-endian):

    header      "rANS", token offset (64 bits), document, lane and word counts (32 bits each)
    documents   per document: doc_id (64 bits), token count (32), doc_id null flag (8)
    states      64 bits per coder lane
    words       32 bits each
    checksum    CRC-32 of the frequency table file followed by all of the above
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from threatsift.llm.arrays import sizes_to_offsets, chunk_by_size
from threatsift.llm.ordering import with_partition_offsets
from threatsift.llm.rans import PRECISION, FrequencyTable
from threatsift.llm.tasks import to_binary_array, share, rebatch_by_text_size
from threatsift.llm.tokenizing import BATCH_BYTES, ID_TYPE, TextEncoder
from threatsift.sources.files import (
    repartition_by_read_size,
    resolve_filesystem,
    write_file_if_absent,
)
from threatsift.sources.storage import Location, temporary_steps

_TABLE_FILE = "frequencies.u32"
_MAGIC = b"rANS"
_HEADER_FORMAT = "<4sqIII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("is_null", "?")])

_CHECKPOINT_SCHEMA = "file string, offset long, size long, start long, n_tokens long"
_RUN_SCHEMA = "range_no int, in_range long, n_tokens long, documents binary, ids binary"


class Block(NamedTuple):
    """Consecutive documents and their token ids, beginning at corpus token offset `start`."""

    start: int
    documents: np.ndarray
    ids: np.ndarray


class BlockCodec:
    """Serializes and deserializes blocks using the contents of the frequency table file."""

    def __init__(self, table_bytes: bytes):
        self._table = FrequencyTable(np.frombuffer(table_bytes, "<u4"))
        self._table_checksum = zlib.crc32(table_bytes)

    def encode(self, block: Block) -> bytes:
        states, words = self._table.encode(block.ids)
        counts = len(block.documents), len(states), len(words)
        header = struct.pack(_HEADER_FORMAT, _MAGIC, block.start, *counts)
        body = b"".join(
            [header, block.documents, states.astype("<i8"), words.astype("<u4")]
        )
        return body + self._checksum(body)

    def decode(self, data: bytes) -> Block:
        """Decode a block. Raise ValueError if it is corrupt or was written with another table."""
        body = data[:-4]
        if data[-4:] != self._checksum(body):
            raise ValueError("a block of token ids doesn't match its checksum")
        _, start, n_documents, n_lanes, n_words = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        documents = np.frombuffer(
            body, _DOCUMENT_DTYPE, n_documents, struct.calcsize(_HEADER_FORMAT)
        )
        states = np.frombuffer(
            body, "<i8", n_lanes, struct.calcsize(_HEADER_FORMAT) + documents.nbytes
        )
        words = np.frombuffer(body, "<u4", n_words, len(body) - 4 * n_words).copy()
        ids = self._table.decode(states, words, int(documents["n_tokens"].sum()))
        return Block(start, documents, ids)

    def _checksum(self, body: bytes) -> bytes:
        return zlib.crc32(body, self._table_checksum).to_bytes(4, "little")


def write_tokens(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str,
    block_tokens: int = 1 << 20,
    file_bytes: int = 64 << 20,
) -> None:
    """Tokenize documents and write their token ids to an empty directory, ordered by `doc_id`.

    Null `doc_id` values sort first, and ties are broken by text hash. An empty text encodes to
    just the end id. A document longer than `block_tokens` gets its own block. Task retries are
    idempotent, and a directory without checkpoints indicates an incomplete write.
    """
    spark = docs.sparkSession
    location = Location(spark, path)
    location.make_empty_folder()
    root = str(location)
    with temporary_steps(spark) as store:
        blocks_df = store(_tokenise_in_order(docs, encoder, block_tokens))
        table_bytes = (
            _build_frequency_table(blocks_df).frequencies.astype("<u4").tobytes()
        )
        (location / _TABLE_FILE).write_bytes(table_bytes)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = resolve_filesystem(root)
            for blocks in _encode_file_batches(
                _iter_blocks(batches), BlockCodec(table_bytes), file_bytes
            ):
                starts, counts, payloads = zip(*blocks)
                name = f"blocks/{starts[0]:020d}.rans"
                offsets = sizes_to_offsets([*map(len, payloads)])
                write_file_if_absent(fs, base_path, name, b"".join(payloads))
                columns = [
                    [name] * len(starts),
                    offsets[:-1],
                    np.diff(offsets),
                    starts,
                    counts,
                ]
                yield pa.record_batch(
                    columns, ["file", "offset", "size", "start", "n_tokens"]
                )

        offset_df = with_partition_offsets(blocks_df, {"start": col("n_tokens")})
        offset_df = offset_df.withColumn("start", col("start") + col("in_range"))
        offset_df.mapInArrow(write_partition, _CHECKPOINT_SCHEMA).write.parquet(
            f"{root}/checkpoints"
        )


def read_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Read the block index: `file`, `offset` and `size` in bytes, `start` and `n_tokens`."""
    return spark.read.schema(_CHECKPOINT_SCHEMA).parquet(f"{path}/checkpoints")


def read_tokens(
    spark: SparkSession, path: str, blocks: DataFrame | None = None
) -> DataFrame:
    """Decode blocks into `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers).

    `blocks` selects a subset of the checkpoints, e.g. to resume training at a given token offset.
    """
    location = Location(spark, path)
    root = str(location)
    table_bytes = (location / _TABLE_FILE).read_bytes()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), codec = resolve_filesystem(root), BlockCodec(table_bytes)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{entry['file']}") as file:
                start, documents, ids = codec.decode(
                    file.read_at(entry["size"], entry["offset"])
                )
            doc_ids, n_tokens, is_null = (
                documents[name].copy() for name in _DOCUMENT_DTYPE.names
            )
            offsets = sizes_to_offsets(n_tokens)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=is_null),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        ids.astype(ID_TYPE, copy=False), offsets
                    ).cast(pa.binary()),
                }
            )

    blocks = read_checkpoints(spark, root) if blocks is None else blocks
    repartitioned_df = repartition_by_read_size(
        blocks, col("n_tokens") * ID_TYPE.itemsize
    )
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenise_in_order(
    docs: DataFrame, encoder: TextEncoder, block_tokens: int
) -> DataFrame:
    """Return one row per block. Sort before tokenizing, as text is smaller to shuffle than ids."""
    broadcast_encoder = share(docs.sparkSession, encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            documents = np.empty(len(batch), _DOCUMENT_DTYPE)
            documents["doc_id"] = batch["doc_id"].fill_null(0)
            documents["n_tokens"] = np.diff(offsets)
            documents["is_null"] = batch["doc_id"].is_null()
            for chunk in chunk_by_size(np.diff(offsets), block_tokens):
                start = offsets[chunk.start]
                end = offsets[chunk.stop]
                yield pa.record_batch(
                    {
                        "range_no": pa.array([partition_id], pa.int32()),
                        "in_range": [batch_offset + start],
                        "n_tokens": [end - start],
                        "documents": [documents[chunk].tobytes()],
                        "ids": [ids[start:end].tobytes()],
                    }
                )
            batch_offset += len(ids)

    texts = docs.select(col("doc_id").cast("long"), "text")
    sort_keys = ["doc_id", xxhash64("text")]
    return (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(tokenize_partition, _RUN_SCHEMA)
    )


def _build_frequency_table(blocks_df: DataFrame) -> FrequencyTable:
    """Build the corpus-wide frequency table. Each task emits one count per distinct token id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << PRECISION, np.int64)
        for token_ids in (token_ids for batch in batches for token_ids in batch["ids"]):
            block_counts = np.bincount(np.frombuffer(token_ids.as_buffer(), ID_TYPE))
            counts[: len(block_counts)] += block_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals_df = (
        blocks_df.select("ids")
        .mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
    )
    ids, totals = (column.to_numpy() for column in totals_df.toArrow())
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return FrequencyTable.from_counts(counts)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for start, documents, ids in zip(
            batch["start"], batch["documents"], batch["ids"]
        ):
            documents = np.frombuffer(documents.as_buffer(), _DOCUMENT_DTYPE)
            yield Block(
                start.as_py(), documents, np.frombuffer(ids.as_buffer(), ID_TYPE)
            )


def _encode_file_batches(
    blocks: Iterable[Block], codec: BlockCodec, file_bytes: int
) -> Iterator[list[tuple]]:
    """Yield file-sized batches of contiguous blocks, as (start, token count, encoded bytes)."""
    batch, size, end = [], 0, None
    for block in blocks:
        if batch and (block.start != end or size >= file_bytes):
            yield batch
            batch, size = [], 0
        payload = codec.encode(block)
        batch.append((block.start, len(block.ids), payload))
        size = size + len(payload)
        end = block.start + len(block.ids)
    if batch:
        yield batch
