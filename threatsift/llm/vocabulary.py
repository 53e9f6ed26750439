"""Build a corpus vocabulary ordered by descending frequency and encode texts as blocks of word ids.

A-Z is lowercased, and every text is terminated by an end token that counts as a word. Words are
identified by 64-bit hashes.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit, posexplode, struct

from threatsift.llm import parcels
from threatsift.llm.arrays import sizes_to_offsets
from threatsift.llm.ordering import with_running_totals
from threatsift.llm.tasks import share, rebatch_by_text_size, chunk_texts
from threatsift.llm.words import Words
from threatsift.operators.skew import repartition_if_small
from threatsift.sources.storage import materialize, temporary_steps

# Number of most frequent words to broadcast (2 MB). The rest are resolved with a join.
COMMON_WORDS = 1 << 18

BLOCK_BYTES = 4_500_000

_END_TOKEN_HASH = np.uint64(0)
_BLOCK_SCHEMA = "block string, doc_ids array<long>, n_tokens array<long>, tokens binary"


class WordCounts:
    """Word counts by id. The id after the last represents all out-of-vocabulary words.

    Words with equal counts have consecutive ids, so counts are run-length encoded. For n tokens
    there are fewer than sqrt(2 n) runs. The most frequent words use a direct lookup, not a search.
    """

    def __init__(self, counts: np.ndarray, run_lengths: np.ndarray):
        self._counts = np.append(counts, 0)
        self._first_ids = sizes_to_offsets(run_lengths)
        self.n_words = int(self._first_ids[-1])
        self.n_tokens = int(counts @ run_lengths)
        self._of_common = self._search(np.arange(min(self.n_words + 1, COMMON_WORDS)))

    def of(self, ids: np.ndarray) -> np.ndarray:
        counts = self._of_common.take(ids, mode="clip")
        is_rare = ids >= len(self._of_common)
        counts[is_rare] = self._search(ids[is_rare])
        return counts

    def _search(self, ids: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._first_ids, ids, "right") - 1]

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing, including the unknown word."""
        return (self.of(ids) + 1) / (self.n_tokens + self.n_words + 1)

    def words_above(self, count: int) -> int:
        """Return the number of words occurring more than `count` times. They have the lowest ids."""
        return int(self._first_ids[np.count_nonzero(self._counts > count)])


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary with no size limit. `words` holds each word's `hash`, `id` and `count`."""

    words: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "Vocabulary":
        """Build a vocabulary by counting all words in the `text` column."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, 2 * BLOCK_BYTES):
                hashes, counts = np.unique(
                    _token_hashes(batch["text"])[0], return_counts=True
                )
                yield pa.record_batch({"hash": hashes, "count": counts})

        partial_counts = repartition_if_small(docs.select("text")).mapInArrow(
            count_words, "hash long, count long"
        )
        with temporary_steps(docs.sparkSession) as store:
            counts = store(
                partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
            )
            ranked_df = with_running_totals(
                counts, [desc("count"), "hash"], {"id": lit(1)}, store
            )
            return cls(materialize(ranked_df))

    @cached_property
    def counts(self) -> WordCounts:
        runs = self.words.groupBy("count").agg(F.count("*").alias("words")).toArrow()
        return WordCounts(
            *[c.to_numpy() for c in runs.sort_by([("count", "descending")])]
        )

    def encode(
        self,
        docs: DataFrame,
        common_words: int = COMMON_WORDS,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Materialize documents as blocks with a unique key, `doc_ids`, `n_tokens` and `tokens`.

        Words outside the broadcast index are deduplicated per block and resolved with a join.
        `common_words` and `block_bytes` affect only the execution plan.
        """
        spark = docs.sparkSession
        unknown_id = self.counts.n_words
        common_hashes = (
            self.words.where(col("id") < common_words).toArrow().sort_by("id")["hash"]
        )
        broadcast_index = share(spark, pd.Index(common_hashes.to_numpy()))
        n_common = len(common_hashes)

        def encode_common_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, block_bytes):
                hashes, n_tokens = _token_hashes(batch["text"])
                tokens = broadcast_index.value.get_indexer(hashes)
                rare_hashes, inverse = np.unique(
                    hashes[tokens < 0], return_inverse=True
                )
                tokens[tokens < 0] = (
                    unknown_id if n_common == unknown_id else n_common + inverse
                )
                yield pa.record_batch(
                    {
                        "block": [uuid.uuid4().hex],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(batch)], batch["doc_id"]
                        ),
                        "n_tokens": [n_tokens],
                        "tokens": [parcels.serialize(tokens)],
                        "rare": [rare_hashes],
                    }
                )

        def resolve_rare_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                (tokens,), matches = (
                    parcels.unwrap(row["tokens"][0].as_py()),
                    row["found"].flatten(),
                )
                ids = np.full(len(tokens), unknown_id)
                ids[matches.field("pos").to_numpy()] = matches.field("id").to_numpy()
                tokens[tokens >= n_common] = ids[tokens[tokens >= n_common] - n_common]
                metadata = row.drop_columns(["tokens", "found"])
                yield metadata.append_column(
                    "tokens", pa.array([parcels.serialize(tokens)])
                )

        texts = repartition_if_small(docs.select(col("doc_id").cast("long"), "text"))
        blocks_df = texts.mapInArrow(
            encode_common_words, f"{_BLOCK_SCHEMA}, rare array<long>"
        )
        if n_common == unknown_id:
            return materialize(blocks_df.drop("rare"))
        with temporary_steps(spark) as store:
            blocks_df = store(blocks_df)
            rare_ids_df = (
                blocks_df.select("block", posexplode("rare").alias("pos", "hash"))
                .join(self.words.where(col("id") >= n_common), "hash")
                .groupBy("block")
                .agg(collect_list(struct("pos", "id")).alias("found"))
            )
            joined_df = blocks_df.drop("rare").join(rare_ids_df, "block", "left")
            return materialize(joined_df.mapInArrow(resolve_rare_words, _BLOCK_SCHEMA))


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and end tokens, and the token count of each text."""
    hashes, counts = [], []
    for chunk in chunk_texts(texts):
        words = Words.of(texts[chunk])
        hashes.append(
            np.insert(words.hashes(), np.cumsum(words.counts), _END_TOKEN_HASH)
        )
        counts.append(words.counts + 1)
    return np.concatenate(hashes).view(np.int64), np.concatenate(counts)
