"""Text scoring with an unpruned trigram language model trained on the full corpus.

The model grows with the corpus, so it is never broadcast. It is stored in a directory as many
small trie shards, and the input trigrams are shuffled to the tasks that read those shards.

    vocabulary = Vocabulary.of(corpus)
    model = NgramModel.train(vocabulary, vocabulary.encode(corpus), "models/web")
    scores = model.score(vocabulary.encode(docs))
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from threatsift.llm import ngram_counts, parcels
from threatsift.llm.arrays import sizes_to_offsets, run_starts, sum_by
from threatsift.llm.ngram_counts import MAX_BATCH_BYTES, ShardLayout, extract_trigrams
from threatsift.llm.ngram_trie import COST_STEP, Trie, quantise
from threatsift.llm.tasks import share
from threatsift.llm.vocabulary import Vocabulary
from threatsift.sources.files import resolve_filesystem, write_file_if_absent
from threatsift.sources.storage import Location, temporary_steps, materialize_to_path

_SETTINGS_FILE = "model.json"


@dataclass(frozen=True)
class NgramModel:
    """A sharded trigram model stored in a directory.

    The directory holds `vocabulary/`, one file per shard in `tries/`, and a settings file that is
    written last.
    """

    folder: str
    vocabulary: Vocabulary
    layout: Broadcast

    @classmethod
    def train(
        cls,
        vocabulary: Vocabulary,
        blocks: DataFrame,
        folder: str,
        discount: float = 0.9,
        shard_tokens: int = 700_000,
    ) -> "NgramModel":
        """Train a model and write it to `folder`, which must be empty.

        `blocks` must encode the same corpus that the vocabulary was built from. `shard_tokens`
        bounds per-task memory and does not affect scores.
        """
        if not 0 < discount < 1:
            raise ValueError("the discount must lie between 0 and 1")
        spark = blocks.sparkSession
        location = Location(spark, folder)
        location.make_empty_folder()
        root = str(location)
        local_layout = ShardLayout(vocabulary.counts, shard_tokens)
        layout = share(spark, local_layout)

        def write_shard(key: tuple, counts: pa.Table, totals: pa.Table) -> pa.Table:
            content = ngram_counts.build_trie(
                counts, totals, layout.value, discount
            ).to_bytes()
            write_file_if_absent(
                *resolve_filesystem(root), _trie_path(key[0].as_py()), content
            )
            return pa.table({"size": [len(content)]})

        with temporary_steps(spark) as materialize:
            counts_df = materialize(ngram_counts.count_trigrams(blocks, layout))
            totals_df = materialize(
                ngram_counts.aggregate_split_word_totals(counts_df, layout)
            )
            replicated_df = ngram_counts.replicate_totals_to_shards(
                totals_df, local_layout.shards
            )
            shards = counts_df.groupBy("shard").cogroup(replicated_df.groupBy("shard"))
            sizes_df = materialize(shards.applyInArrow(write_shard, "size long"))
            trie_bytes = sizes_df.agg(F.sum("size")).first()[0]
        materialize_to_path(vocabulary.words, f"{root}/vocabulary")
        settings = {
            "shard_tokens": shard_tokens,
            "discount": discount,
            "bytes": trie_bytes or 0,
        }
        (location / _SETTINGS_FILE).write_text(json.dumps(settings))
        return cls(root, vocabulary, layout)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        location = Location(spark, folder)
        settings = json.loads((location / _SETTINGS_FILE).read_text())
        vocabulary = Vocabulary(spark.read.parquet(f"{location}/vocabulary"))
        layout = ShardLayout(vocabulary.counts, settings["shard_tokens"])
        return cls(str(location), vocabulary, share(spark, layout))

    def score(self, blocks: DataFrame) -> DataFrame:
        """Score texts encoded with the model's vocabulary.

        Returns `doc_id`, `n_tokens` (including the end token), `n_known` (in-vocabulary tokens)
        and two log10 probabilities per text: `base_score` from add-one smoothed unigram counts,
        and `score` from the trigram model. A model trained on an empty corpus has an empty
        vocabulary and returns 0 for both.
        """
        costs_df = _sum_costs(
            _look_up(_route_trigrams(blocks, self.layout), self.folder, self.layout)
        )
        cost = col("cost_alone") + coalesce("cost", lit(0))
        scored_df = _score_words(blocks, self.layout).join(
            costs_df, ["block", "text_no"], "left"
        )
        score = (-cost * COST_STEP).alias("score")
        return scored_df.select("doc_id", "n_tokens", "n_known", "base_score", score)


def _trie_path(shard: int) -> str:
    return f"tries/{shard // 1000:06d}/{shard % 1000:03d}.arrow"


def _open_trie(folder: str, shard: int) -> Trie:
    """Memory-map a local shard, or read a remote one into memory without decompressing it."""
    filesystem, base_path = resolve_filesystem(folder)
    path = f"{base_path}/{_trie_path(shard)}"
    is_local = isinstance(filesystem, arrow_fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        return Trie.open(file)


def _score_words(blocks: DataFrame, layout: Broadcast) -> DataFrame:
    """Compute the per-text token counts and unigram scores, which need no trie lookup.

    This includes the cost of tokens that follow an out-of-vocabulary word.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = layout.value.counts
        for batch in batches:
            for row in range(len(batch)):
                _, v, w = extract_trigrams(batch, row)
                n_tokens = batch["n_tokens"][row].values.to_numpy()
                starts = sizes_to_offsets(n_tokens)[:-1]
                unigram_probs = counts.probabilities(w)
                costs = np.zeros_like(w)
                costs[v == counts.n_words] = quantise(
                    unigram_probs[v == counts.n_words]
                )
                yield pa.record_batch(
                    {
                        "block": pa.repeat(batch["block"][row], len(starts)),
                        "text_no": np.arange(len(starts)),
                        "doc_id": batch["doc_ids"][row].values,
                        "n_tokens": n_tokens,
                        "n_known": np.add.reduceat(
                            w < counts.n_words, starts, dtype=np.int64
                        ),
                        "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
                        "cost_alone": np.add.reduceat(costs, starts),
                    }
                )

    schema = (
        "block string, text_no long, doc_id long, n_tokens long, n_known long, "
        "base_score double, cost_alone long"
    )
    return blocks.mapInArrow(score_batches, schema)


def _route_trigrams(blocks: DataFrame, layout: Broadcast) -> DataFrame:
    """Serialize trigrams and their text indices into one lookup request per block and shard."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                n_tokens = batch["n_tokens"][row].values.to_numpy()
                columns = [
                    *extract_trigrams(batch, row),
                    np.repeat(np.arange(len(n_tokens)), n_tokens),
                ]
                needs_lookup = columns[1] < layout.value.counts.n_words
                u, v, w, text_no = (column[needs_lookup] for column in columns)
                shards, payloads = parcels.serialize_by_key(
                    layout.value.shard_of(u, v, w), u, v, w, text_no
                )
                block_ids = pa.repeat(batch["block"][row], len(shards))
                yield pa.record_batch(
                    {"shard": shards, "block": block_ids, "parcel": payloads}
                )

    return blocks.drop("doc_ids").mapInArrow(
        build_requests, "shard long, block string, parcel binary"
    )


def _look_up(requests_df: DataFrame, folder: str, layout: Broadcast) -> DataFrame:
    """Look up each request's trigrams in its shard and return the serialized per-text costs."""

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in parcels.deliveries(batches):
            trie = _open_trie(folder, shard)
            for chunk in parcels.batch_by_bytes(rows, MAX_BATCH_BYTES):
                tables = [parcels.unwrap(payload) for _, _, payload in chunk]
                offsets = sizes_to_offsets([len(table[0]) for table in tables])
                u, v, w, text_no = map(np.concatenate, zip(*tables))
                del tables
                costs = trie.costs(
                    u, v, w, quantise(layout.value.counts.probabilities(w))
                )
                responses = [
                    _sum_by_text(text_no[a:b], costs[a:b]) for a, b in pairwise(offsets)
                ]
                yield pa.record_batch(
                    {"block": [block for _, block, _ in chunk], "parcel": responses}
                )

    # Tries are read-only, so Spark can safely split a skewed shard's requests across tasks.
    rebalanced_df = requests_df.hint("rebalance", "shard").sortWithinPartitions("shard")
    return rebalanced_df.mapInArrow(process_requests, "block string, parcel binary")


def _sum_by_text(text_no: np.ndarray, costs: np.ndarray) -> bytes:
    starts = np.flatnonzero(run_starts(text_no))
    return parcels.serialize(
        np.diff(text_no[starts], prepend=0), np.add.reduceat(costs, starts)
    )


def _sum_costs(responses_df: DataFrame) -> DataFrame:
    """Sum each text's costs across all shards.

    Group size is bounded, since a block's responses never hold more values than its requests.
    """

    def aggregate_block(block: pa.Table) -> pa.Table:
        deltas, costs = zip(*map(parcels.unwrap, block["parcel"].to_pylist()))
        totals = sum_by(
            np.concatenate([*map(np.cumsum, deltas)]), np.concatenate(costs), 0
        )
        block_ids = pa.repeat(block["block"][0], len(totals))
        return pa.table(
            {"block": block_ids, "text_no": np.arange(len(totals)), "cost": totals}
        )

    return responses_df.groupBy("block").applyInArrow(
        aggregate_block, "block string, text_no long, cost long"
    )
