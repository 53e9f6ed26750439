"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains `documents` and `labels`. Queries that train a model exclude a fixed fold of
the documents and mark it `held_out`, so the results show performance on unseen texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from threatsift import schemas
from threatsift.functions.hashing import compact_key
from threatsift.llm import packing, quality
from threatsift.llm.language_id import LanguageIdentifier
from threatsift.llm.language_model import NgramModel
from threatsift.llm.mixing import MixConfig, plan_mix
from threatsift.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from threatsift.llm.sharding import assign_shards
from threatsift.llm.token_files import read_tokens, write_tokens
from threatsift.llm.tokenizing import TextEncoder
from threatsift.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel
from threatsift.llm.vocabulary import Vocabulary
from threatsift.sources.storage import materialize, new_scratch_path

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.5, max_epochs=2)
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 40

# Storage size of a document, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, the one of `n_folds` that is excluded from training."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def load_encoder(
    filename: str, end_id: int, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load an encoder from a vocabulary file in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return TextEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename), end_id
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_documents(spark, sf_dir)
    vocabulary = Vocabulary.of(docs.filter(~held_out(7)))
    train_df, holdout_df = (
        vocabulary.encode(docs.filter(held_out(7) == is_holdout))
        for is_holdout in (False, True)
    )
    model = NgramModel.train(
        vocabulary, train_df, new_scratch_path(spark, "ngram-model")
    )
    train_tokens = lit(vocabulary.counts.n_tokens).cast("long").alias("train_tokens")
    return model.score(train_df.unionByName(holdout_df)).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity and apply both a fixed and a per-language threshold."""
    docs = read_documents(spark, sf_dir)
    labels = read_labels(spark, sf_dir).filter(~held_out(4))
    model = ToxicityModel.train(docs, labels)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return model.judge(docs, model.calibrate(docs, labels)).select(
        "doc_id", held_out(4), "score", predicted, "threshold", "rejected"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources to 1.5 times the corpus size and return each document's contribution."""
    return plan_mix(read_documents(spark, sf_dir), MIX_CONFIG).taken()


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language from its text."""
    docs = read_documents(spark, sf_dir)
    predictions = LanguageIdentifier.train(docs.filter(~held_out(4))).identify(docs)
    return predictions.select(
        "doc_id", held_out(4), "lang_pred", "score", "margin", "rejected"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute every document's quality metrics and apply the limits calibrated for its language."""
    metrics = materialize(
        quality.compute_quality_metrics(read_documents(spark, sf_dir))
    )
    factors = quality.calibrate(metrics, read_labels(spark, sf_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.judge(metrics, factors).select(
        "doc_id", *count_cols, "base_failed", "kept", "factor"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, with a checksum of each piece's token ids."""
    return pack_documents(read_documents(spark, sf_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset. Only checksums are shuffled, not the token ids."""
    pieces = packing.tokenise_and_split(
        docs, load_encoder("word_bpe_49k.json", end_id=1), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    pieces = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(
        pieces, SEQUENCE_TOKENS, 1 + docs.count() // packing.PIECES_PER_STREAM
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 80% of their four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, sf_dir), SimilarityConfig(shingle_words=4)
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    text = coalesce("text", lit(""))
    doc_sizes = read_documents(spark, sf_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        compact_key(text).alias("content"),
    )
    sharded = assign_shards(doc_sizes, NUM_SHARDS, col("size"), col("content"))
    # Size-based sharding doesn't define a row's shard after the shard count changes.
    return sharded.drop("content").withColumn("grown_shard", lit(None).cast("int"))


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to encoded token files, then read them back and checksum the ids."""
    output_dir = new_scratch_path(spark, "token-files")
    write_tokens(
        read_documents(spark, sf_dir),
        load_encoder("byte_bpe_50k.json", end_id=2),
        output_dir,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )
