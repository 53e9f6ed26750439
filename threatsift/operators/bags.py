"""Bag-of-words document frequencies and sparse feature vectors for Spark ML.

A document is either a string, which is lowercased and split on non-letters, or an array of
tokens. Each word counts once per document. Tokenization is vectorized over Arrow batches, which
is several times faster than applying a regex and `CountVectorizer` row by row.

Feature hashing maps words to a fixed number of buckets, so models stay small without truncating
the vocabulary.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    lower,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

# Sentinel added to every document, so its count equals the row count. It has a reserved bucket.
EMPTY_WORD = ""
EMPTY_BUCKET = 0

_VECTOR_ARROW_TYPE = to_arrow_type(VectorUDT())
_SPARSE_VECTOR_TAG = 0


def count_words(
    df: DataFrame, input_col: str, by: str, num_buckets: int | None = None
) -> DataFrame:
    """Return the `count` of rows containing each `word`, grouped by the column `by`.

    Each batch is pre-aggregated before the shuffle, so common words don't become hot keys. If
    `num_buckets` is set, `word` holds the hash bucket instead.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, words = _split_bags(batch["bag"])
            words = pa.array(word_buckets(words, num_buckets)) if num_buckets else words
            words = words.dictionary_encode()
            groups = batch[by].dictionary_encode("encode")
            row_indices, word_codes, _ = _count_pairs(
                row_indices, words.indices.to_numpy()
            )
            group_codes, word_codes, counts = _count_pairs(
                groups.indices.to_numpy()[row_indices], word_codes
            )
            columns = [
                groups.dictionary.take(group_codes),
                words.dictionary.take(word_codes),
                counts,
            ]
            yield pa.record_batch(columns, [by, "word", "count"])

    word_type = "int" if num_buckets else "string"
    schema = f"`{by}` {df.schema[by].dataType.simpleString()}, word {word_type}, count bigint"
    return (
        df.select(by, _with_empty_word(df, input_col).alias("bag"))
        .mapInArrow(count_batches, schema)
        .groupBy(by, "word")
        .agg(F.sum("count").alias("count"))
    )


def word_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Return each word's hash bucket. The result is deterministic across processes."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    buckets = 1 + pd.util.hash_array(vocabulary, categorize=False) % np.uint64(
        num_buckets - 1
    )
    buckets[vocabulary == EMPTY_WORD] = EMPTY_BUCKET
    return buckets.astype(np.int32)[encoded.indices.to_numpy()]


def with_features(df: DataFrame, input_col: str, weights: np.ndarray) -> DataFrame:
    """Add a sparse `features` vector built from per-bucket weights.

    The vector has one dimension per nonzero weight, set to that weight if the document has a word
    in the corresponding bucket.
    """
    values = weights[weights != 0].astype(np.float64)
    bucket_to_index = np.where(weights != 0, np.cumsum(weights != 0) - 1, -1).astype(
        np.int32
    )

    @arrow_udf(VectorUDT())
    def vectorize(documents: pa.Array) -> pa.Array:
        row_indices, words = _split_bags(documents)
        feature_indices = bucket_to_index[word_buckets(words, len(bucket_to_index))]
        has_weight = feature_indices >= 0
        row_indices, feature_indices, _ = _count_pairs(
            row_indices[has_weight], feature_indices[has_weight]
        )
        offsets = row_indices.searchsorted(np.arange(len(documents) + 1)).astype(
            np.int32
        )
        field_arrays = {
            "type": np.full(len(documents), _SPARSE_VECTOR_TAG, np.int8),
            "size": np.full(len(documents), len(values), np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, feature_indices, _VECTOR_ARROW_TYPE["indices"].type
            ),
            "values": pa.ListArray.from_arrays(
                offsets, values[feature_indices], _VECTOR_ARROW_TYPE["values"].type
            ),
        }
        return pa.StructArray.from_arrays(
            field_arrays.values(), fields=list(_VECTOR_ARROW_TYPE)
        )

    return df.withColumn("features", vectorize(_with_empty_word(df, input_col)))


def _with_empty_word(df: DataFrame, input_col: str) -> Column:
    if isinstance(df.schema[input_col].dataType, ArrayType):
        return array_append(coalesce(array_compact(input_col), array()), EMPTY_WORD)
    return concat_ws(" ", lit(EMPTY_WORD), lower(input_col))


def _split_bags(documents: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize the documents and return (row index of each word, flattened words)."""
    if not pa.types.is_list(documents.type):
        documents = pc.split_pattern(
            pc.replace_substring_regex(documents, r"[^\p{L} ]+", " "), " "
        )
    return pc.list_parent_indices(documents).to_numpy(), documents.flatten()


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs from two arrays of 32-bit codes, with their counts."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts
