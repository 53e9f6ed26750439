"""Test that batched word counting and vectorisation match per-text tokenisation."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from threatsift.operators.bags import (
    EMPTY_WORD,
    count_words,
    with_features,
    word_buckets,
)
from threatsift.session import default_settings

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


def extract_word_set(text: str | None) -> set[str]:
    runs = groupby((text or "").lower(), str.isalpha)
    return {EMPTY_WORD} | {"".join(run) for is_word, run in runs if is_word}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("aAbÉ字🔥 1_\n", k=rng.randrange(12))) for _ in range(200)
    ]
    texts += [None, "", "a " * 50_000 + "LAST"]
    return [(rng.choice(["x", "y", None]), text) for text in texts]


def test_counts_each_word_once_per_row(spark, rows):
    expected = Counter(
        (label, word) for label, text in rows for word in extract_word_set(text)
    )
    with default_settings(spark, SMALL_BATCHES):
        counts_df = count_words(
            spark.createDataFrame(rows, "label string, t string"), "t", "label"
        )
        assert_same_rows(counts_df, [(*key, count) for key, count in expected.items()])


def test_feature_vectors_contain_vocabulary_weights(spark, rows):
    weights = {"é": 0.5, "a": 2.0, "never": 3.0, "ab": 4.0, "字": 5.0, "last": 6.0}
    buckets = word_buckets(pa.array(list(weights)), 1 << 20)
    bucket_weights = np.bincount(buckets, list(weights.values()), 1 << 20)
    weights = dict(item for _, item in sorted(zip(buckets, weights.items())))
    with default_settings(spark, SMALL_BATCHES):
        texts_df = spark.createDataFrame(rows, "label string, text string")
        actual = with_features(texts_df, "text", bucket_weights).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = extract_word_set(row.text)
        assert list(row.features) == [
            weight * (w in words) for w, weight in weights.items()
        ]


def test_pretokenised_input_is_not_normalised(spark):
    tokens = [(1, ["A:1", "A:1", None]), (1, []), (1, None)]
    counts_df = count_words(
        spark.createDataFrame(tokens, "n int, bag array<string>"), "bag", by="n"
    )
    assert_same_rows(counts_df, [(1, "A:1", 1), (1, EMPTY_WORD, 3)])
