import random

from pyspark.sql.functions import col

from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    make_plain_docs,
    prose,
    collect_sorted_rows,
)
from threatsift.llm.winnowing import Winnower, jaccard_similarity, shared_positions


def compare_fingerprints(spark, pairs, winnower=Winnower()):
    texts_df = spark.createDataFrame(pairs, "first string, second string")
    fingerprints_df = texts_df.select(
        *[winnower.fingerprint(name).alias(name) for name in texts_df.columns]
    )
    first, second = col("first"), col("second")
    return fingerprints_df.select(
        jaccard_similarity(first, second), shared_positions(first, second)
    ).collect()


def test_selects_rightmost_minimum_hash_per_window(spark):
    rng = random.Random(0)
    tied_hash_docs = [Doc(2000 + n, "".join(rng.choices("ab", k=n))) for n in range(60)]
    docs = make_plain_docs(10) + make_edge_case_docs() + tied_hash_docs
    texts = {doc.doc_id: doc.text or "" for doc in docs}
    # A window size of 1 keeps every hash.
    full_fingerprints = dict(
        Winnower(3, 1).fingerprints(create_docs_df(spark, docs)).collect()
    )
    actual = collect_sorted_rows(
        Winnower(3, 5).fingerprints(create_docs_df(spark, docs))
    )
    assert len(actual) == len(docs)
    ngram_hashes = set()
    for doc_id, (hashes, positions) in actual:
        text, all_hashes = texts[doc_id], full_fingerprints[doc_id].hashes
        assert len(all_hashes) == max(len(text) - 2, bool(text))
        ngram_hashes.update(
            (text[n : n + 3], value) for n, value in enumerate(all_hashes)
        )
        indices = range(len(all_hashes))
        windows = [
            indices[n : n + 5] for n in range(max(len(indices) - 4, bool(indices)))
        ]
        expected_positions = sorted(
            {min(reversed(window), key=all_hashes.__getitem__) for window in windows}
        )
        assert (positions, hashes) == (
            expected_positions,
            [all_hashes[n] for n in expected_positions],
        )
    assert (
        len(ngram_hashes)
        == len(dict(ngram_hashes))
        == len({value for _, value in ngram_hashes})
    )


def test_locates_shared_passage_at_guarantee_threshold(spark):
    rng, pairs = random.Random(1), []
    for start in range(100):
        passage = "".join(rng.choices("0123456789é", k=32 + 12 - 1))
        pairs.append(
            ("a" * start + passage + "a" * 50, "b" * 33 + passage + "b" * start)
        )
    for start, (_, positions) in enumerate(compare_fingerprints(spark, pairs)):
        assert positions and all(
            start <= position < start + 32 for position in positions
        )


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(2)
    text = prose(rng, 2000)
    other = prose(rng, 2000, "lé")
    edited = text[: len(text) * 3 // 4] + other[: len(text) // 4]
    pairs = [
        (text, text),
        (text, edited),
        (text, other),
        (None, ""),
        ("a", None),
        ("ab", "ab"),
    ]
    identical, overlapping, disjoint, *edge_cases = [
        row[0] for row in compare_fingerprints(spark, pairs)
    ]
    assert (identical, disjoint, edge_cases) == (
        1,
        0,
        [1, 0, 1],
    ) and 0.5 < overlapping < 0.7


def test_empty_corpus_yields_no_fingerprints(spark):
    assert Winnower().fingerprints(create_docs_df(spark, [])).collect() == []
