import random
import re
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    sort_rows,
    make_plain_docs,
    prose,
    collect_sorted_rows,
    split_words,
)
from threatsift.llm import quality
from threatsift.sources.storage import materialize

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def measured(doc):
    words = split_words(doc.text)
    text = doc.text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeats = len(
        {n + m for n, gram in enumerate(ngrams) if counts[gram] > 1 for m in range(8)}
    )
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    chars = sum(map(len, words))
    return (
        doc.doc_id,
        len(words),
        chars,
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def make_text_with_symbols(rng, count):
    return prose(rng, 100) + "#" * count


def create_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    docs = (
        make_plain_docs(20)
        + make_edge_case_docs()
        + [Doc(2000 + n, "a " * n) for n in range(12)]
    )
    for doc_id in range(3000, 3150):
        fragments = rng.choices(
            ["a ", "a ", "b ", "a\n", "<|> ", " \n", "🙂\r\n"], k=doc_id % 150
        )
        docs.append(Doc(doc_id, "".join(fragments)))
    metrics_df = quality.compute_quality_metrics(create_docs_df(spark, docs))
    assert collect_sorted_rows(metrics_df, *METRIC_COLUMNS, "base_failed") == sort_rows(
        map(measured, docs)
    )


def test_critical_value_matches_exact_binomial_bound(spark):
    def exact_critical_value(n):
        # Use integer arithmetic: comb(n, k) * 19^(n - k) of 20^n outcomes have k rejections.
        k = 0
        outcomes = 19**n
        cumulative = 19**n
        total = 20**n
        while 80 * cumulative <= total:
            k, outcomes = k + 1, outcomes * (n - k) // (19 * (k + 1))
            cumulative += outcomes
        return k - 1

    trials = [0, 1, 85, 86, 500, 25_000]
    critical_value = quality.binomial_critical_value(col("n"), 0.05, 0.0125).alias(
        "allowed"
    )
    actual_df = spark.createDataFrame([(n,) for n in trials], "n long").select(
        "n", critical_value
    )
    assert collect_sorted_rows(actual_df) == [
        (n, exact_critical_value(n)) for n in trials
    ]


def test_calibrates_per_stratum_thresholds_from_labels(spark):
    rng = random.Random(1)
    # Symbols indicate low quality in prose and null-language documents, but are normal in markup.
    specs = [("prose", 1, 2)] * 150 + [("prose", 0, 40)] * 20
    specs += [(None, 1, 2)] * 150 + [(None, 0, 60)] * 20
    specs += (
        [("markup", 1, 2)] * 130 + [("markup", 1, 40)] * 20 + [("markup", 0, 40)] * 60
    )
    specs += [("rare", 1, 2)] * 30 + [("rare", 0, 40)] * 20
    docs = [
        Doc(n, make_text_with_symbols(rng, count), lang)
        for n, (lang, _, count) in enumerate(specs)
    ]
    labels_df = create_labels_df(
        spark, [*enumerate(label for _, label, _ in specs), (0, 0), (1, None)]
    )
    metrics_df = materialize(
        quality.compute_quality_metrics(
            create_docs_df(spark, docs + [Doc(9000, "too short", "rare")])
        )
    )

    factors_df = quality.calibrate(metrics_df, labels_df)
    actual = collect_sorted_rows(
        factors_df, "stratum", "factor", "n_good", "good_allowed", "good_rejected"
    )
    assert actual == [(None, 6.0, 150, 1, 0), ("prose", 4.0, 150, 1, 0)]
    predictions_df = quality.judge(metrics_df, factors_df)
    low_quality_ids = [
        (n,) for n, spec in enumerate(specs) if spec[:2] in (("prose", 0), (None, 0))
    ]
    assert collect_sorted_rows(predictions_df.filter("NOT kept"), "doc_id") == [
        *low_quality_ids,
        (9000,),
    ]


def test_applies_only_base_rules_without_labels(spark):
    for docs in (make_edge_case_docs(), []):
        metrics_df = quality.compute_quality_metrics(create_docs_df(spark, docs))
        predictions_df = quality.judge(
            metrics_df, quality.calibrate(metrics_df, create_labels_df(spark, []))
        )
        expected = [(doc.doc_id, not measured(doc)[-1]) for doc in docs]
        assert collect_sorted_rows(predictions_df, "doc_id", "kept") == sort_rows(
            expected
        )
