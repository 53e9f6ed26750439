import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    make_plain_docs,
    prose,
    collect_sorted_rows,
)
from threatsift.llm.text_cnn import CnnSettings, TextCnn
from threatsift.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel

# Synthetic insults used only in tests.
INSULTS = ["blorf", "Snargle", "fwump!", "grizzlewit"]
SMALL_CNN_SETTINGS = CnnSettings(
    evidence_buckets=1 << 18, embedding_buckets=1 << 14, steps=250
)


def add_insults(text, rng):
    words = text.split(" ")
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


def create_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(0)
    plain_docs = make_plain_docs(900)
    return [
        d if d.doc_id % 5 else d._replace(text=add_insults(d.text, rng))
        for d in plain_docs
    ]


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(n, int(n % 5 == 0)) for n in range(600)]
    labels += [(1000, 0), (1001, None), (0, 0), (None, 1)]
    corpus_df = create_docs_df(spark, docs + make_edge_case_docs())
    return ToxicityModel.train(
        corpus_df,
        create_labels_df(spark, labels),
        texts_per_class=300,
        settings=SMALL_CNN_SETTINGS,
    )


def test_classifies_unseen_documents(spark, docs, model):
    toxic_suffix_doc = Doc(
        2000, prose(random.Random(2), 50_000) + " " + " ".join(INSULTS)
    )
    predictions = model.judge(
        create_docs_df(spark, [*docs[600:], *make_edge_case_docs(), toxic_suffix_doc]),
        {},
    ).collect()
    assert len(predictions) == 301 + len(make_edge_case_docs())
    assert all(
        0 <= row.score <= 1 and row.threshold == DEFAULT_THRESHOLD
        for row in predictions
    )
    assert {row.doc_id for row in predictions if row.rejected} == {
        *range(600, 900, 5),
        2000,
    }


def test_calibration_selects_lowest_cost_threshold_per_language(spark, docs, model):
    def get_label(doc):
        return int(doc.doc_id % 5 == 0 or doc.lang == "zh" and doc.doc_id % 5 < 4)

    rare_lang_docs = [Doc(5000, "ka", "rare"), Doc(5001, "ka", None)]
    labels_df = create_labels_df(
        spark, [(doc.doc_id, get_label(doc)) for doc in docs + rare_lang_docs]
    )
    network = model.network.value
    scores = network.probabilities(pa.array([doc.text for doc in docs]))
    thresholds = model.calibrate(
        create_docs_df(spark, docs + rare_lang_docs), labels_df
    )
    assert (
        set(thresholds) == {"ka", "lé", "zh"} and thresholds["ka"] == DEFAULT_THRESHOLD
    )

    def compute_cost(threshold):
        outcomes = [
            (get_label(doc), s >= threshold)
            for doc, s in zip(docs, scores)
            if doc.lang == "zh"
        ]
        return 7 * outcomes.count((1, False)) + 3 * outcomes.count((0, True))

    assert compute_cost(thresholds["zh"]) == min(
        compute_cost(step / 100) for step in range(1, 100)
    )


def test_filtering_applies_per_language_thresholds(spark, docs, model):
    corpus_df = create_docs_df(spark, docs[:100])
    filtered_df = model.drop_toxic(corpus_df, {"zh": 0.0})
    assert filtered_df.columns == corpus_df.columns
    expected = [
        (doc.doc_id,) for doc in docs[:100] if doc.doc_id % 5 and doc.lang != "zh"
    ]
    assert collect_sorted_rows(filtered_df, "doc_id") == expected


def test_model_trained_without_labels_keeps_all_documents(spark):
    empty_docs_df = create_docs_df(spark, [])
    empty_labels_df = create_labels_df(spark, [])
    model = ToxicityModel.train(
        empty_docs_df, empty_labels_df, settings=SMALL_CNN_SETTINGS
    )
    assert model.calibrate(empty_docs_df, empty_labels_df) == {}
    assert model.judge(empty_docs_df, {}).isEmpty()
    assert model.drop_toxic(
        create_docs_df(spark, make_edge_case_docs()), {}
    ).count() == len(make_edge_case_docs())


def test_wide_convolution_filters_capture_word_order():
    rng = random.Random(3)
    labels = np.arange(900) % 2
    phrases = ["blorf no fwump", "fwump no blorf"]
    texts = pa.array([f"{prose(rng, 3)} {phrases[n]} {prose(rng, 3)}" for n in labels])
    network = TextCnn.fit(texts[:700], labels[:700], SMALL_CNN_SETTINGS)
    assert ((network.probabilities(texts[700:]) > 0.5) == labels[700:]).mean() > 0.95


def test_batch_scores_match_individual_scores(docs, model):
    texts = pa.array([doc.text for doc in docs[:20] + make_edge_case_docs()])
    network = model.network.value
    individual_scores = [
        network.probabilities(texts[n : n + 1])[0] for n in range(len(texts))
    ]
    assert network.probabilities(texts) == pytest.approx(individual_scores, abs=1e-5)
