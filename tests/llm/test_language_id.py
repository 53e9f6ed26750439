import pyarrow as pa
import pytest

from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    make_plain_docs,
    collect_sorted_rows,
)
from threatsift.llm.language_id import LanguageIdentifier, normalise


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_docs_df(spark, make_plain_docs(150) + make_edge_case_docs())
    return LanguageIdentifier.train(docs_df, texts_per_language=30)


def test_normalise_lowercases_and_strips_punctuation():
    texts = pa.array(["Été,  NOW!\n", None, "?", "a"])
    assert normalise(texts).to_pylist() == [" été now ".encode(), b" ", b" ", b" a "]


def test_identifies_unseen_texts_ignoring_lang_column(spark, model):
    docs = make_plain_docs(200, seed=9, most_words=40)
    mislabelled = [doc._replace(lang="xx", text=doc.text.upper()) for doc in docs]
    actual = collect_sorted_rows(
        model.identify(create_docs_df(spark, mislabelled)),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert actual == [(doc.doc_id, doc.lang, False) for doc in docs]


def test_prediction_uses_full_text(spark, model):
    by_lang = {doc.lang: doc.text for doc in make_plain_docs(20, seed=4)}
    text = " ".join([by_lang["ka"]] * 20 + [by_lang["zh"]] * 400)
    assert (
        model.identify(create_docs_df(spark, [Doc(1, text)])).first().lang_pred == "zh"
    )


def test_handles_edge_cases_and_unknown_languages(spark, model):
    docs_df = create_docs_df(
        spark,
        [*make_edge_case_docs(), Doc(2000, "αυτό δεν είναι καμία από τις γλώσσες")],
    )
    by_id = {row.doc_id: row for row in model.identify(docs_df).collect()}
    assert {n for n, row in by_id.items() if row.lang_pred == "und"} == {
        1000,
        1001,
        1002,
        1004,
    }
    assert all(0 <= row.score <= 1 for row in by_id.values())
    assert by_id[1000].rejected and by_id[2000].rejected and not by_id[1005].rejected
    filtered_df = model.drop_unclear(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in by_id if not by_id[n].rejected
    }


def test_handles_ties_single_language_and_empty_training_set(spark):
    input_df = create_docs_df(spark, [Doc(1, "kaki")])
    tied_docs = [Doc(1, "kaki romu", "b"), Doc(2, "kaki romu", "a")]
    predictions = [
        collect_sorted_rows(
            LanguageIdentifier.train(create_docs_df(spark, docs)).identify(input_df),
            "lang_pred",
            "margin",
        )
        for docs in (tied_docs, tied_docs[:1], [])
    ]
    assert predictions == [[("a", 0)], [("b", 1)], [("und", 0)]]


def test_empty_input(spark, model):
    assert model.identify(create_docs_df(spark, [])).isEmpty()
