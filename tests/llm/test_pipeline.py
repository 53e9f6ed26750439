"""End-to-end tests of the queries and pipeline on sample, edge-case and empty tables."""

import re

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from tests.llm.corpus import create_docs_df, make_edge_case_docs, make_plain_docs, table
from threatsift.llm import queries
from threatsift.sources.storage import materialize


def write_tables(folder, docs):
    parquet.write_table(table(docs), folder / "documents.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    labels = [{"doc_id": doc.doc_id, "quality": 1, "toxic": 0} for doc in docs[::2]]
    parquet.write_table(pa.Table.from_pylist(labels, schema), folder / "labels.parquet")
    return str(folder)


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.fixture(scope="module")
def samples(sample_data):
    return str(sample_data / "sf0.1")


def test_detects_toxicity_in_held_out_docs(spark, samples):
    scores_df = queries.toxicity_scores(spark, samples).where("held_out")
    eval_df = materialize(scores_df.join(queries.read_labels(spark, samples), "doc_id"))
    assert fraction_matching(eval_df.where("toxic = 1"), "predicted = 1") > 0.9
    assert fraction_matching(eval_df.where("toxic = 0"), "predicted = 1") < 0.02


def test_identifies_language_of_held_out_docs(spark, samples):
    predictions_df = queries.languages(spark, samples).where("held_out")
    eval_df = materialize(
        predictions_df.join(queries.read_documents(spark, samples), "doc_id")
    )
    assert fraction_matching(eval_df, "lang = lang_pred") > 0.99
    assert fraction_matching(eval_df, "rejected") < 0.01


def test_quality_thresholds_separate_low_and_high_quality_docs(spark, samples):
    predictions_df = queries.quality_verdicts(spark, samples).where("NOT base_failed")
    eval_df = materialize(
        predictions_df.join(queries.read_labels(spark, samples), "doc_id")
    )
    assert fraction_matching(eval_df.where("quality = 1"), "kept") > 0.98
    assert fraction_matching(eval_df.where("quality = 0"), "kept") < 0.1


def test_trigram_model_beats_unigram_baseline_on_held_out_docs(spark, sample_data):
    scores_df = queries.language_model_scores(spark, str(sample_data / "sf0.01")).where(
        "held_out"
    )
    score, base_score = scores_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


@pytest.mark.parametrize("query", [queries.source_mix, queries.quality_verdicts])
def test_mixing_and_quality_run_no_python_on_executors(spark, sample_data, query):
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).count()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    first_id = status_store.executionsList().last().executionId() + 1
    assert len(query(spark, str(sample_data / "sf0.001")).collect()) == 200
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    execution_ids = range(
        first_id, status_store.executionsList().last().executionId() + 1
    )
    plans = [
        status_store.execution(n).get().physicalPlanDescription() for n in execution_ids
    ]
    assert plans and not any(
        re.search("Python|Pandas|Arrow|RDD", plan) for plan in plans
    )


def test_stages_change_row_counts_and_preserve_schema(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    docs_df = create_docs_df(spark, make_edge_case_docs()).unionByName(
        queries.read_documents(spark, folder), True
    )
    results = [materialize(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    n_input, n_non_toxic, n_identified, n_deduped, n_mixed, _ = (
        result.count() for result in results
    )
    assert (
        n_input > n_non_toxic > n_identified > n_deduped > 0.7 * n_input
        and n_mixed > 1.3 * n_deduped
    )
    assert results[-1].where("start = 0").count() == n_mixed
    assert fraction_matching(results[-2], "n_chars = length(text)") == 1


@pytest.mark.parametrize(
    "docs", [[], make_plain_docs(40) + make_edge_case_docs()], ids=["empty", "odd"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, docs):
    segments_df = corpus_pipeline.run(spark, write_tables(tmp_path, docs))
    packed_ids = {row.doc_id for row in segments_df.collect()}
    assert packed_ids.isdisjoint({1000, 1001, 1002, 1004, 1011})
    assert packed_ids >= {doc.doc_id for doc in docs[:40]}
