"""Check that queries produce physical plans that scale to large datasets."""

import re

import pytest

from tests.compare import get_executed_plan
from threatsift.cli import all_queries

QUERIES = all_queries()


def get_query_plan(spark, archive, name: str) -> str:
    plan = get_executed_plan(QUERIES[name](spark, archive.folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    return plan


@pytest.mark.parametrize(
    "name",
    [
        "all_category_matches",
        "as_of_enrichment",
        "body_enrichment",
        "disguised_keywords",
        "match_evidence",
        "watchlist_enrichment",
        "web_page_enrichment",
        "whole_word_enrichment",
    ],
)
def test_classification_uses_single_scan_without_shuffle(spark, odd_archive, name):
    plan = get_query_plan(spark, odd_archive, name)
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1
    assert plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    "name",
    [
        "approx_category_ratio",
        "date_audit",
        "delivery_drift",
        "keyword_hit_stats",
        "rule_accuracy",
        "rule_removal_impact",
        "subject_rollup",
        "taxonomy_backtest",
        "threat_spikes",
        "top_flagged_headlines",
    ],
)
def test_headline_reports_prune_text_column(spark, odd_archive, name):
    scanned = re.findall(
        r"FileScan parquet \[(.*?)\]", get_query_plan(spark, odd_archive, name)
    )
    assert scanned and not any("text#" in columns for columns in scanned)


@pytest.mark.parametrize(
    "name", ["category_ratio", "daily_counts", "latest_per_category"]
)
def test_reports_scan_each_source_and_run_ocr_once(spark, odd_archive, name):
    plan = get_query_plan(spark, odd_archive, name)
    assert plan.count("FileScan") == 2
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name", ["category_ratio", "latest_by_time", "image_category_changes"]
)
def test_image_bytes_are_not_shuffled(spark, odd_archive, name, capsys):
    QUERIES[name](spark, odd_archive.folder).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffled and not any("imagebytes" in columns for columns in shuffled)


@pytest.mark.parametrize(
    "name",
    ["approx_category_ratio", "approx_delay_quantiles", "approx_frequent_headlines"],
)
def test_sketches_are_merged_in_two_stages(spark, odd_archive, name):
    final_keys, partial_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_query_plan(spark, odd_archive, name)
    )
    assert "lane" in partial_keys and "lane" not in final_keys
