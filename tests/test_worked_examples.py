"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date
from math import sqrt

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import at, taxonomy_json
from threatsift.operators.classify import Rules
from threatsift.plans import matches, moderation, taxonomy, taxonomy_history, trends
from threatsift.plans.enrichment import classify_titles

RULES = Rules(["arson", "oaf"], ["Fire", "Rude"])


def feed(spark, titles_by_day: dict[int, list[str]]):
    """Create classified articles with IDs from 0 in weekly batches. Day 0 is Monday, 2024-01-01."""
    dated_titles = [
        (day, title) for day, titles in titles_by_day.items() for title in titles
    ]
    rows = [
        (i, day // 7, at(days=day), title)
        for i, (day, title) in enumerate(dated_titles)
    ]
    schema = "article_id long, batch_no int, received_at timestamp, title string"
    return classify_titles(spark.createDataFrame(rows, schema), RULES)


def reviews(spark, *labels: tuple[int, int, str | None]):
    rows = [
        (i, article, at(days=day), label)
        for i, (article, day, label) in enumerate(labels)
    ]
    schema = "review_id long, article_id long, reviewed_at timestamp, label string"
    return spark.createDataFrame(rows, schema)


def taxonomy_files(spark, *versions: tuple[int, dict[str, list[str]]]):
    rows = [
        (
            i,
            at(days=day),
            taxonomy_json([{"category": c, "keywords": k} for c, k in rules.items()]),
        )
        for i, (day, rules) in enumerate(versions, 1)
    ]
    return spark.createDataFrame(
        rows, "version_no long, valid_from timestamp, content string"
    )


def test_spike_threshold_is_twice_trailing_seven_day_mean(spark):
    days = {
        0: ["arson"] * 14,
        7: ["arson"] * 4 + ["oaf"] * 2,
        8: ["arson"] * 10,
        9: ["arson"] * 3,
    }
    expected = [
        ("Fire", date(2024, 1, 8), 4, 2.0),
        ("Fire", date(2024, 1, 9), 10, 4 / 7),
    ]
    assert_same_rows(trends.threat_spikes(feed(spark, days)), expected)


def test_weekly_ratios_count_distinct_titles_and_include_weeks_without_threats(spark):
    days = {
        0: ["arson", "arson", "a", "a"],
        6: ["arson 2", "b", "c"],
        7: ["a"],
        21: ["arson"],
    }
    expected = [
        (date(2024, 1, 1), "Fire", 2, 4, 50.0, None),
        (date(2024, 1, 8), "Fire", 0, 1, 0.0, 50.0),
        (date(2024, 1, 22), "Fire", 1, 0, None, None),
    ]
    assert_same_rows(
        trends.compute_weekly_ratios(feed(spark, days), ["Fire", "Rude"]), expected
    )


def test_detects_category_drift_between_batches(spark):
    days = {0: ["arson"] * 10 + ["calm"] * 90, 7: ["arson"] * 30 + ["calm"] * 70}
    result = trends.delivery_drift(feed(spark, days), ["Fire"]).filter(
        "category = 'Fire'"
    )
    z_score = (0.3 - 0.1) / sqrt(0.2 * 0.8 * (1 / 100 + 1 / 100))
    assert_same_rows(
        result, [(0, "Fire", 10, 0.1, None, None), (1, "Fire", 30, 0.3, 0.1, z_score)]
    )


def test_detects_emerging_word_and_ignores_duplicate_titles(spark):
    base = [f"news {i}" for i in range(19)]
    days = {
        0: [*base, "gala"],
        7: base[:9] + [f"flood {i}" for i in range(10)] + ["gala"] * 50,
    }
    z_score = round(0.5 / sqrt(0.25 * 0.75 * (1 / 20 + 1 / 20)), 6)
    expected = [(date(2024, 1, 8), "flood", 10, 0, z_score, 1)]
    assert_same_rows(trends.find_emerging_words(feed(spark, days)), expected)


def test_classify_as_of_uses_point_in_time_taxonomy(spark):
    files_df = taxonomy_files(
        spark, (2, {"Fire": ["oaf"]}), (4, {}), (6, {"Rude": ["oaf"]})
    )
    articles_df = feed(spark, {1: ["oaf"], 2: ["oaf"], 5: ["oaf"], 6: ["oaf"]})
    result = taxonomy_history.classify_as_of(
        articles_df, taxonomy.collect_valid_versions(files_df)
    )
    assert_same_rows(
        result, [(0, None, "Unknown"), (1, 1, "Fire"), (2, 1, "Fire"), (3, 3, "Rude")]
    )


def test_lint_finds_duplicate_and_shadowed_keywords(spark):
    files_df = taxonomy_files(
        spark, (0, {"Rude": ["oaf", "big loaf", "ash"], "Fire": ["ASH", "as"]})
    )
    terms = [(1, "gun", "Arms"), (2, "shotgun", "Arms")]
    watchlist_df = spark.createDataFrame(
        terms, "term_id long, keyword string, category string"
    )
    expected = [
        ("taxonomy", "big loaf", 1, 1, "oaf"),
        ("taxonomy", "ash", 2, 2, None),
        ("watchlist", "shotgun", 1, 1, "gun"),
    ]
    assert_same_rows(
        taxonomy.lint_keyword_lists(
            taxonomy.get_current_taxonomy(files_df), watchlist_df
        ),
        expected,
    )


def test_evidence_returns_first_matching_rule_with_30_chars_on_each_side(spark):
    bodies = [(1, "oaf " + "é" * 40 + "ARSON" + "y" * 40), (2, "A loaf"), (3, None)]
    articles_df = spark.createDataFrame(bodies, "article_id long, text string")
    snippet = "é" * 30 + "arson" + "y" * 30
    expected = [(1, "arson", "Fire", 45, snippet), (2, "oaf", "Rude", 4, "a loaf")]
    assert_same_rows(matches.match_evidence(articles_df, RULES), expected)


def test_precision_uses_latest_review_label_per_article(spark):
    labels = [
        (0, 1, "Unknown"),
        (0, 2, "Rude"),
        (1, 1, "Unknown"),
        (2, 1, "Fire"),
        (3, 1, "Rude"),
    ]
    result = moderation.compute_keyword_precision(
        feed(spark, {0: ["oaf"] * 5}), reviews(spark, *labels)
    )
    assert collect_rows(result) == [
        ("oaf", "Rude", 4, 2, 1, 0.5, pytest.approx(0.85, abs=0.001))
    ]


def test_backlog_increases_on_flag_and_decreases_on_first_review(spark):
    articles_df = feed(spark, {0: ["oaf", "oaf", "calm"], 3: ["oaf"]})
    labels = [
        (0, 1, None),
        (0, 2, "Rude"),
        (0, 9, "Rude"),
        (2, 1, "Unknown"),
        (3, 1, "Rude"),
    ]
    expected = [
        ("Rude", date(2024, 1, 1), 2, 0, 2),
        ("Rude", date(2024, 1, 3), 0, 1, 1),
        ("Rude", date(2024, 1, 4), 1, 1, 1),
    ]
    assert_same_rows(
        moderation.compute_review_backlog(articles_df, reviews(spark, *labels)),
        expected,
    )
