"""Test keyword rule precedence and consistency across matching methods."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from threatsift.operators import keywords
from threatsift.operators.classify import (
    Rules,
    classify,
    classify_tolerantly,
    classify_whole_words,
)
from threatsift.plans.matches import disguised_keywords

RULES = Rules(
    ["arson", "oaf", "open flame", "émeute", "a.b"],
    ["Fire", "Rude", "Fire", "Riot", "Dot"],
)


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def random_text(rng: random.Random, max_length: int) -> str:
    return "".join(rng.choices("abÉé🔥 .\\'\n", k=rng.randint(1, max_length)))


@pytest.mark.parametrize("long_text", [False, True])
def test_first_rule_takes_precedence_regardless_of_keyword_position(spark, long_text):
    expected = {
        "An oaf commits ARSON": "Fire",
        "a loaf": "Rude",
        "ÉMEUTE": "Riot",
        "emeute": "Unknown",
        "open  flame": "Unknown",
        "axb": "Unknown",
        "": "Unknown",
        None: "Unknown",
        "x" * 300_000 + "oaf": "Rude",
    }
    classified_df = classify(texts(spark, expected), "text", RULES, long_text)
    assert_same_rows(classified_df.select("text", "category"), expected.items())


@pytest.mark.parametrize(
    "method", [classify, classify_whole_words, classify_tolerantly]
)
def test_empty_rules_classify_as_unknown(spark, method):
    assert_same_rows(
        method(texts(spark, ["oaf"]), "text", Rules()), [("oaf", None, "Unknown")]
    )


@pytest.mark.parametrize("size, long_text", [(40, False), (40, True), (900, False)])
def test_all_methods_match_brute_force_search(spark, size, long_text):
    rng = random.Random(size)
    keyword_list = list(
        dict.fromkeys(f"a{random_text(rng, 4)}".lower() for _ in range(size))
    )
    values = [random_text(rng, 12) for _ in range(400)]
    expected = [
        (text, next((k for k in keyword_list if k in text.lower()), None))
        for text in values
    ]
    classified_df = classify(
        texts(spark, values), "text", Rules(keyword_list, keyword_list), long_text
    )
    assert_same_rows(classified_df.select("text", "keyword"), expected)


@pytest.mark.parametrize("most_shipped", [5, 1000])
def test_finds_same_terms_above_and_below_broadcast_limit(
    spark, monkeypatch, most_shipped
):
    monkeypatch.setattr(keywords, "MAX_SHIPPED_KEYWORDS", most_shipped)
    rng = random.Random(5)
    keyword_list = list(dict.fromkeys(random_text(rng, 3).lower() for _ in range(40)))
    values = [None, "", *(random_text(rng, 12) for _ in range(100))]
    terms_df = spark.createDataFrame(
        enumerate(keyword_list), "position long, keyword string"
    )
    texts_df = spark.createDataFrame(enumerate(values), "id long, text string")
    terms_df = terms_df.withColumn("category", lit(""))
    matches_df = keywords.with_matching_terms(texts_df, "id", "text", terms_df)
    expected = [
        (text, [k for k in keyword_list if k in (text or "").lower()])
        for text in values
    ]
    assert_same_rows(matches_df.select("text", "terms.keyword"), expected)


def test_whole_word_matching_uses_non_alphanumeric_boundaries(spark):
    expected = {
        "loaf": None,
        "loaf, oaf": "oaf",
        "_oaf-": "oaf",
        "oaf9": None,
        "éoaf": None,
    }
    classified_df = classify_whole_words(texts(spark, expected), "text", RULES)
    assert_same_rows(classified_df.select("text", "keyword"), expected.items())


def test_fuzzy_matching_allows_one_substitution_only_in_long_keywords(spark):
    expected = {
        "open flome": "open flame",
        "opan flome": None,
        "open flme": None,
        "arsen": None,
    }
    classified_df = classify_tolerantly(texts(spark, expected), "text", RULES)
    assert_same_rows(classified_df.select("text", "keyword"), expected.items())


def test_detects_obfuscated_keywords(spark):
    rules = Rules(["open-flame", *RULES.keywords], ["Hyphen", *RULES.categories])
    obfuscated_titles = {
        "4R$0N attack": ("arson", "Fire"),
        "ar​son": ("arson", "Fire"),
        "Emeute": ("émeute", "Riot"),
        "émeute": ("émeute", "Riot"),
        "an ÖÀF": ("oaf", "Rude"),
        "open \t–_flame": ("open-flame", "Hyphen"),
    }
    titles = [*obfuscated_titles, "plain arson", "harmless", "ar son", "", None]
    articles_df = spark.createDataFrame(
        enumerate(titles), "article_id long, title string"
    )
    matches_df = disguised_keywords(classify(articles_df, "title", rules), rules)
    assert_same_rows(
        matches_df.drop("article_id"),
        [(t, *rule) for t, rule in obfuscated_titles.items()],
    )
