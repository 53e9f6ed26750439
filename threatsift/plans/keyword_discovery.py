"""Discover candidate keywords to add to the taxonomy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
)

from threatsift.functions.constants import typed_literal, create_literal_df
from threatsift.functions.hashing import compact_key
from threatsift.functions.text import words
from threatsift.operators.classify import UNKNOWN, Rules, classify
from threatsift.operators.keywords import resolve_keywords, with_matching_terms
from threatsift.operators.skew import skew_safe_join
from threatsift.plans.moderation import verdicts
from threatsift.plans.taxonomy import normalise_watch_terms
from threatsift.sources.storage import materialize


def expand_keywords(
    articles: DataFrame, rules: Rules, min_titles: int = 20, max_iterations: int = 5
) -> DataFrame:
    """Find words that mostly appear in threat titles, using iterative label propagation.

    Initially, a title is marked if it contains a keyword. Each iteration selects words found in
    at least `min_titles` distinct titles, of which half or more are marked, then marks all titles
    containing those words. `max_iterations` limits semantic drift towards common words.
    """
    titles = classify(
        articles.select("title").dropna().distinct(), "title", rules
    ).select(
        compact_key("title").alias("title_key"),
        isnotnull("keyword").alias("marked"),
        array_distinct(words("title", letter="[a-z]")).alias("words"),
    )
    titles = materialize(titles, partition_by=["marked"])
    candidates = materialize(
        _explode_words(titles)
        .groupBy("word")
        .agg(count("*").alias("title_count"), count_if("marked").alias("marked_count"))
        .filter(col("title_count") >= min_titles)
    )

    def select_words(word_counts: DataFrame, iteration: int) -> DataFrame:
        qualifying_words = word_counts.filter(
            2 * col("marked_count") >= col("title_count")
        )
        return materialize(qualifying_words.withColumn("round_no", lit(iteration)))

    selected_words = new_words = select_words(candidates, 1)
    for iteration in range(2, max_iterations + 1):
        if new_words.isEmpty():
            break
        newly_marked_counts = _count_newly_marked_titles(
            titles.filter(~col("marked")), selected_words
        )
        word_counts = (
            candidates.join(selected_words, "word", "left_anti")
            .join(newly_marked_counts, "word")
            .withColumn("marked_count", col("marked_count") + col("gained"))
        )
        new_words = select_words(word_counts.drop("gained"), iteration)
        selected_words = selected_words.unionByName(new_words)
    is_keyword = array_contains(
        typed_literal(rules.keywords, "array<string>"), col("word")
    )
    return selected_words.filter(~is_keyword).select(
        "word", "round_no", "title_count", "marked_count"
    )


def _explode_words(titles: DataFrame) -> DataFrame:
    return titles.withColumn("word", explode("words"))


def _count_newly_marked_titles(
    unmarked_titles: DataFrame, selected_words: DataFrame
) -> DataFrame:
    """For each word, count the titles containing it that are marked only by `selected_words`."""
    title_words = _explode_words(unmarked_titles).select("title_key", "word")
    matches = skew_safe_join(
        title_words, selected_words.select("word"), ["word"], salt_by="title_key"
    )
    # Materialize so Spark can tell if the keys fit in a broadcast, avoiding a shuffle of all titles.
    matched_keys = materialize(matches.select("title_key").distinct())
    newly_marked = unmarked_titles.join(matched_keys, "title_key", "left_semi")
    return _explode_words(newly_marked).groupBy("word").agg(count("*").alias("gained"))


def shortlist_watch_terms(
    articles: DataFrame,
    reviews: DataFrame,
    watch_terms: DataFrame,
    rules: Rules,
    max_terms: int = 10,
) -> DataFrame:
    """Greedily select the watch-list keywords that cover the most title-rule false negatives.

    A false negative is an article that moderators labelled a threat but whose title has no
    keyword. Each step selects the keyword that matches the most article bodies not yet covered.
    """
    threats = verdicts(reviews).filter(col("verdict") != UNKNOWN)
    false_negatives = (
        classify(articles, "title", rules)
        .filter(isnull("keyword"))
        .join(threats, "article_id", "left_semi")
        .select("article_id", "text")
    )
    terms = resolve_keywords(normalise_watch_terms(watch_terms))
    matched = with_matching_terms(false_negatives, "article_id", "text", terms)
    coverage = materialize(
        matched.groupBy(col("terms.keyword").alias("keywords")).count()
    )
    shortlist, covered_count = [], 0
    while len(shortlist) < max_terms:
        selected_keywords = typed_literal(
            [entry["keyword"] for entry in shortlist], "array<string>"
        )
        best_term = (
            coverage.filter(~arrays_overlap("keywords", selected_keywords))
            .select(explode("keywords").alias("keyword"), "count")
            .groupBy("keyword")
            .agg(F.sum("count").alias("gained"))
            .orderBy(desc("gained"), "keyword")
            .first()
        )
        if best_term is None:
            break
        covered_count += best_term.gained
        shortlist.append(
            best_term.asDict()
            | {"pick_no": len(shortlist) + 1, "covered": covered_count}
        )
    schema = "pick_no int, keyword string, gained bigint, covered bigint"
    return create_literal_df(articles.sparkSession, shortlist, schema)
