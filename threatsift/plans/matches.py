"""Keyword analysis beyond the first title match: bodies, whole words, all categories and snippets.

Articles are not deduplicated, so repeated content is counted each time.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    call_function,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    position,
    replace,
    size,
    substr,
    transform,
    try_element_at,
    when,
)

from threatsift.functions.constants import typed_literal, create_literal_df
from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.functions.text import plain_spelling
from threatsift.operators.classify import (
    UNKNOWN,
    Rules,
    classify,
    classify_whole_words,
    is_flagged,
)
from threatsift.operators.keywords import (
    matching_ranks,
    resolve_keywords,
    with_matching_terms,
)
from threatsift.plans.taxonomy import normalise_watch_terms

SNIPPET_CONTEXT = 30


def classify_bodies(articles: DataFrame, rules: Rules) -> DataFrame:
    """Classify title and body. The title's category takes precedence unless it is 'Unknown'."""
    body_classified = classify(articles, "text", rules, long_text=True)
    classified = classify(
        body_classified.withColumnRenamed("category", "text_category"), "title", rules
    )
    return classified.select(
        "article_id",
        col("category").alias("title_category"),
        "text_category",
        when(is_flagged(), col("category"))
        .otherwise(col("text_category"))
        .alias("category"),
    )


def compare_whole_word_matches(articles: DataFrame, rules: Rules) -> DataFrame:
    """Classify titles by both substring and whole-word match. Differences are false positives."""
    word_classified = classify_whole_words(articles, "title", rules).withColumnsRenamed(
        {"category": "word_category", "keyword": "word_keyword"}
    )
    return classify(word_classified, "title", rules).select(
        "article_id", "category", "word_category", "word_keyword"
    )


def match_all_categories(articles: DataFrame, rules: Rules) -> DataFrame:
    """Return every category matching an article's title or body, with keywords and match counts."""
    categories = array_distinct(transform("ranks", lambda rank: rules.category(rank)))
    category_ranks = F.filter(
        "ranks", lambda rank: rules.category(rank) == col("category")
    )
    occurrences = aggregate(
        "keywords",
        lit(0).cast("bigint"),
        lambda acc, keyword: acc
        + _count_occurrences("title", keyword)
        + _count_occurrences("text", keyword),
    )
    return (
        _with_matching_rule_ranks(articles, rules)
        .withColumn("category", explode(categories))
        .withColumn(
            "keywords", transform(category_ranks, lambda rank: rules.keyword(rank))
        )
        .select("article_id", "category", "keywords", occurrences.alias("occurrences"))
    )


def compute_category_overlap(articles: DataFrame, rules: Rules) -> DataFrame:
    """Compute the article co-occurrence count and Jaccard similarity for each category pair.

    Articles are pre-aggregated by category set, so pairs are generated once per distinct set.
    """
    categories = array_sort(
        array_distinct(transform("ranks", lambda rank: rules.category(rank)))
    )
    category_sets = (
        _with_matching_rule_ranks(articles, rules)
        .groupBy(categories.alias("touched"))
        .count()
    )
    pairs = (
        category_sets.withColumn("category_a", explode("touched"))
        .withColumn("category_b", explode("touched"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("both_count"))
    )
    # A category paired with itself gives that category's total article count.
    category_count = when(col("category_a") == col("category_b"), col("both_count"))
    union_count = col("count_a") + col("count_b") - col("both_count")
    return (
        pairs.withColumn(
            "count_a", F.max(category_count).over(Window.partitionBy("category_a"))
        )
        .withColumn(
            "count_b", F.max(category_count).over(Window.partitionBy("category_b"))
        )
        .filter(col("category_a") < col("category_b"))
        .select(
            "category_a",
            "category_b",
            "count_a",
            "count_b",
            "both_count",
            (col("both_count") / union_count).alias("overlap"),
        )
    )


def count_keyword_hits(articles: DataFrame, rules: Rules) -> DataFrame:
    """Count each rule's total and top-priority title matches to find unused or shadowed keywords."""
    ranks = matching_ranks(lower("title"), rules.keywords)
    hits = (
        articles.select("title", posexplode(ranks).alias("overruled_by", "rule_rank"))
        .groupBy("rule_rank")
        .agg(
            F.count("*").alias("matched"),
            count_if(col("overruled_by") == 0).alias("won"),
            count_distinct("title").alias("distinct_titles"),
        )
    )
    all_rule_ranks = articles.sparkSession.range(
        1, len(rules.keywords) + 1, numPartitions=1
    ).select(col("id").cast("int").alias("rule_rank"))
    return all_rule_ranks.join(hits, "rule_rank", "left").select(
        rules.keyword("rule_rank").alias("keyword"),
        "rule_rank",
        rules.category("rule_rank").alias("category"),
        *[coalesce(name, lit(0)).alias(name) for name in hits.columns[1:]],
    )


def compute_rule_removal_impact(articles: DataFrame, rules: Rules) -> DataFrame:
    """For each rule, report how the titles it classifies would be reclassified without it.

    Titles would fall back to their second match, so a single search covers all rules.
    """
    ranks = matching_ranks(lower("title"), rules.keywords)
    return (
        with_column_evaluated_once(articles, "ranks", ranks)
        .filter(size("ranks") > 0)
        .groupBy(
            rules.keyword(get("ranks", 0)).alias("keyword"),
            rules.category(get("ranks", 0)).alias("category"),
            rules.category(get("ranks", 1)).alias("new_category"),
        )
        .agg(F.count("*").alias("article_count"))
    )


def disguised_keywords(classified: DataFrame, rules: Rules) -> DataFrame:
    """Find unmatched titles that match a keyword once both are normalized with `plain_spelling`."""
    keywords_df = create_literal_df(
        classified.sparkSession, [{"all": rules.keywords}], "all array<string>"
    )
    (normalized_keywords,) = keywords_df.select(
        transform("all", plain_spelling)
    ).first()
    # Deduplicate keywords with the same normalized form, keeping the highest-priority one.
    rank_by_keyword: dict[str, int] = {}
    for rank, keyword in enumerate(normalized_keywords, start=1):
        rank_by_keyword.setdefault(keyword, rank)
    match_index = get(matching_ranks(plain_spelling("title"), list(rank_by_keyword)), 0)
    rule_rank = try_element_at(
        typed_literal(list(rank_by_keyword.values()), "array<int>"), match_index
    )
    return (
        with_column_evaluated_once(
            classified.filter(isnull("keyword")), "rank", rule_rank
        )
        .dropna(subset="rank")
        .select(
            "article_id",
            "title",
            rules.keyword("rank").alias("keyword"),
            rules.category("rank").alias("category"),
        )
    )


def match_evidence(articles: DataFrame, rules: Rules) -> DataFrame:
    """Return each matching body's top-priority keyword, its first position and a context snippet."""
    matched = classify(articles, "text", rules, long_text=True).filter(
        isnotnull("keyword")
    )
    with_position = matched.withColumn("text", lower("text")).withColumn(
        "match_pos", position("keyword", "text")
    )
    start = greatest(col("match_pos") - SNIPPET_CONTEXT, lit(1))
    end = col("match_pos") + length("keyword") + SNIPPET_CONTEXT
    return with_position.select(
        "article_id",
        "keyword",
        "category",
        "match_pos",
        substr("text", start, end - start).alias("snippet"),
    )


def classify_by_watch_list(articles: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Classify each body by its first match in a large watch list, and count all matching keywords."""
    terms = resolve_keywords(
        normalise_watch_terms(watch_terms).filter(isnotnull("category"))
    )
    first_match = get("terms", 0)
    return with_matching_terms(
        articles.select("article_id", "text"), "article_id", "text", terms
    ).select(
        "article_id",
        first_match.getField("keyword").alias("keyword"),
        coalesce(first_match.getField("category"), lit(UNKNOWN)).alias("category"),
        size("terms").alias("match_count"),
    )


def _with_matching_rule_ranks(articles: DataFrame, rules: Rules) -> DataFrame:
    """Lowercase `title` and `text`, and add the `ranks` of all rules that match either."""
    lowercased = articles.select(
        "article_id", *[lower(name).alias(name) for name in ("title", "text")]
    )
    # Use a separator that appears in no keyword, so a match can't span the two fields.
    keyword_chars = set("".join(rules.keywords))
    combined_text = concat_ws(
        next(c for c in map(chr, count()) if c not in keyword_chars), "title", "text"
    )
    return with_column_evaluated_once(
        lowercased, "ranks", matching_ranks(combined_text, rules.keywords)
    )


def _count_occurrences(text_col: str, keyword: Column) -> Column:
    removed_bytes = octet_length(text_col) - octet_length(replace(text_col, keyword))
    return coalesce(call_function("div", removed_bytes, octet_length(keyword)), lit(0))
