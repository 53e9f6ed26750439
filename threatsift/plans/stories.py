"""Group articles into stories: connected components linked by identical titles or bodies.

To avoid pairwise article comparisons, titles and bodies are modelled as graph nodes and each
article as an edge from its title to its body. A title is one node however often it is duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from threatsift.functions.hashing import compact_key
from threatsift.functions.text import is_blank
from threatsift.operators.classify import is_flagged
from threatsift.operators.graph import (
    MAX_EDGES_PER_TASK,
    connected_components,
    nearest_sources,
)
from threatsift.operators.skew import skew_safe_join
from threatsift.sources.storage import materialize


def group_stories(classified: DataFrame) -> DataFrame:
    """Return each article's story id (the story's lowest article id), size and flagged count."""
    articles = _with_nodes(classified)
    components = connected_components(_build_edges(articles)).toDF("a", "component")
    assignments = materialize(
        skew_safe_join(
            articles, components, ["a"], salt_by="article_id", how="left"
        ).select(
            "article_id",
            is_flagged().alias("flagged"),
            coalesce("component", "a").alias("story"),
        )
    )
    stories = assignments.groupBy("story").agg(
        F.min("article_id").alias("story_id"),
        count("*").alias("story_size"),
        count_if("flagged").alias("flagged_count"),
    )
    return skew_safe_join(assignments, stories, ["story"], salt_by="article_id").drop(
        "story", "flagged"
    )


def propagate_flags(
    classified: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Find the nearest flagged article and its category for each benign article in a flagged story.

    `hops` is the shortest path length. Ties are broken by the lowest flagged article id.
    """
    articles = _with_nodes(classified)
    flagged = articles.filter(is_flagged())
    benign = articles.filter(~is_flagged())
    # The title determines the category, so benign and flagged articles can only share body nodes.
    sources = (
        flagged.filter(isnotnull("b"))
        .groupBy(col("b").alias("node"))
        .agg(F.min("article_id").alias("origin"))
    )
    reachable = nearest_sources(_build_edges(benign, articles), sources, task_edges)
    endpoints = benign.select(
        "article_id", explode(array("a", "b")).alias("node")
    ).dropna()
    nearest = materialize(
        skew_safe_join(endpoints, reachable, ["node"], salt_by="article_id")
        .groupBy("article_id")
        .agg(F.min(struct("hops", "origin")).alias("best"))
        .select("article_id", (col("best.hops") + 1).alias("hops"), "best.origin")
        .withColumnRenamed("origin", "origin_id")
    )
    origins = flagged.select(col("article_id").alias("origin_id"), "category")
    return skew_safe_join(nearest, origins, ["origin_id"], salt_by="article_id").select(
        "article_id", "hops", "origin_id", "category"
    )


def _with_nodes(classified: DataFrame) -> DataFrame:
    """Represent each article as an edge from its title node `a` to its body node `b`.

    If the title is blank, `a` falls back to the body node, then to a node keyed by the article id.
    """

    def node_key(col_name: str) -> Column:
        return when(
            ~is_blank(col_name), compact_key(concat(lit(f"{col_name}:"), col_name))
        )

    fallback_key = compact_key(col("article_id").cast("string"))
    with_body = classified.select(
        "article_id", "category", "title", node_key("text").alias("b")
    )
    return materialize(
        with_body.withColumn("a", coalesce(node_key("title"), "b", fallback_key)).drop(
            "title"
        )
    )


def _build_edges(
    articles: DataFrame, all_articles: DataFrame | None = None
) -> DataFrame:
    """Return distinct title-to-body edges, excluding bodies that appear under only one title.

    Most bodies are such leaf nodes and add no connectivity. Shared bodies are identified from
    `all_articles`, which defaults to `articles`.
    """
    shared_bodies = materialize(
        (articles if all_articles is None else all_articles)
        .filter(isnotnull("b"))
        .groupBy("b")
        .agg((F.min("a") != F.max("a")).alias("shared"))
        .filter("shared")
        .select("b")
    )
    edges = articles.filter(col("a") != col("b")).select("article_id", "a", "b")
    return (
        skew_safe_join(edges, shared_bodies, ["b"], salt_by="article_id")
        .select("a", "b")
        .distinct()
    )
