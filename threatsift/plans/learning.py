"""Models that supplement the keyword rules: categories, missed threats, document types and topics."""

import logging
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_union,
    col,
    concat,
    concat_ws,
    desc,
    floor,
    get,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from threatsift.functions.constants import typed_literal
from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.functions.text import words
from threatsift.operators.bags import EMPTY_WORD, count_words
from threatsift.operators.classify import UNKNOWN, is_flagged
from threatsift.operators.ocr import Typeface
from threatsift.operators.ranking import top_n_per_key
from threatsift.operators.skew import repartition_if_small
from threatsift.operators.word_models import WordClassifier, assign_topics
from threatsift.plans.moderation import agreement, verdicts
from threatsift.session import cached
from threatsift.sources.storage import materialize

log = logging.getLogger(__name__)

# Rows whose ID is divisible by this value are held out of training for evaluation.
HOLDOUT_MODULUS = 5


def train_and_predict_categories(
    articles: DataFrame, reviews: DataFrame, model_path: str
) -> DataFrame:
    """Train on moderator verdicts using title and body, then predict every article's category.

    The model is saved to `model_path` and reloaded before predicting.
    """
    article_verdicts = materialize(verdicts(reviews))
    documents = repartition_if_small(articles).select(
        "article_id",
        _is_held_out("article_id"),
        concat_ws(" ", "title", "text").alias("bag"),
    )
    training_set = documents.filter(~col("held_out")).join(
        article_verdicts.toDF("article_id", "label"), "article_id"
    )
    with cached(training_set):
        model = WordClassifier.train(training_set)
    if model is None:
        predicted = documents.withColumns(
            {"predicted": lit(UNKNOWN), "confidence": lit(0.0)}
        )
    else:
        model.save(articles.sparkSession, model_path)
        predicted = WordClassifier.load(articles.sparkSession, model_path).predict(
            documents
        )
        predicted = predicted.withColumn("confidence", array_max("probabilities"))
    predictions = materialize(
        predicted.join(article_verdicts, "article_id", "left").select(
            "article_id", "held_out", "verdict", "predicted", "confidence"
        )
    )
    log.info("categories, held out: %s", evaluate_holdout(predictions, "verdict"))
    return predictions


def score_missed_threats(classified: DataFrame, reviews: DataFrame) -> DataFrame:
    """Score each benign article from 0 to 1 by how closely its body resembles flagged articles.

    Training labels come only from keyword matches. Verdicts are joined afterwards for comparison.
    """
    label = when(is_flagged(), "flagged").otherwise(UNKNOWN)
    documents = repartition_if_small(classified).select(
        "article_id", label.alias("label"), col("text").alias("bag")
    )
    model = WordClassifier.train(documents)
    benign = documents.filter(col("label") == UNKNOWN).drop("label")
    if model is None or "flagged" not in model.labels:
        scored = benign.withColumn("score", lit(0.0))
    else:
        score = get("probabilities", model.labels.index("flagged"))
        scored = model.predict(benign).withColumn("score", score)
    return scored.join(verdicts(reviews), "article_id", "left").select(
        "article_id", "verdict", "score"
    )


def train_and_predict_document_types(files: DataFrame, typeface: Typeface) -> DataFrame:
    """Train on sender-provided `doc_type` labels, then predict the type of every readable scan."""
    pages = with_column_evaluated_once(
        repartition_if_small(files), "page", typeface.read("imagebytes")
    )
    documents = materialize(
        pages.filter(isnotnull("page")).select(
            "image_id",
            _is_held_out("image_id"),
            "doc_type",
            _page_tokens().alias("bag"),
        )
    )
    training_set = documents.filter(~col("held_out") & isnotnull("doc_type"))
    model = WordClassifier.train(training_set.withColumnRenamed("doc_type", "label"))
    if model is None:
        predicted = documents.withColumn("predicted", lit(None).cast("string"))
    else:
        predicted = model.predict(documents)
    predictions = materialize(
        predicted.select("image_id", "held_out", "doc_type", "predicted")
    )
    log.info("document types, held out: %s", evaluate_holdout(predictions, "doc_type"))
    return predictions


def cluster_benign_articles(
    classified: DataFrame, num_topics: int = 12, num_top_words: int = 10
) -> DataFrame:
    """Cluster articles with no keyword match into topics and attach each topic's top words.

    Articles whose body contains no letters get a null topic.
    """
    documents = repartition_if_small(classified.filter(~is_flagged())).select(
        "article_id", col("text").alias("bag")
    )
    has_words = col("bag").rlike(r"\p{L}").eqNullSafe(True)
    clustered = assign_topics(documents.filter(has_words), num_topics)
    word_counts = count_words(clustered, "bag", by="topic").filter(
        col("word") != EMPTY_WORD
    )
    # Weight words by frequency in the topic and exclusivity to it. There is one row per word and topic.
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("word"))
    weighted_words = word_counts.withColumn("weight", col("count") * exclusivity**2)
    words_by_topic = [[] for _ in range(num_topics)]
    top_words = top_n_per_key(
        weighted_words, ["topic"], [desc("weight"), "word"], num_top_words
    )
    for row in sorted(top_words.collect(), key=lambda row: row.place):
        words_by_topic[row.topic].append(row.word)
    return (
        clustered.select("article_id", "topic")
        .unionByName(
            documents.filter(~has_words).select("article_id"), allowMissingColumns=True
        )
        .withColumn(
            "top_words",
            get(typed_literal(words_by_topic, "array<array<string>>"), col("topic")),
        )
    )


def evaluate_holdout(predictions: DataFrame, label_col: str) -> dict[str, float]:
    """Compute accuracy and macro-averaged F1 on the labelled holdout rows."""
    holdout_set = predictions.filter("held_out").dropna(subset=[label_col, "predicted"])
    label_metrics = (
        agreement(holdout_set, "predicted", label_col)
        .filter(col("labelled") > 0)
        .collect()
    )
    if not label_metrics:
        return {"rows": 0}
    row_count = sum(row.labelled for row in label_metrics)
    return {
        "rows": row_count,
        "accuracy": sum(row.agreed for row in label_metrics) / row_count,
        "macro_f1": fmean(
            2 * row.agreed / (row.predicted + row.labelled) for row in label_metrics
        ),
    }


def _is_held_out(id_col: str) -> Column:
    return (col(id_col) % HOLDOUT_MODULUS == 0).alias("held_out")


def _page_tokens() -> Column:
    """Build tokens from a page's words, the start of its first two lines and its binned dimensions."""
    lines = split("page.text", "\n")
    line_start_tokens = [
        concat(
            lit("opens:"), regexp_extract(get(lines, line_index), r"^(\p{L}+|.?)", 1)
        )
        for line_index in range(2)
    ]
    height = size(lines)
    width = array_max(transform(lines, lambda line: length(line)))
    aspect_ratio = height / (width + 1)
    layout_features = {
        "height": height,
        "width": width,
        "slant": aspect_ratio,
        "cells": "page.cells",
    }
    layout_tokens = [
        concat(
            lit(f"{name}/{resolution}:"),
            floor(log2(feature) * resolution).cast("string"),
        )
        for name, feature in layout_features.items()
        for resolution in (2, 4)
    ]
    return array_union(
        words("page.text"), array_compact(array(*line_start_tokens, *layout_tokens))
    )
