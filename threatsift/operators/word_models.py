"""Bag-of-words models built on Spark ML.

Input rows need a `bag` column holding text or an array of tokens. All words are hashed into a
fixed number of buckets, so model size is bounded regardless of the amount of training data.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, get, lit, log, when

from threatsift.functions.constants import typed_literal
from threatsift.operators.bags import EMPTY_BUCKET, count_words, with_features
from threatsift.session import cached
from threatsift.sources.storage import Location, materialize

MAX_LABELS = 1_000
CLASSIFIER_BUCKETS = 1 << 18
TOPIC_BUCKETS = 1 << 16


@dataclass(frozen=True)
class WordClassifier:
    """Naive Bayes classifier over the word features that discriminate between labels.

    Training takes exactly two passes and only sums counts, so the model is deterministic
    regardless of how the examples are partitioned.
    """

    model: NaiveBayesModel
    labels: list[str]
    telling: list[int]

    @classmethod
    def train(cls, examples: DataFrame) -> "WordClassifier | None":
        """Train on `bag` to predict the string column `label`. Return None for empty input."""
        with cached(
            count_words(examples, "bag", "label", CLASSIFIER_BUCKETS)
        ) as counts:
            if not (label_counts := _collect_label_counts(counts)):
                return None
            # Feature vectors need at least one dimension, even if no word is significant.
            selected_buckets = _select_significant_buckets(counts, label_counts) or [
                EMPTY_BUCKET
            ]
        labels = sorted(label_counts)
        label_index = (
            array_position(typed_literal(labels, "array<string>"), col("label")) - 1
        )
        training_df = with_features(
            examples, "bag", _build_bucket_mask(selected_buckets)
        ).withColumn("label", label_index)
        return cls(NaiveBayes(smoothing=0.5).fit(training_df), labels, selected_buckets)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordClassifier":
        vocabulary = json.loads(Location(spark, f"{path}/vocabulary.json").read_text())
        return cls(NaiveBayesModel.load(f"{path}/bayes"), **vocabulary)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a directory, which must not already contain one."""
        self.model.save(f"{path}/bayes")
        vocabulary = {"labels": self.labels, "telling": self.telling}
        Location(spark, f"{path}/vocabulary.json").write_text(json.dumps(vocabulary))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` label, and `probabilities` in the order of `labels`."""
        predicted = get(
            typed_literal(self.labels, "array<string>"), col("prediction").cast("int")
        )
        return self.model.transform(
            with_features(df, "bag", _build_bucket_mask(self.telling))
        ).select(
            *df.columns,
            predicted.alias("predicted"),
            vector_to_array(col("probability")).alias("probabilities"),
        )


def assign_topics(df: DataFrame, topics: int, seed: int = 0) -> DataFrame:
    """Add a zero-based `topic` using k-means with cosine distance on IDF-weighted bags of words."""
    counts = count_words(
        df.withColumn("label", lit(0)), "bag", "label", TOPIC_BUCKETS
    ).toArrow()
    if not counts:
        return df.withColumn("topic", lit(0))
    doc_freq = counts["count"].to_numpy()
    weights = np.zeros(TOPIC_BUCKETS)
    # Words in every row keep a tiny positive weight: cosine distance is undefined for zero vectors.
    weights[counts["word"].to_numpy()] = np.maximum(
        np.log(doc_freq.max() / doc_freq), 1e-6
    )
    # Setting the solver for sparse vectors explicitly skips Spark's pass to measure sparsity.
    k_means = KMeans(
        k=topics, distanceMeasure="cosine", solver="row", maxIter=10, seed=seed
    )
    with cached(with_features(df, "bag", weights)) as vectors:
        model = k_means.setPredictionCol("topic").fit(vectors.select("features"))
        return materialize(model.transform(vectors).drop("features"))


def _collect_label_counts(counts: DataFrame) -> dict:
    label_counts = counts.filter(col("word") == EMPTY_BUCKET).select("label", "count")
    rows = label_counts.orderBy("label").limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    return dict(rows)


def _build_bucket_mask(buckets: list[int]) -> np.ndarray:
    return np.bincount(buckets, minlength=CLASSIFIER_BUCKETS)


def _select_significant_buckets(
    counts: DataFrame, label_counts: dict[str, int]
) -> list[int]:
    """Select buckets associated with the label, using a G-test at roughly 5% significance.

    Feature selection matters most for rare labels, where noise would outweigh the few examples.
    """

    def x_log_x(x: Column) -> Column:
        return when(x > 0, x * log(x)).otherwise(0.0)

    def log_likelihood(count: Column, total: Column) -> Column:
        return x_log_x(count) + x_log_x(total - count) - x_log_x(total)

    label_count = element_at(
        typed_literal(label_counts, "map<string, bigint>"), col("label")
    )
    doc_freq = col("count")
    log_likelihood_ratio = F.sum(
        log_likelihood(doc_freq, label_count)
    ) - log_likelihood(F.sum(doc_freq), lit(sum(label_counts.values())))
    dof = len(label_counts) - 1
    significant = (
        counts.filter(col("word") != EMPTY_BUCKET)
        .groupBy("word")
        .agg(
            F.round(2 * log_likelihood_ratio, 6).alias("g"),
            F.sum(doc_freq).alias("examples"),
        )
        .filter((col("examples") > 1) & (col("g") > dof + 2 * math.sqrt(2 * dof)))
    )
    return sorted(row.word for row in significant.collect())
