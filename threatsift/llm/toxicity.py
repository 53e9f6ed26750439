"""Detect toxic documents with a convolutional classifier and per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    octet_length,
    struct,
    try_element_at,
    xxhash64,
)

from threatsift.functions.constants import typed_literal, create_literal_df
from threatsift.llm.tasks import prepare_for_python_udf, release_memory, share
from threatsift.llm.text_cnn import CnnSettings, TextCnn
from threatsift.operators.ranking import first_per_key
from threatsift.operators.skew import broadcast_if_small
from threatsift.sources.storage import materialize, temporary_steps

# Optimal for calibrated probabilities when a false negative costs 7 and a false positive costs 3.
DEFAULT_THRESHOLD = 0.3

# Minimum number of labelled documents per class for a language to get its own threshold.
MIN_CALIBRATION_LABELS = 20

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its size is fixed by its settings, about 12 MB by default."""

    network: Broadcast

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        texts_per_class: int = 4_000,
        bytes_per_class: int = 12 << 20,
        settings: CnnSettings = CnnSettings(),
    ) -> "ToxicityModel":
        """Fit on a sample of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Whole texts are deduplicated and sampled by hash, up to the per-class count and byte limits.
        This gives rare toxic texts the same quota as clean ones; scores are corrected for the
        sampling bias. An id or text with conflicting labels is treated as toxic.
        """
        spark = docs.sparkSession
        texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        texts = texts.withColumn("draw", xxhash64("text"))
        sizes_df = texts.select("doc_id", "draw", octet_length("text").alias("size"))
        with temporary_steps(spark) as store:
            candidates = store(
                _join_labels(sizes_df, labels)
                .groupBy("draw", "size")
                .agg(F.max("toxic").alias("toxic"))
            )
            class_counts = dict(candidates.groupBy("toxic").count().collect())
            samples = [
                _sample_by_label(candidates, label, texts_per_class, bytes_per_class)
                for label in (0, 1)
            ]
        keys_df = create_literal_df(
            spark, samples[0] + samples[1], "draw long, toxic int"
        )
        sample_df = first_per_key(
            texts.join(broadcast(keys_df), "draw"), ["draw"], ["doc_id"]
        )
        network = _fit(sample_df, settings)
        release_memory()
        if all(samples):
            network.shift_odds(
                class_counts[1] / len(samples[1]) * len(samples[0]) / class_counts[0]
            )
        return cls(share(spark, network))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, from 0 to 1, based on the text alone."""
        network = self.network

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(network.value.probabilities(texts))

        return toxicity(text)

    def calibrate(self, docs: DataFrame, labels: DataFrame) -> dict[str, float]:
        """Return per-language thresholds that minimize error cost over all labelled documents.

        Ties resolve to the threshold nearest the default. Null languages and languages with too
        few labels are omitted, so they fall back to the default.
        """
        labelled_df = prepare_for_python_udf(
            _join_labels(docs.select("doc_id", "lang", "text"), labels)
        )
        score_bin = least(
            floor(self.score("text") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
        )
        counts_df = (
            labelled_df.filter(col("lang").isNotNull())
            .select("lang", "toxic", score_bin.alias("step"))
            .groupBy("lang", "toxic", "step")
            .count()
        )
        class_counts = [
            F.sum(col("count") * (col("toxic") == n).cast("int")) for n in (0, 1)
        ]
        histograms = (
            counts_df.groupBy("lang")
            .agg(
                least(*class_counts).alias("fewest"),
                collect_list(struct("toxic", "step", "count")).alias("bars"),
            )
            .filter(col("fewest") >= MIN_CALIBRATION_LABELS)
        )
        return {row.lang: _min_cost_threshold(row.bars) for row in histograms.collect()}

    def judge(self, docs: DataFrame, thresholds: dict[str, float]) -> DataFrame:
        """Return each document's `doc_id`, `score`, language `threshold` and `rejected` flag."""
        scored_df = prepare_for_python_udf(docs).select(
            "doc_id",
            self.score("text").alias("score"),
            _lookup_threshold(thresholds).alias("threshold"),
        )
        return scored_df.withColumn("rejected", col("score") >= col("threshold"))

    def drop_toxic(self, docs: DataFrame, thresholds: dict[str, float]) -> DataFrame:
        """Filter out rejected documents without a join, preserving all columns."""
        return prepare_for_python_udf(docs).filter(
            self.score("text") < _lookup_threshold(thresholds)
        )


def _fit(sample_df: DataFrame, settings: CnnSettings) -> TextCnn:
    """Fit the network on the sample, sorted by text hash so that training is deterministic."""
    examples = sample_df.toArrow()
    order = examples["draw"].to_numpy().argsort()
    labels = examples["toxic"].to_numpy()
    texts = examples["text"].combine_chunks()
    labels = labels[order]
    del examples
    release_memory()
    texts = texts.take(order)
    release_memory()
    return TextCnn.fit(texts, labels, settings)


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    deduplicated_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    return docs.join(broadcast_if_small(materialize(deduplicated_labels)), "doc_id")


def _sample_by_label(
    candidates: DataFrame, label: int, max_texts: int, max_bytes: int
) -> list[dict]:
    eligible_df = candidates.filter(
        (col("toxic") == label) & (col("size") <= max_bytes)
    )
    sample, remaining_bytes = [], max_bytes
    for row in eligible_df.orderBy("draw").limit(max_texts).collect():
        if row.size <= remaining_bytes:
            sample.append({"draw": row.draw, "toxic": label})
            remaining_bytes -= row.size
    return sample


def _min_cost_threshold(histogram: list[tuple[int, int, int]]) -> float:
    counts = np.zeros((2, _THRESHOLD_STEPS), np.int64)
    for label, score_bin, count in histogram:
        counts[label, score_bin] = count
    steps = np.arange(1, _THRESHOLD_STEPS)
    default = round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    true_negatives, false_negatives = counts.cumsum(axis=1)[:, :-1]
    costs = (_THRESHOLD_STEPS - default) * false_negatives + default * (
        counts[0].sum() - true_negatives
    )
    return float(steps[np.lexsort([abs(steps - default), costs])[0]] / _THRESHOLD_STEPS)


def _lookup_threshold(thresholds: dict[str, float]) -> Column:
    lang_threshold = try_element_at(
        typed_literal(thresholds, "map<string, double>"), col("lang")
    )
    return coalesce(lang_threshold, lit(DEFAULT_THRESHOLD))
