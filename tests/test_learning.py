"""Tests for the ML jobs: held-out quality on sample data and valid output on edge cases."""

from collections import Counter
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import ReferenceArchive, group_by
from tests.compare import assert_same_rows, collect_rows
from threatsift.operators.word_models import assign_topics
from threatsift.plans import learning
from threatsift.queries import moderation
from threatsift.queries.archive import Archive


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request, sample_data) -> ReferenceArchive:
    return ReferenceArchive(sample_data / request.param)


def assert_depends_only_on(inputs: dict, outputs: dict) -> None:
    for keys in group_by(outputs, inputs.get).values():
        assert len({outputs[key] for key in keys}) == 1


def test_category_classifier_meets_macro_f1_threshold(spark, sample):
    rows = collect_rows(moderation.learned_category(spark, sample.folder))
    test_pairs = [
        (verdict, pred)
        for _, held_out, verdict, pred, _ in rows
        if held_out and verdict
    ]
    f1_scores = [
        2
        * test_pairs.count((label, label))
        / sum(pair.count(label) for pair in test_pairs)
        for label in {verdict for verdict, _ in test_pairs}
    ]
    train_count = sum(
        bool(verdict) and not held_out for _, held_out, verdict, *_ in rows
    )
    assert fmean(f1_scores) >= (0.7 if train_count >= 5_000 else 0.45)


def test_held_out_verdicts_do_not_change_predictions(spark, odd_archive, tmp_path):
    tables = Archive(spark, odd_archive.folder)
    rows = collect_rows(
        learning.train_and_predict_categories(
            tables.articles, tables.reviews, f"{tmp_path}/first"
        )
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (a.article_id, a.article_id % 5 == 0, odd_archive.verdicts.get(a.article_id))
        for a in odd_archive.articles
    )
    assert all(0 <= row[4] <= 1 for row in rows)
    contents = {
        a.article_id: (a.title or "", a.text or "") for a in odd_archive.articles
    }
    assert_depends_only_on(contents, {row[0]: row[3:] for row in rows})

    label = when(col("article_id") % 5 == 0, "Tampered").otherwise(col("label"))
    reviews_df = tables.reviews.withColumn("label", label).repartition(3)
    rerun_df = learning.train_and_predict_categories(
        tables.articles, reviews_df, f"{tmp_path}/second"
    )
    expected = [(row[0], *row[3:]) for row in rows]
    assert_same_rows(rerun_df.select("article_id", "predicted", "confidence"), expected)


@pytest.mark.parametrize(
    "kept, predicted", [("false", "Unknown"), ("label = 'Fire'", "Fire")]
)
def test_category_classifier_with_zero_or_one_class(
    spark, odd_archive, tmp_path, kept, predicted
):
    tables = Archive(spark, odd_archive.folder)
    result_df = learning.train_and_predict_categories(
        tables.articles, tables.reviews.filter(kept), f"{tmp_path}/m"
    )
    assert collect_rows(result_df.select("predicted").distinct()) == [(predicted,)]


def test_missed_threat_scores_meet_auc_threshold(spark, sample):
    rows = collect_rows(moderation.missed_threat_scores(spark, sample.folder))
    threat_scores = [
        score for _, verdict, score in rows if verdict not in (None, "Unknown")
    ]
    benign_scores = [score for _, verdict, score in rows if verdict == "Unknown"]
    assert (
        fmean((t > b) + (t == b) / 2 for t in threat_scores for b in benign_scores)
        >= 0.65
    )


def test_every_benign_article_gets_a_score(spark, odd_archive):
    rows = collect_rows(moderation.missed_threat_scores(spark, odd_archive.folder))
    texts = {
        a.article_id: a.text or ""
        for a in odd_archive.articles
        if a.category == "Unknown"
    }
    verdicts = [(key, odd_archive.verdicts.get(key)) for key in sorted(texts)]
    assert sorted(row[:2] for row in rows) == verdicts
    assert all(0 <= row[2] <= 1 for row in rows)
    assert_depends_only_on(texts, {row[0]: row[2] for row in rows})


def test_doc_type_classifier_meets_accuracy_threshold(spark, sample):
    rows = collect_rows(moderation.learned_doc_type(spark, sample.folder))
    assert (
        fmean(label == pred for _, held_out, label, pred in rows if held_out and label)
        >= 0.6
    )


def test_every_readable_image_gets_a_doc_type(spark, odd_archive):
    rows = collect_rows(moderation.learned_doc_type(spark, odd_archive.folder))
    readable = [image for image in odd_archive.images if image.text is not None]
    assert Counter(row[:3] for row in rows) == Counter(
        (image.image_id, image.image_id % 5 == 0, image.doc_type) for image in readable
    )
    assert {row[3] for row in rows} <= {"memo", "form"}
    contents = {image.image_id: image.imagebytes for image in readable}
    assert_depends_only_on(contents, {row[0]: row[3] for row in rows})


def test_topics_meet_subject_purity_threshold(spark, sample):
    subjects = {a.article_id: a.subject and a.subject.lower() for a in sample.articles}
    rows = [
        r
        for r in collect_rows(moderation.unknown_topics(spark, sample.folder))
        if r[1] is not None
    ]
    top_subject_counts = [
        max(Counter(subjects[row[0]] for row in topic_rows).values())
        for topic_rows in group_by(rows, lambda row: row[1]).values()
    ]
    assert sum(top_subject_counts) / len(rows) >= 0.45


def test_topic_terms_come_from_member_articles(spark, odd_archive):
    rows = collect_rows(moderation.unknown_topics(spark, odd_archive.folder))
    texts = {
        a.article_id: a.text or ""
        for a in odd_archive.articles
        if a.category == "Unknown"
    }
    assert sorted(row[0] for row in rows) == sorted(texts)
    assert_depends_only_on(texts, {row[0]: row[1] for row in rows})
    for topic, members in group_by(rows, lambda row: row[1]).items():
        has_letter = {any(map(str.isalpha, texts[row[0]])) for row in members}
        (words,) = {row[2] and tuple(row[2]) for row in members}
        assert has_letter == {topic is not None} == {words is not None}
        if words is not None:
            assert 0 <= topic < 12 and 1 <= len(set(words)) == len(words) <= 10
            assert all(
                any(word in texts[row[0]].lower() for row in members) for word in words
            )


def test_groups_differing_only_in_rare_words_get_different_topics(spark):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=4)]
    common = " ".join(words[:5_000])
    rare = [" ".join(words[-20:-10]), " ".join(words[-10:])]
    texts = [(i % 2, f"{common} {rare[i % 2]}") for i in range(12)]
    result_df = assign_topics(
        spark.createDataFrame(texts, "kind int, bag string"), topics=2
    )
    pairs = set(collect_rows(result_df.select("kind", "topic")))
    assert pairs in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})
