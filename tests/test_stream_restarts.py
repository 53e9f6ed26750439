"""Tests that streaming results are unaffected by post-commit crashes or out-of-order input."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.compare import assert_same_rows
from tests.made_up import at
from threatsift.cli import all_queries
from threatsift.operators.classify import Rules
from threatsift.queries import streams
from threatsift.sources.deliveries import record_arrivals, read_arrivals_stream
from threatsift.sources.tables import Table
from threatsift.streaming.ingest import enrich_news_files
from threatsift.streaming.monitors import (
    count_windows,
    join_reviews,
    compute_window_shares,
)
from threatsift.streaming.replay import ReplayFeed, replay
from threatsift.streaming.runner import StreamRunner

STREAMS = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}


@pytest.fixture
def crashes(monkeypatch):
    """Return a function that makes every job crash and restart after each micro-batch commit."""
    original_commit, crash_log = Table.commit, []

    def commit_and_crash(table, snapshot):
        original_commit(table, snapshot)
        if snapshot.receipts:
            crash_log.append(str(table.folder))
            raise InterruptedError("crash made up for the test")

    def replay_with_restarts(job, feeds):
        def run_with_restarts(*args):
            while True:
                query = job(*args)
                try:
                    query.awaitTermination()
                    return query
                except StreamingQueryException as error:
                    assert "crash made up for the test" in str(error)

        replay(run_with_restarts, feeds, increments=2)

    def split_by_hash(feed, count):
        bucket = pmod(xxhash64(*feed.rows.columns), lit(count))
        return [feed.rows.filter(bucket == i) for i in range(count)]

    def enable_crashes():
        monkeypatch.setattr(Table, "commit", commit_and_crash)
        monkeypatch.setattr(ReplayFeed, "increments", split_by_hash)
        monkeypatch.setattr(streams, "replay", replay_with_restarts)
        return crash_log

    return enable_crashes


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_unaffected_by_crashes_and_input_order(
    spark, odd_archive, crashes, name
):
    baseline_df = STREAMS[name](spark, odd_archive.folder)
    crash_log = crashes()
    assert_same_rows(STREAMS[name](spark, odd_archive.folder), baseline_df)
    assert len(crash_log) >= 2


def test_review_at_deadline_is_joined_regardless_of_arrival_order(spark):
    first, second, third = (at(days=100 + offset) for offset in range(3))
    articles_df = spark.createDataFrame(
        [(1, "oaf", at(days=0), first), (2, "oaf", at(days=40), third)],
        "article_id long, title string, received_at timestamp, landed timestamp",
    )
    reviews_df = spark.createDataFrame(
        [
            (20, 2, "Unknown", at(days=43), first),
            (21, 2, "Rude", at(days=43, microseconds=1), first),
            (10, 1, "Rude", at(days=3), second),
            (20, 2, "Unknown", at(days=43), second),
        ],
        "review_id long, article_id long, label string, reviewed_at timestamp, landed timestamp",
    )
    tables = {
        n: Table.scratch(spark, n) for n in ("seen_articles", "seen_reviews", "joined")
    }
    job = partial(join_reviews, rules=Rules(["oaf"], ["Rude"]), **tables)
    replay(job, [ReplayFeed(articles_df, "landed"), ReplayFeed(reviews_df, "landed")])
    expected = [(10, 1, "Rude", "Rude", True), (20, 2, "Rude", "Unknown", False)]
    assert_same_rows(tables["joined"].read(), expected)


def test_window_counts_accumulate_across_rule_changes(spark, tmp_path):
    feed = ReplayFeed(
        spark.createDataFrame(
            [("oaf", at(days=0))], "title string, received_at timestamp"
        )
    )
    counts = Table.scratch(spark, "counts", key=["window_start", "category"])
    runner = StreamRunner(f"{tmp_path}/progress")
    folder = f"{tmp_path}/landing"
    for rules in Rules(["oaf"], ["Rude"]), Rules(["oaf", "arson"], ["Abuse", "Fire"]):
        feed.land(feed.rows, folder)
        count_windows(runner, feed.watch(folder), rules, counts).awaitTermination()
    shares_df = compute_window_shares(counts.read()).drop("window_start")
    assert_same_rows(shares_df, 6 * [("Rude", 1, 2, 0.5), ("Abuse", 1, 2, 0.5)])


def test_csv_stream_quarantines_empty_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    journal = f"{tmp_path}/journal"
    landing.mkdir()
    results = Table.scratch(spark, "results")
    quarantine = Table.scratch(spark, "quarantine")
    job = partial(enrich_news_files, StreamRunner(f"{tmp_path}/progress"))
    for name, content in [
        ("empty.csv", ""),
        ("news.csv", "title,text,subject,date\noaf,,,"),
    ]:
        (landing / name).write_text(content)
        record_arrivals(spark, str(landing), journal)
        arrivals_df = read_arrivals_stream(spark, journal)
        rules = Rules(["oaf"], ["Rude"])
        job(arrivals_df, str(landing), rules, results, quarantine).awaitTermination()
    assert_same_rows(
        quarantine.read().select("filename", "reason"), [("empty.csv", "empty_file")]
    )
    assert_same_rows(results.read().select("title", "category"), [("oaf", "Rude")])
