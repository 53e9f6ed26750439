"""Check that approximate queries stay within their stated error bounds."""

import math
from collections import Counter
from datetime import UTC, datetime, time

import pytest

from tests.brute_force import group_by, parse_publication_date
from tests.compare import collect_rows
from threatsift.queries import estimates


def distinct_titles(articles) -> int:
    return len({article.title for article in articles} - {None})


def test_approx_category_ratio(spark, archive):
    groups = group_by(archive.articles, lambda article: article.category)
    benign_count = len(groups.pop("Unknown"))
    rows = collect_rows(estimates.approx_category_ratio(spark, archive.folder))
    assert sorted(row[0] for row in rows) == sorted(groups)
    for category, total, title_count, ratio in rows:
        assert total == benign_count
        assert title_count == pytest.approx(
            distinct_titles(groups[category]), rel=0.05, abs=2
        )
        assert ratio == pytest.approx(100 * title_count / benign_count)


def test_approx_rolling_headlines(spark, archive):
    groups = group_by(
        archive.articles, lambda article: (article.category, article.received_at.date())
    )
    rows = collect_rows(estimates.approx_rolling_headlines(spark, archive.folder))
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for category, day, count, title_count in rows:
        window_articles = [
            article
            for (group_category, group_day), articles in groups.items()
            if group_category == category and 0 <= (day - group_day).days < 7
            for article in articles
        ]
        assert count == len(window_articles)
        assert title_count == pytest.approx(
            distinct_titles(window_articles), rel=0.05, abs=3
        )


def test_approx_frequent_headlines(spark, archive):
    counts = Counter(
        article.title for article in archive.articles if article.title is not None
    )
    rows = collect_rows(estimates.approx_frequent_headlines(spark, archive.folder))
    max_error = counts.total() / 1000
    assert {title for title, n in counts.items() if n >= 2 * max_error} <= {
        row[0] for row in rows
    }
    for title, category, estimate in rows:
        assert counts[title] >= max_error and abs(estimate - counts[title]) <= max_error
        assert category == archive.category(title)


def test_approx_delay_quantiles(spark, archive):
    delays = {}
    for article in archive.articles:
        if day := parse_publication_date(article.date):
            delay = article.received_at - datetime.combine(day, time(), UTC)
            delays.setdefault(article.category, []).append(delay.total_seconds() / 3600)
    rows = collect_rows(estimates.approx_delay_quantiles(spark, archive.folder))
    assert sorted(row[0] for row in rows) == sorted(delays)
    for category, count, *quantiles in rows:
        hours = sorted(delays[category])
        assert count == len(hours)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = hours[max(math.floor((q - 0.005) * count), 1) - 1]
            high = hours[min(math.ceil((q + 0.005) * count) + 1, count) - 1]
            assert low - 1e-9 <= estimate <= high + 1e-9


def test_approx_seen_filter(spark, archive):
    first_batch = {
        article.row_hash: article.batch_no for article in archive.stored_articles
    }
    rows = collect_rows(estimates.approx_seen_filter(spark, archive.folder))
    assert sorted(row[:2] for row in rows) == sorted(
        {(article.batch_no, article.row_hash) for article in archive.articles}
    )
    for batch_no, batch_rows in group_by(rows, lambda row: row[0]).items():
        assert all(seen for _, key, seen in batch_rows if first_batch[key] < batch_no)
        new_key_flags = [
            seen for _, key, seen in batch_rows if first_batch[key] == batch_no
        ]
        assert sum(new_key_flags) <= 0.02 * len(new_key_flags) + 3
