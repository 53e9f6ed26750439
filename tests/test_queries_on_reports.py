"""Compare the combined article and image reports against brute-force results."""

from collections import Counter

from tests.brute_force import group_by, percent, parse_publication_date
from tests.compare import assert_same_rows, collect_rows
from threatsift.queries import reports, streams


def items_by_category(archive, titles=None) -> dict[tuple[str, str], list]:
    titles = (
        [row.title for row in archive.stored_articles] if titles is None else titles
    )
    items = [("Text", archive.category(title), title) for title in titles]
    items += [
        ("Images", image.category, image.filename) for image in archive.stored_images
    ]
    return {
        key: [row[2] for row in rows]
        for key, rows in group_by(items, lambda r: r[:2]).items()
    }


def ratio_rows(archive) -> list[tuple]:
    groups = items_by_category(archive)
    rows = []
    for (source, category), items in groups.items():
        benign = len(groups.get((source, "Unknown"), []))
        distinct = len(set(items))
        if category != "Unknown":
            rows.append((source, category, benign, distinct, percent(distinct, benign)))
    return rows


def daily_rows(archive) -> list[tuple]:
    counts = Counter()
    for key, items in items_by_category(archive).items():
        for item in items:
            counts[(*key, None if item is None else len(item) % 364)] += (
                item is not None
            )
    rows = [(*key, count) for key, count in counts.items()]
    return sorted(
        rows, key=lambda row: (-row[3], row[0], row[1], row[2] is None, row[2])
    )


def last_item(items: list) -> str | None:
    return max((item for item in items if item is not None), default=None)


def latest_rows(archive) -> list[tuple]:
    return [
        (*key, last_item(items)) for key, items in items_by_category(archive).items()
    ]


def test_category_ratio(spark, archive):
    assert_same_rows(reports.category_ratio(spark, archive.folder), ratio_rows(archive))


def test_benign_count(spark, archive):
    sources = {"Text": archive.stored_articles, "Images": archive.stored_images}
    expected = [
        (source, len(rows), sum(row.category == "Unknown" for row in rows))
        for source, rows in sources.items()
    ]
    assert_same_rows(reports.benign_count(spark, archive.folder), expected)


def test_stream_category_ratio(spark, archive):
    assert_same_rows(
        streams.stream_category_ratio(spark, archive.folder), ratio_rows(archive)
    )


def test_daily_counts_are_sorted_descending(spark, archive):
    assert collect_rows(reports.daily_counts(spark, archive.folder)) == daily_rows(
        archive
    )


def test_daily_top20(spark, archive):
    expected = [
        (rank, *row) for rank, row in enumerate(daily_rows(archive)[:20], start=1)
    ]
    assert_same_rows(reports.daily_top20(spark, archive.folder), expected)


def test_latest_per_category(spark, archive):
    assert_same_rows(
        reports.latest_per_category(spark, archive.folder), latest_rows(archive)
    )


def test_calendar_daily_counts(spark, archive):
    keys = [
        ("Text", row.category, parse_publication_date(row.date))
        for row in archive.stored_articles
    ]
    keys += [
        ("Images", row.category, row.received_at.date())
        for row in archive.stored_images
    ]
    expected = [(*key, count) for key, count in Counter(keys).items()]
    assert_same_rows(reports.calendar_daily_counts(spark, archive.folder), expected)


def test_latest_by_time(spark, archive):
    articles = archive.stored_articles
    images = archive.stored_images
    rows = [
        ("Text", r.category, r.article_id, r.title, r.received_at) for r in articles
    ]
    rows += [
        ("Images", r.category, r.image_id, r.filename, r.received_at) for r in images
    ]
    expected = [
        max(group, key=lambda row: (row[4], row[2]))
        for group in group_by(rows, lambda row: row[:2]).values()
    ]
    assert_same_rows(reports.latest_by_time(spark, archive.folder), expected)


def test_analytics_run(spark, archive):
    expected = [("ratio", *row[:2], None, *row[3:]) for row in ratio_rows(archive)]
    expected += [("daily", *row, None) for row in daily_rows(archive)]
    expected += [
        ("latest", *row[:2], None, None, row[2]) for row in latest_rows(archive)
    ]
    assert_same_rows(reports.analytics_run(spark, archive.folder), expected)
    assert spark.table("text_results").count() == len(archive.stored_articles)
    assert spark.table("image_results").count() == len(archive.stored_images)


def test_full_run(spark, archive):
    groups = items_by_category(
        archive, [record[0] for record in archive.stored_records.values()]
    )
    expected = []
    for (source, category), items in groups.items():
        distinct_items = set(items) - {None}
        benign_count = len(groups.get((source, "Unknown"), []))
        ratio = (
            None
            if category == "Unknown"
            else percent(len(distinct_items), benign_count)
        )
        day_count = len({len(item) % 364 for item in distinct_items})
        counts = len(items), len(distinct_items)
        expected.append((source, category, *counts, ratio, day_count, last_item(items)))
    assert_same_rows(reports.full_run(spark, archive.folder), expected)
