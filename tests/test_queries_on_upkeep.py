"""Compare mixed-header loading, the run log and the retention purge against plain Python."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tests.brute_force import FIELDS, digest, row_hash
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import at
from threatsift.plans import retention
from threatsift.queries import enrichment, reports, taxonomy
from threatsift.sources.tables import Table


def test_mixed_header_load(spark, archive):
    expected = {}
    for file in sorted(
        archive.rows("news_files"), key=lambda file: (file.batch_no, file.file_id)
    ):
        parsed = archive.news_files[file.file_id]
        for fields in parsed.good:
            record = dict(reversed(list(zip(parsed.header, fields))))
            title, text, subject, date = (record.pop(name, None) for name in FIELDS)
            extras = sorted(
                f"{name}={value}" for name, value in record.items() if name and value
            )
            row = (title, text, subject, digest(date), extras, archive.category(title))
            expected.setdefault(
                row_hash(fields), (row_hash(fields), file.file_id, *row)
            )
    assert_same_rows(
        enrichment.mixed_header_load(spark, archive.folder), expected.values()
    )


def test_run_log(spark, odd_archive):
    failed, *entries = sorted(collect_rows(reports.run_log(spark, odd_archive.folder)))
    assert failed[:7] == (1, "reports", "failed", None, None, None, None) and failed[7]
    assert {(entry[0], entry[2], entry[7]) for entry in entries} == {(2, "ok", None)}
    counts = {entry[1]: entry[3:7] for entry in entries}

    files = odd_archive.news_files.values()
    records = sum(file.records for file in files)
    valid = sum(len(f.good) for f in files if f.ok)
    texts = len(odd_archive.stored_records)
    images = len(odd_archive.stored_images)
    unreadable = sum(image.text is None for image in odd_archive.stored_images)
    assert counts["text"] == (records, records - valid, valid - texts, texts)
    input_images = len(odd_archive.images)
    assert counts["images"] == (input_images, 0, input_images - images, images)
    assert counts["text_results"] == (texts, 0, 0, texts)
    assert counts["image_results"] == (images, unreadable, 0, images)
    assert counts["reports"][:3] == (texts + images, 0, 0) and counts["reports"][3] > 0
    read_count, rejected_count, _, category_count = counts["taxonomy"]
    assert read_count == len(odd_archive.rows("taxonomy_files")) > rejected_count > 0
    assert category_count == taxonomy.taxonomy_load(spark, odd_archive.folder).count()


def test_retention_purge(spark, archive):
    arrivals = [("Text", a.row_hash, a.received_at) for a in archive.articles]
    arrivals += [
        ("Images", image.filename, image.received_at) for image in archive.images
    ]
    last_seen = {
        (source, key): received_at for source, key, received_at in sorted(arrivals)
    }
    cutoff = max(last_seen.values()) - timedelta(days=30)
    categories = {("Text", a.row_hash): a.category for a in archive.stored_articles}
    categories |= {
        ("Images", image.filename): image.category for image in archive.stored_images
    }
    expected = [
        (
            *item,
            category,
            last_seen[item],
            category == "Unknown" and last_seen[item] < cutoff,
        )
        for item, category in categories.items()
    ]
    assert_same_rows(enrichment.retention_purge(spark, archive.folder), expected)


def test_retrying_failed_purge_removes_expired_rows_from_all_data_files(
    spark, monkeypatch
):
    rows = [
        ("old", "Unknown", at(days=1)),
        ("fire", "Fire", at()),
        ("due", "Unknown", at(days=5)),
    ]
    input_df = spark.createDataFrame(
        rows, "name string, category string, received_at timestamp"
    )
    items, results = (
        Table.scratch(spark, name, key=["name"]) for name in ("items", "results")
    )
    items.overwrite(input_df.select("name"))
    results.overwrite(input_df.drop("received_at"))
    purge_log = Table.scratch(spark, "record", key=retention.PURGE_LOG_KEY)
    purge_args = retention.RetentionTarget(
        "Text", "name", items, results, input_df
    ), lit(at(days=5))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(results, "commit", lambda snapshot: 1 / 0)
        retention.purge_expired_items(*purge_args, purge_log)
    for _ in range(2):
        assert retention.purge_expired_items(*purge_args, purge_log) == []
    assert_same_rows(purge_log.read(), [("Text", "old", "Unknown", at(days=1))])
    for table in (items, results):
        on_disk_df = spark.read.parquet(f"{table.folder}/data").select("name")
        assert_same_rows(on_disk_df, [("fire",), ("due",)])
