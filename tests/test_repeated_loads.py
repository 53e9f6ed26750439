"""Tests for load idempotency and quarantine completeness."""

import sys
from collections.abc import Callable
from pathlib import Path

import pytest

from tests.brute_force import group_by
from tests.compare import assert_same_rows, collect_rows
from tests.conditions import INJECTED_FAILURE_MESSAGE, inject_failure
from tests.made_up import BATCHES
from threatsift.operators.extract import command_extractor, engine_extractor
from threatsift.plans import (
    articles,
    csv_quality,
    enrichment,
    image_quality,
    images,
    taxonomy,
)
from threatsift.queries.archive import Archive
from threatsift.sources.deliveries import read_images
from threatsift.sources.files import list_files
from threatsift.sources.storage import Location
from threatsift.sources.tables import Table


@pytest.fixture(scope="module")
def delivered(spark, odd_archive) -> Archive:
    return Archive(spark, odd_archive.folder)


@pytest.fixture
def new_table(spark):
    return lambda *key, **layout: Table.scratch(spark, "table", key=key, **layout)


def files_on_disk(table: Table, suffix: str) -> list[Path]:
    return list(
        Path(str(table.folder).removeprefix("file:"), "data").rglob(f"*.{suffix}")
    )


def create_scans_df(spark, batch_no: int, contents: dict[str, bytes]):
    rows = [(i, batch_no, "box", *file) for i, file in enumerate(contents.items())]
    schema = (
        "image_id long, batch_no int, folder string, filename string, imagebytes binary"
    )
    return spark.createDataFrame(rows, schema).coalesce(1)


def assert_idempotent(load: Callable[[], object], *tables: Table) -> tuple:
    """Run a load twice, assert the rerun leaves the tables unchanged, and return both results."""
    first = load()
    rows_before = [collect_rows(table.read()) for table in tables]
    second = load()
    for table, rows in zip(tables, rows_before):
        assert rows
        assert_same_rows(table.read(), rows)
    return first, second


def test_merge_deliveries_is_idempotent(delivered, odd_archive, new_table):
    text = new_table("row_hash")
    first, second = assert_idempotent(
        lambda: articles.merge_deliveries(delivered.articles, text), text
    )
    received = group_by(odd_archive.articles, lambda article: article.batch_no)
    stored = group_by(odd_archive.stored_articles, lambda article: article.batch_no)
    for batch_no in BATCHES:
        assert first[batch_no].duplicates == len(received[batch_no]) - len(
            stored[batch_no]
        )
        assert second[batch_no].inserted == 0


def test_ingest_news_files_is_idempotent(delivered, odd_archive, new_table):
    text = new_table("row_hash")
    quarantine = new_table(*articles.QUARANTINE_KEY)
    first, second = assert_idempotent(
        lambda: articles.ingest_news_files(delivered.news_files, text, quarantine),
        text,
        quarantine,
    )
    files = odd_archive.news_files.values()
    assert first.received == sum(len(file.good) for file in files if file.ok)
    assert (first.inserted, second.inserted) == (len(odd_archive.stored_records), 0)
    lines = sum(file.records + (not file.ok) for file in files)
    assert (
        quarantine.read().dropna(subset=["filename", "reason"]).count()
        == lines - first.received
    )


def test_audit_quarantines_every_invalid_record(delivered, odd_archive, new_table):
    quarantine = new_table()
    csv_quality.audit_files(delivered.news_files, quarantine)
    invalid = {
        key: file.records - len(file.good)
        for key, file in odd_archive.news_files.items()
    }
    expected = [(key, count) for key, count in invalid.items() if count]
    assert_same_rows(quarantine.read().dropna().groupBy("file_id").count(), expected)


def test_refresh_daily_report_is_idempotent(delivered, new_table):
    results = new_table("row_hash")
    report = new_table("day", "category")
    df = delivered.articles.filter(f"batch_no < {BATCHES[-1]}")
    assert_idempotent(
        lambda: enrichment.refresh_daily_report(df, delivered.rules, results, report),
        report,
    )


def test_reclassify_is_idempotent(delivered, new_table):
    oldest, *_, latest = taxonomy.collect_valid_versions(delivered.taxonomy_files)
    current_df = delivered.text_results().select("title", "category", "row_hash")
    results = new_table("row_hash")
    changes = new_table()
    results.overwrite(
        enrichment.classify_titles(current_df, oldest.rules).drop("keyword")
    )
    first, second = assert_idempotent(
        lambda: enrichment.reclassify(results, latest, changes), results, changes
    )
    assert first > 0 and second == 0
    assert_same_rows(results.read(), current_df)


def test_export_is_partitioned_by_category(spark, delivered, new_table):
    export = new_table(**enrichment.EXPORT_LAYOUT)
    _, folder = assert_idempotent(
        lambda: enrichment.export_flagged(delivered.articles, delivered.rules, export),
        export,
    )
    partitions = [name for name in Location(spark, folder).entry_names() if "=" in name]
    assert partitions == ["threat=Fire", "threat=Nets & Bots%2F1", "threat=Rude"]
    line_count = sum(
        file.read_bytes().count(b"\n") for file in files_on_disk(export, "json")
    )
    assert line_count == export.read().count()


def test_copy_images_to_landing_is_idempotent(delivered, odd_archive, tmp_path):
    copied = assert_idempotent(
        lambda: images.copy_images_to_landing(delivered.image_files, str(tmp_path))
    )
    assert copied == (len(odd_archive.stored_images), 0)


def test_merge_images_is_idempotent(delivered, new_table):
    table = new_table("filename")
    assert_idempotent(lambda: images.merge_images(delivered.image_files, table), table)


def test_update_version_history_is_idempotent(delivered, new_table):
    history = new_table("filename", "revision")
    assert_idempotent(
        lambda: images.update_version_history(delivered.image_files, history), history
    )


def test_unreadable_files_are_quarantined_once_with_their_bytes(
    delivered, odd_archive, new_table
):
    decoded = new_table("origin")
    undecoded = new_table()
    invalid = new_table()
    assert_idempotent(
        lambda: images.merge_decoded(delivered.image_files, decoded, undecoded), decoded
    )
    image_quality.validate_images(delivered.image_files, new_table(), invalid)
    expected = [
        (row.image_id, row.imagebytes) for row in odd_archive.images if row.text is None
    ]
    for quarantine in (undecoded, invalid):
        assert_same_rows(quarantine.read().select("image_id", "imagebytes"), expected)


def test_unchanged_images_are_not_reprocessed(delivered, new_table):
    results = new_table("filename")
    files_df = delivered.image_files
    enrichment.enrich_changed_images(
        files_df, delivered.rules, delivered.typeface.text, results
    )
    failing = engine_extractor(lambda: lambda file: 1 / 0)
    assert (
        enrichment.enrich_changed_images(files_df, delivered.rules, failing, results)
        == 0
    )


def test_append_deliveries_resumes_after_failure(
    spark, delivered, odd_archive, new_table
):
    table = new_table()
    files_df = delivered.image_files
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        images.append_deliveries(
            inject_failure(files_df, "imagebytes", f"batch_no = {BATCHES[1]}"), table
        )
    assert collect_rows(table.read().select("batch_no").distinct()) == [BATCHES[:1]]
    reopened = Table(spark, str(table.folder))
    assert_idempotent(lambda: images.append_deliveries(files_df, reopened), reopened)
    expected = [
        (row.filename, row.imagebytes, row.batch_no) for row in odd_archive.images
    ]
    assert_same_rows(
        reopened.read().select("filename", "imagebytes", "batch_no"), expected
    )


def test_deduplicate_and_compact_shrinks_table_and_is_idempotent(delivered, new_table):
    table = new_table()
    images.append_deliveries(delivered.image_files, table)
    images.append_images(delivered.image_files, table)
    sizes_before = [file.stat().st_size for file in files_on_disk(table, "parquet")]
    first, second = assert_idempotent(
        lambda: images.deduplicate_and_compact_images(table)
        .filter("copies_removed > 0")
        .count(),
        table,
    )
    assert first > 0 and second == 0
    sizes_after = [file.stat().st_size for file in files_on_disk(table, "parquet")]
    assert len(sizes_after) < len(sizes_before) and sum(sizes_after) < sum(sizes_before)


def test_new_file_in_ingested_folder_is_appended_once(spark, new_table, tmp_path):
    def load() -> int:
        files_df = read_images(list_files(spark, str(tmp_path)), str(tmp_path))
        return images.append_deliveries(files_df, table)

    table = new_table()
    (tmp_path / "a.png").write_bytes(b"a")
    assert load() == 1
    (tmp_path / "b.png").write_bytes(b"b")
    assert assert_idempotent(load, table) == (1, 0)
    assert_same_rows(table.read().select("filename"), [("a.png",), ("b.png",)])


def test_incremental_loads_transcribe_each_image_once(spark, new_table):
    stored = new_table("filename")
    texts = new_table("filename")
    for batch_no in range(20):
        images.merge_images(
            create_scans_df(
                spark, batch_no, {f"{batch_no}.png": b"new", "same": b"old"}
            ),
            stored,
        )
        count = enrichment.transcribe_images(
            stored, lambda file: file.cast("string"), "x", texts
        )
        assert count == (1 if batch_no else 2)


def test_timed_out_transcription_is_retried_on_next_run(spark, new_table):
    def transcribe(script: str, timeout_seconds: float) -> int:
        extractor = command_extractor([sys.executable, "-c", script], timeout_seconds)
        return enrichment.transcribe_images(stored, extractor, "engine", texts)

    stored = new_table("filename")
    texts = new_table("filename")
    images.merge_images(create_scans_df(spark, 1, {"page": b"oaf"}), stored)
    with pytest.raises(Exception, match="TimeoutExpired"):
        transcribe("import time; time.sleep(9)", 0.2)
    assert transcribe("print(input(), end='')", 60) == 1
    assert_same_rows(texts.read().select("text"), [("oaf",)])
