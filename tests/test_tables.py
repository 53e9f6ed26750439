"""Tests for the atomicity and idempotency of table writes and merges."""

import random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, get_executed_plan
from tests.conditions import INJECTED_FAILURE_MESSAGE, inject_failure
from threatsift.operators import merge
from threatsift.sources import tables
from threatsift.sources.tables import Table

SCHEMA = "name string, size int, note string"
INITIAL_ROWS = [("a", 1, "first"), ("b", 2, "first")]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, frame) -> Table:
    seeded_table = Table(spark, f"{tmp_path}/table", key=["name"])
    seeded_table.overwrite(frame(*INITIAL_ROWS))
    return seeded_table


def reopen_table(table: Table) -> Table:
    return Table(table.spark, str(table.folder))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/missing").read()


def test_overwrite_replaces_rows_with_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("name = 'a'").select("name"))
    assert_same_rows(reopen_table(table).read(), [("a",)])
    assert_same_rows(snapshot_df, INITIAL_ROWS)


@pytest.mark.parametrize(
    "change", [Table.overwrite, Table.append, Table.upsert, merge.insert_new]
)
def test_failed_write_raises_and_leaves_table_unchanged(table, frame, change):
    df = inject_failure(
        frame(("a", 5, "x"), ("c", 6, "x"), ("d", 7, "x")), "note", where="size = 7"
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        change(table, df)
    assert_same_rows(reopen_table(table).read(), INITIAL_ROWS)


def test_append_rejects_null_key(table, frame):
    with pytest.raises(Exception, match="name must not be null"):
        table.append(frame((None, 1, "x")))


def test_append_enforces_schema_but_ignores_column_order(table, frame):
    with pytest.raises(ValueError, match="doesn't fit"):
        table.append(frame(("c", 3, "x")).drop("note"))
    table.append(frame(("c", 3, "x")).select("note", "size", "name"))
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("c", 3, "x")])


def test_append_with_same_batch_id_is_idempotent_across_restarts(table, frame):
    df = frame(("c", 3, "x"))
    assert table.append(df, ("delivery", 1)) == 1
    assert reopen_table(table).append(df, ("delivery", 1)) == 0
    assert table.read().count() == 3


def test_concurrent_write_conflict_fails_later_commit(table, frame):
    def write_with_concurrent_append(rows, onto):
        reopen_table(table).append(frame(("c", 3, "faster")))
        return Table.write_part(table, rows, onto)

    table.write_part = write_with_concurrent_append
    with pytest.raises(FileExistsError):
        table.append(frame(("d", 4, "slower")))
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("c", 3, "faster")])
    assert len(table.unused_folders()) == 1


def test_unrelated_files_in_commit_log_are_ignored(table, tmp_path):
    (tmp_path / "table/commits/notes.txt").write_text("left by someone")
    assert_same_rows(reopen_table(table).read(), INITIAL_ROWS)


def test_repeated_upserts_are_correct_before_and_after_compaction(
    table, frame, monkeypatch
):
    rng = random.Random(1)
    expected = {row[0]: row for row in INITIAL_ROWS}
    for batch_no, batch_size in enumerate([12, 1, 2, 1, 3, 1, 2]):
        rows = [
            (name, batch_no, "later")
            for name in rng.sample("abcdefghijklmn", batch_size)
        ]
        table.upsert(frame(*rows))
        expected |= {row[0]: row for row in rows}
    assert_same_rows(reopen_table(table).read(), expected.values())
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 0)
    assert_same_rows(table.read(), expected.values())
    table.compact()
    assert len(table.snapshot().parts) == 1
    assert_same_rows(reopen_table(table).read(), expected.values())


def test_remove_superseded_only_deletes_parts_from_current_process(
    table, frame, tmp_path
):
    orphan_dir = tmp_path / "table/data/left-by-an-earlier-run"
    orphan_dir.mkdir()
    table.overwrite(frame(("c", 3, "x")))
    assert table.remove_superseded() == table.unused_folders() == [f"file:{orphan_dir}"]
    assert_same_rows(table.read(), [("c", 3, "x")])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_partition_values_round_trip(spark, frame, file_format):
    rows = [
        ("", 1, "007"),
        (None, None, "1e5"),
        ('"\n', 3, None),
        ("é🔥", 4, "a/b=c %"),
    ]
    table = Table.scratch(
        spark, "table", partition_by=["note"], file_format=file_format
    )
    table.overwrite(frame(*rows))
    assert_same_rows(reopen_table(table).read(), rows)


def test_insert_new_preserves_existing_rows(table, frame):
    assert merge.insert_new(table, frame(("a", 9, "x"), ("c", 3, "x"))) == 1
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("c", 3, "x")])


@pytest.mark.parametrize("large_from", [0, 100])
def test_merge_updates_only_listed_columns_even_to_null(
    table, frame, monkeypatch, large_from
):
    monkeypatch.setattr(merge, "LARGE_TABLE_ROWS", large_from)
    merge.merge(
        table, frame(("a", None, "x"), ("c", 3, "x")), update={"size": col("size")}
    )
    assert_same_rows(
        table.read(), [("a", None, "first"), ("b", 2, "first"), ("c", 3, "x")]
    )


def test_filter_new_rows_scans_only_key_columns(table, frame):
    assert "ReadSchema: struct<name:string>" in get_executed_plan(
        merge.filter_new_rows(table, frame(*INITIAL_ROWS))
    )
