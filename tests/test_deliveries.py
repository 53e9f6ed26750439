"""Test iterating over deliveries without a full input scan per delivery."""

import pytest

from tests.compare import assert_same_rows, get_executed_plan
from threatsift.plans import articles, images
from threatsift.queries.archive import Archive
from threatsift.sources import deliveries
from threatsift.sources.storage import Location, materialize
from threatsift.sources.tables import Table


@pytest.fixture(autouse=True)
def every_input_is_large(monkeypatch):
    monkeypatch.setattr(deliveries, "leaves_cores_idle", lambda df: False)


@pytest.fixture
def mixed(spark):
    return materialize(
        spark.range(0, 80, 1, 2).selectExpr("int(id % 8) - 1 AS batch_no", "id")
    )


def test_interleaved_deliveries_are_read_from_temporary_partitioned_copy(spark, mixed):
    batch_sizes, temp_files = [], set()
    for delivery in deliveries.iter_deliveries(mixed):
        assert_same_rows(delivery.rows, mixed.filter(f"batch_no = {delivery.batch_no}"))
        assert "PartitionFilters: [isnotnull(batch_no" in get_executed_plan(
            delivery.rows
        )
        batch_sizes.append((delivery.batch_no, delivery.size))
        temp_files.update(delivery.rows.inputFiles())
    assert batch_sizes == [(batch_no, 10) for batch_no in range(-1, 7)]
    assert temp_files and not any(Location(spark, file).exists() for file in temp_files)
    assert mixed.count() == 80


def test_already_partitioned_deliveries_are_not_copied(mixed):
    partitioned_df = materialize(mixed.repartitionByRange(8, "batch_no"))
    for delivery in deliveries.iter_deliveries(partitioned_df):
        assert set(delivery.rows.inputFiles()) == set(partitioned_df.inputFiles())


def test_empty_input_yields_one_empty_delivery(mixed):
    assert [
        delivery.size for delivery in deliveries.iter_deliveries(mixed.limit(0))
    ] == [0]


def test_tables_remain_readable_after_temporary_copy_is_deleted(
    spark, odd_archive, monkeypatch
):
    monkeypatch.setattr(deliveries, "_SCANS_PER_COPY", 0)
    source = Archive(spark, odd_archive.folder)
    text_table = Table.scratch(spark, "text", key=["row_hash"])
    articles.merge_deliveries(source.articles, text_table)
    assert_same_rows(text_table.read(), articles.deduplicate_articles(source.articles))

    history_table = Table.scratch(spark, "history", key=["filename", "revision"])
    images.update_version_history(source.image_files, history_table)
    assert history_table.read().filter("to_batch IS NULL").count() == len(
        odd_archive.stored_images
    )
