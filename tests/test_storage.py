"""Tests for file I/O, the checkpoint directory and session configuration."""

from unittest.mock import Mock

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from threatsift.session import default_settings
from threatsift.sources import deliveries, storage
from threatsift.sources.files import (
    _make_listing_fn,
    list_files,
    read_files,
    write_files,
)


def files(spark, contents: dict[str, bytes]):
    return spark.createDataFrame(contents.items(), "path string, content binary")


def test_files_round_trip_and_are_not_overwritten(spark, tmp_path):
    contents = {
        "empty": b"",
        "_a": b"1",
        ".b": b"2",
        "c.gz": b"3",
        "d/e/f/g [1]+%20é": b"\0\xff",
    }
    assert write_files(files(spark, contents), str(tmp_path)) == len(contents)
    assert (
        write_files(files(spark, dict.fromkeys(contents, b"other")), str(tmp_path)) == 0
    )
    files_df = read_files(list_files(spark, str(tmp_path)), str(tmp_path))
    assert_same_rows(files_df.select("path", "content"), contents.items())


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="inside the folder"):
        write_files(files(spark, {"../escaped": b""}), f"{tmp_path}/folder")
    assert not (tmp_path / "escaped").exists()


def test_unpartitioned_folder_is_read_as_single_batch(spark, tmp_path):
    (tmp_path / "cover.png").write_bytes(b"1")
    images_df = deliveries.read_images(list_files(spark, str(tmp_path)), str(tmp_path))
    assert_same_rows(images_df.drop("image_id"), [(0, "cover.png", "", b"1")])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    paths = storage.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(cluster_session)


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {unset_key: 5, configured_key: 99}):
        with default_settings(spark, {unset_key: 5}):
            pass
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == (
            "5",
            original_value,
        )
    assert spark.conf.get(unset_key, None) is None


def test_flat_folder_is_listed_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr("threatsift.sources.files._ENTRIES_PER_BATCH", 10)
    for i in range(25):
        (tmp_path / str(i)).touch()
    root = pa.record_batch(
        {"path": [""], "size": [0], "modified_ns": [0], "is_folder": [True]}
    )
    batches = _make_listing_fn(f"file:{tmp_path}", recursive=False)([root])
    assert [len(batch) for batch in batches] == [0, 10, 10, 5]


def test_temporary_steps_cleans_up_only_its_own_files(spark):
    with storage.temporary_steps(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        retained_df = storage.materialize(temp_df)
        temp_paths = temp_df.inputFiles()
    assert temp_paths and not any(
        storage.Location(spark, path).exists() for path in temp_paths
    )
    assert retained_df.count() == 3
