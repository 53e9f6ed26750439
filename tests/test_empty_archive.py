"""Test that every query runs on an empty archive, before the first delivery."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq

from threatsift.cli import all_queries
from threatsift.schemas import ARTICLE_FIELDS


def test_every_query_runs_on_empty_tables(spark, odd_archive, tmp_path):
    for table_path in Path(odd_archive.folder).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), tmp_path / table_path.name
        )
    shutil.copy(f"{odd_archive.folder}/glyphs.parquet", tmp_path)

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: len(query(spark, str(tmp_path)).collect()), query
            )
            for name, query in all_queries().items()
        }
    assert {
        name: str(future.exception())[:200]
        for name, future in futures.items()
        if future.exception()
    } == {}
    nonzero_counts = {
        name: future.result() for name, future in futures.items() if future.result()
    }
    assert nonzero_counts == {"column_profile": len(ARTICLE_FIELDS), "run_log": 7}
