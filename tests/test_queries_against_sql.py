"""Compare each query that has reference SQL against DuckDB's result for that SQL."""

import sys
from pathlib import Path

import duckdb
import pytest

from tests.compare import assert_same_rows
from threatsift.cli import all_queries

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in all_queries().items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def run_sql(statement: str, folder: str):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, archive, name):
    query, statement = QUERIES_WITH_SQL[name]
    result_df = query(spark, archive.folder)
    expected = run_sql(statement, archive.folder)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_synthetic_archive(odd_archive, name):
    assert run_sql(QUERIES_WITH_SQL[name][1], odd_archive.folder).num_rows > 0
