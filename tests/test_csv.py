"""Test CSV record parsing and large-file splitting. The malformed files are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import concat, isnotnull, lit, repeat

from tests.brute_force import group_by, read_csv
from tests.compare import assert_same_rows, collect_rows
from threatsift.plans.articles import validate_news_files
from threatsift.sources import csv
from threatsift.sources.csv_pieces import read_csv_splits
from threatsift.sources.deliveries import read_news
from threatsift.sources.files import list_files


def make_malformed_files(count: int, length: int) -> list[str]:
    rng = random.Random(3)
    tokens = [
        "a",
        "é🔥",
        " ",
        "\\",
        ",",
        ",",
        ',"',
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(length))) for _ in range(count)]


def test_records_match_reference_parser(spark):
    contents = make_malformed_files(1500, 14)
    expected = []
    for file_id, content in enumerate(contents):
        records = read_csv(content)
        for record_no, (fields, has_unclosed_quote) in enumerate(records):
            field_count_error = (
                "field_count" if len(fields) != len(records[0][0]) else None
            )
            problem = "unclosed_quote" if has_unclosed_quote else field_count_error
            expected.append(
                (file_id, record_no, [field or None for field in fields], problem)
            )
    files_df = spark.createDataFrame(enumerate(contents), "number int, content string")
    records = csv.read_records(files_df).filter(isnotnull("header"))
    assert_same_rows(
        records.select("number", "record_no", "fields", "problem"), expected
    )


def test_multi_megabyte_field_is_not_truncated(spark):
    content = concat(lit('a,b\n"'), repeat(lit('x""\n'), 500_000), lit('",end'))
    records_df = csv.read_records(spark.range(1).select(content.alias("content")))
    lengths_df = records_df.filter(csv.is_valid_record()).selectExpr(
        "transform(fields, f -> length(f))"
    )
    assert collect_rows(lengths_df) == [([1_500_000, 3],)]


@pytest.mark.parametrize("block_bytes", [1, 16])
def test_splits_preserve_all_records(spark, tmp_path, block_bytes):
    contents = ["", "\n\n\n", *make_malformed_files(120, 90)]
    for file_id, content in enumerate(contents):
        (tmp_path / str(file_id)).write_bytes(content.encode())
    files_df = list_files(spark, str(tmp_path))
    splits = sorted(collect_rows(read_csv_splits(files_df, str(tmp_path), block_bytes)))
    splits_by_file = group_by(splits, lambda split: int(split[0]))
    for file_id, content in enumerate(contents):
        expected, parsed_splits = read_csv(content), [
            read_csv(s[2].decode()) for s in splits_by_file[file_id]
        ]
        assert parsed_splits and all(
            split[:1] == expected[:1] for split in parsed_splits
        )
        assert [record for split in parsed_splits for record in split[1:]] == expected[
            1:
        ]
    assert max(Counter(path for path, *_ in splits).values()) > 5


def test_validation_is_independent_of_split_size(spark, tmp_path):
    for file_id, content in enumerate(["", "\n" * 40, *make_malformed_files(100, 90)]):
        header = "title,text,subject,date\na,b,c,d\n" * (file_id % 3 == 2)
        (tmp_path / f"{file_id}~news.csv").write_bytes((header + content).encode())
    files_df = list_files(spark, str(tmp_path))
    unsplit_df, split_df = (
        validate_news_files(read_news(files_df, str(tmp_path), size))
        for size in (9999, 16)
    )
    assert_same_rows(split_df, unsplit_df)
