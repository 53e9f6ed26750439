"""Test edge cases of column expressions."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col, count_distinct

from tests.brute_force import percent
from tests.compare import assert_same_rows, collect_rows
from threatsift.functions import dates, hashing, ratios, text


def assert_maps(spark, function, expected: dict, data_type: str = "string") -> None:
    values_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )
    assert_same_rows(
        values_df.select("value", function(col("value"))), expected.items()
    )


def test_parses_publication_dates(spark):
    valid_dates = ["March 5, 2024", " mar 05, 2024 ", "5-MAR-24", "2024-03-05"]
    invalid_dates = [
        None,
        "",
        "February 30, 2024",
        "2024-3-5",
        "Marc 5, 2024",
        "2024-03-05\n",
        "5-Mar-2024",
    ]
    expected = dict.fromkeys(valid_dates, date(2024, 3, 5)) | dict.fromkeys(
        invalid_dates
    )
    assert_maps(
        spark, dates.publication_day, expected | {"31-Dec-99": date(2099, 12, 31)}
    )


def test_converts_timestamps_to_utc_dates_including_pre_epoch(spark):
    timestamps = [
        datetime(2024, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    assert_maps(spark, dates.utc_day, {ts: ts.date() for ts in timestamps}, "timestamp")


def test_percentages_round_half_up_exactly(spark):
    pairs = [
        (part, total) for part in range(60) for total in (0, 1, 7, 160, 800, 20_000)
    ]
    pairs += [(201, 20_000), (10**13, 3), (1, 10**13)]
    counts_df = spark.createDataFrame(pairs, "part long, whole long")
    formatted_df = counts_df.withColumn(
        "text", ratios.format_percentage(counts_df.part, counts_df.whole)
    )
    assert_same_rows(formatted_df, [(*pair, percent(*pair)) for pair in pairs])


def test_sanitises_folder_keys(spark):
    expected = {
        "March 5, 2024 ": "march_5__2024",
        "../🔥": "____",
        " ": None,
        "A" * 200: "a" * 100,
    }
    assert_maps(spark, text.folder_key, expected)


def test_replaces_html_tags_with_spaces(spark):
    unclosed_tags = "<" * 100_000
    expected = {
        "a<b\nc>d": "a d",
        "a>b<<c>d<": "a>b d<",
        unclosed_tags: unclosed_tags,
        None: None,
    }
    assert_maps(spark, text.strip_tags, expected)


def test_only_exact_hash_distinguishes_shifted_fields(spark):
    rows = [("a", "b", None), ("a", None, "b"), (None, "a", "b"), ("a||b", None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    hashes = hashing.row_hash(*df.columns), hashing.exact_hash(*df.columns)
    assert collect_rows(df.agg(*map(count_distinct, hashes)).toDF("row", "exact")) == [
        (1, 4)
    ]
