"""Read and write delivered files using the landing folder layout.

    batch=3/box-0007/1042~cover.png

`batch=3` identifies the delivery. `1042~` is the collector's arrival sequence number, which orders
files with the same name. Both are optional, so a plain folder of files is read as one delivery.
The `unpack_*` functions write archived deliveries in this layout so they can be reloaded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
)

from threatsift.functions.text import folder_key, decode_utf8
from threatsift.sizes import leaves_cores_idle
from threatsift.sources.csv_pieces import BLOCK_BYTES, read_csv_splits
from threatsift.sources.files import list_files, read_files, write_files
from threatsift.sources.storage import Location, materialize, temporary_steps
from threatsift.sources.tables import TransactionId

_LISTING = "path string, size_bytes bigint, modified_ns bigint"
_ARRIVAL = r"^(-?\d{1,19})~"

# Approximate cost of writing and rereading a copy of the input, measured in full scans.
_SCANS_PER_COPY = 4


@dataclass(frozen=True)
class Delivery:
    """The rows and row count for a single `batch_no`."""

    batch_no: int
    size: int
    rows: DataFrame

    @property
    def receipt(self) -> TransactionId:
        """The transaction ID that a table records to mark this delivery as committed."""
        return f"delivery {self.batch_no}", self.batch_no


def split_by_delivery(rows: DataFrame) -> list[Delivery]:
    """Split a DataFrame into deliveries, ordered by `batch_no`.

    Empty input produces one empty delivery, so that a load still creates its tables.
    """
    batch_counts = sorted(rows.groupBy("batch_no").count().collect()) or [(0, 0)]
    return [
        Delivery(batch_no, size, rows.filter(col("batch_no") == batch_no))
        for batch_no, size in batch_counts
    ]


def iter_deliveries(rows: DataFrame) -> Iterator[Delivery]:
    """Yield deliveries like `split_by_delivery`. Process each one before requesting the next.

    When many deliveries share the files of a large input, each would need a full scan. In that
    case, the rows are staged in a copy partitioned by `batch_no` and deleted when iteration ends.
    """
    if leaves_cores_idle(rows) or _avg_deliveries_per_split(rows) <= _SCANS_PER_COPY:
        yield from split_by_delivery(rows)
        return
    with temporary_steps(rows.sparkSession) as materialize_temp:
        yield from split_by_delivery(materialize_temp(rows, partition_by=["batch_no"]))


def read_images(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the listed files as `image_id`, `batch_no`, `filename`, `folder` and `imagebytes`."""
    return read_files(listing_df, folder).select(
        *_identity_columns("image_id"),
        regexp_extract("path", r"(?s)^(?:batch=-?\d+/)?+(.*)/", 1).alias("folder"),
        col("content").alias("imagebytes"),
    )


def read_news(
    listing_df: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed CSV files as `file_id`, `batch_no`, `filename` and `content`.

    Large files span several rows; see `read_csv_splits` for `records_before` and `repeats_header`.
    """
    return read_csv_splits(listing_df, folder, block_bytes).select(
        *_identity_columns("file_id"),
        decode_utf8("content").alias("content"),
        "records_before",
        "repeats_header",
    )


def record_arrivals(spark: SparkSession, folder: str, journal: str) -> None:
    """Append a journal entry for each new file in a landing folder, including empty files."""
    Location(spark, journal).make_folder()
    journal_df = spark.read.schema(_LISTING).parquet(journal)
    list_files(spark, folder).join(journal_df, "path", "left_anti").write.mode(
        "append"
    ).parquet(journal)


def read_arrivals_stream(spark: SparkSession, journal: str) -> DataFrame:
    """Read the journal written by `record_arrivals` as a stream with one row per file."""
    return spark.readStream.schema(_LISTING).parquet(journal)


def read_taxonomies(spark: SparkSession, folder: str) -> DataFrame:
    """Read taxonomy files as `version_no` (the arrival sequence number, or 0) and `content`."""
    files_df = read_files(list_files(spark, folder), folder)
    version_no = coalesce(_extract_number(_stored_filename(), _ARRIVAL), lit(0)).alias(
        "version_no"
    )
    return materialize(
        files_df.select(version_no, decode_utf8("content").alias("content"))
    )


def unpack_images(image_files: DataFrame, folder: str) -> int:
    path = format_string(
        "batch=%d/%s/%d~%s",
        "batch_no",
        coalesce(folder_key("folder"), lit("unnamed")),
        "image_id",
        validate_filename("filename"),
    )
    return _write_rows_as_files(image_files, path, "imagebytes", folder)


def unpack_news(news_files: DataFrame, folder: str) -> int:
    path = format_string(
        "batch=%d/%d~%s", "batch_no", "file_id", validate_filename("filename")
    )
    return _write_rows_as_files(news_files, path, "content", folder)


def unpack_taxonomies(taxonomy_files: DataFrame, folder: str) -> int:
    path = format_string("%d~taxonomy.json", "version_no")
    return _write_rows_as_files(taxonomy_files, path, "content", folder)


def original_filename() -> Column:
    """Extract the filename from `path`, stripping the arrival sequence number."""
    return regexp_replace(_stored_filename(), _ARRIVAL, "")


def delivery_sort_key() -> Column:
    """Build a sort key from the batch and sequence numbers in `path`. Unnumbered files tie."""
    return struct(
        _batch_no().alias("batch_no"),
        _extract_number(_stored_filename(), _ARRIVAL).alias("id"),
    )


def validate_filename(column: str) -> Column:
    """Return the filename column, failing the job on any "/" to prevent path traversal."""
    error = raise_error(concat(lit("not a bare file name: "), column))
    return when(col(column).contains("/"), error).otherwise(col(column))


def _avg_deliveries_per_split(rows: DataFrame) -> float:
    split_batches_df = rows.select(
        spark_partition_id().alias("split"), "batch_no"
    ).distinct()
    return split_batches_df.groupBy("split").count().agg(avg("count")).first()[0] or 0


def _write_rows_as_files(
    rows: DataFrame, path: Column, content: str, folder: str
) -> int:
    return write_files(
        rows.select(path.alias("path"), col(content).alias("content")), folder
    )


def _stored_filename() -> Column:
    return substring_index("path", "/", -1)


def _extract_number(text: Column, pattern: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast("bigint")


def _batch_no() -> Column:
    return coalesce(
        _extract_number(col("path"), r"^batch=(-?\d+)/").try_cast("int"), lit(0)
    )


def _identity_columns(id_col: str) -> list[Column]:
    return [
        coalesce(_extract_number(_stored_filename(), _ARRIVAL), xxhash64("path")).alias(
            id_col
        ),
        _batch_no().alias("batch_no"),
        original_filename().alias("filename"),
    ]
