"""Read CSV files of any size in parallel, with support for multiline records.

A task can't find record boundaries from its block alone, because any newline may be inside a
quoted field. Each block is therefore scanned for both possible initial states: inside and outside
quotes. Combining these small summaries in file order resolves each block's actual state, so the
file can be split at record boundaries.
"""

import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    decode,
    explode,
    isnotnull,
    lead,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    sequence,
    size,
    struct,
    when,
)

from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.sources.csv import FIELD_PATTERN, QUOTED_PATTERN, split_records
from threatsift.sources.files import repartition_by_read_size, resolve_filesystem
from threatsift.sources.storage import Location, materialize

BLOCK_BYTES = 4 << 20

_ENDS_INSIDE_QUOTES_PATTERN = rf"^(?:{FIELD_PATTERN}(?:,|\r?\n))*+{QUOTED_PATTERN}\z"
_FIRST_RECORD_PATTERN = rf"^(?:\r?\n)*+(?:{FIELD_PATTERN},)*+{FIELD_PATTERN}\r?\n"


def read_csv_splits(
    files_df: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the CSV files from `list_files` into rows of `path`, `offset` and `content`.

    A file of up to `block_bytes` produces one row. Larger files produce one row per split, each a
    standalone CSV: the header, followed by the complete records from byte `offset` to the next
    split. Use `records_before` and `repeats_header` to recover file-level record numbers.
    """
    root = str(Location(files_df.sparkSession, folder))

    @arrow_udf("binary")
    def read_split_contents(splits: pa.Array) -> pa.Array:
        filesystem, base_path = resolve_filesystem(root)

        def read_split(path: str, header_size: int, offset: int, end: int) -> bytes:
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                return file.read_at(header_size, 0) + file.read_at(end - offset, offset)

        return pa.array(
            [read_split(**split) for split in splits.to_pylist()], pa.binary()
        )

    split_content = read_split_contents(struct("path", "header_size", "offset", "end"))
    is_large = col("size_bytes") > block_bytes
    splits_df = files_df.filter(~is_large).selectExpr(
        "path",
        "0L AS header_size",
        "0L AS offset",
        "size_bytes AS end",
        "0L AS records_before",
    )
    split_size = col("end") - col("offset")
    if not files_df.filter(is_large).isEmpty():
        blocks_df = _summarise_blocks(files_df.filter(is_large), root, block_bytes)
        ranges_df = repartition_by_read_size(
            materialize(_split_at_record_boundaries(blocks_df)), split_size
        )
        counts_df = ranges_df.withColumn(
            "records", size(split_records(decode(split_content, "ISO-8859-1"))) - 1
        )
        running_total = F.sum("records").over(
            Window.partitionBy("path").orderBy("offset", "end")
        )
        numbered_df = counts_df.withColumn(
            "records_before", running_total - col("records")
        ).drop("records")
        splits_df = splits_df.unionByName(materialize(numbered_df))
    return repartition_by_read_size(splits_df, split_size).select(
        "path",
        "offset",
        split_content.alias("content"),
        "records_before",
        (col("offset") > col("header_size")).alias("repeats_header"),
    )


def _summarise_blocks(files_df: DataFrame, root: str, block_bytes: int) -> DataFrame:
    """Scan each line-aligned block for both initial quote states, `if_outside` and `if_inside`."""

    @arrow_udf("struct<start: bigint, lines: binary>")
    def read_aligned_blocks(
        paths: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        filesystem, base_path = resolve_filesystem(root)

        def read_block(path: str, start: int, end: int) -> dict:
            with io.BufferedReader(
                filesystem.open_input_file(f"{base_path}/{path}")
            ) as file:
                start, end = _find_next_line_start(file, start), _find_next_line_start(
                    file, end
                )
                file.seek(start)
                return {"start": start, "lines": file.read(end - start)}

        return pa.array(
            map(read_block, paths.to_pylist(), starts.to_pylist(), ends.to_pylist())
        )

    def scan_block(quote_prefix: str) -> Column:
        # Latin-1 has one byte per character, so string lengths can be used as byte offsets.
        text = concat(lit(quote_prefix), decode("block.lines", "ISO-8859-1"))
        first_record_length = nullif(
            length(regexp_extract(text, _FIRST_RECORD_PATTERN, 0)), lit(0)
        )
        return struct(
            text.rlike(_ENDS_INSIDE_QUOTES_PATTERN).cast("int").alias("ends_inside"),
            (col("block.start") + first_record_length - len(quote_prefix)).alias(
                "record_end"
            ),
        )

    starts = sequence(lit(0), col("size_bytes") - 1, lit(block_bytes))
    end = least(col("start") + block_bytes, "size_bytes")
    blocks_df = repartition_by_read_size(
        files_df.withColumn("start", explode(starts)), end - col("start")
    )
    return with_column_evaluated_once(
        blocks_df, "block", read_aligned_blocks("path", "start", end)
    ).select(
        *blocks_df.columns,
        (end == col("size_bytes")).alias("is_last"),
        scan_block("").alias("if_outside"),
        scan_block('"').alias("if_inside"),
    )


def _find_next_line_start(file: io.BufferedReader, position: int) -> int:
    return file.seek(position - 1) + len(file.readline()) if position else 0


def _split_at_record_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Split files at each block's first record boundary. A file's first boundary ends its header.

    A block preserves the quote state, toggles it, or resets it to a fixed value. Each block's
    initial state is therefore the parity of the toggles, counted from the last block to reset it.
    """
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    resets_state = col("if_outside.ends_inside") == col("if_inside.ends_inside")
    toggles_before_reset = F.max(when(resets_state, col("flips"))).over(
        preceding_window
    )
    starts_in_quotes = (col("flips") - coalesce(toggles_before_reset, lit(0))) % 2 == 1
    resolved_summary = when(starts_in_quotes, col("if_inside")).otherwise(
        col("if_outside")
    )
    split_offset = coalesce(
        resolved_summary["record_end"], when(col("is_last"), col("size_bytes"))
    )
    return (
        blocks_df.withColumn(
            "flips", F.sum("if_outside.ends_inside").over(preceding_window)
        )
        .withColumn("offset", split_offset)
        .filter(isnotnull("offset"))
        .dropDuplicates(["path", "offset"])
        .select(
            "path",
            F.min("offset").over(file_window).alias("header_size"),
            "offset",
            coalesce(lead("offset").over(file_window), "size_bytes").alias("end"),
        )
    )
