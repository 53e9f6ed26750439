"""Quality checks and schema drift handling for delivered CSV files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    posexplode,
    unhex,
    when,
)

from threatsift.functions.hashing import row_hash
from threatsift.schemas import ARTICLE_FIELDS
from threatsift.sources import csv
from threatsift.sources.storage import materialize
from threatsift.sources.tables import Table

_INTEGER_PATTERN = r"^[+-]?+\d++\z"
_DECIMAL_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_BOOLEAN_PATTERN = r"^(?i:true|false)\z"


def audit_files(files: DataFrame, quarantine: Table) -> DataFrame:
    """Return the header status and counts of malformed and multiline records for each file.

    Overwrites `quarantine` with the malformed records, their source file and rejection reason.
    """
    status = (
        when(col("header").isNull(), "empty")
        .when(csv.has_header(ARTICLE_FIELDS), "ok")
        .otherwise("other_header")
    )
    reason = when(~csv.is_header(), col("problem"))
    audited = materialize(
        csv.read_records(files.select("file_id", "filename", "content")).select(
            "file_id",
            "filename",
            "record_no",
            reason.alias("reason"),
            when(reason.isNotNull(), col("record")).alias("record"),
            status.alias("status"),
            (csv.is_valid_record() & col("record").contains("\n")).alias("multiline"),
        )
    )
    quarantine.overwrite(audited.dropna(subset="reason").drop("status", "multiline"))
    return audited.groupBy("file_id", "status").agg(
        count_if(~csv.is_header()).alias("record_count"),
        count("reason").alias("bad_records"),
        count_if("multiline").alias("multiline_records"),
    )


def reconcile_load(files: DataFrame) -> DataFrame:
    """Count the records a load rejects, drops as duplicates and stores for each delivery."""
    has_expected_header = csv.has_header(ARTICLE_FIELDS)
    record_hash = when(
        has_expected_header & csv.is_valid_record(), unhex(row_hash("fields"))
    )
    batch_counts = (
        csv.read_records(files.select("batch_no", "content"))
        .groupBy("batch_no", record_hash.alias("content"))
        .agg(
            count_if(csv.is_header()).alias("files"),
            count_if(csv.is_header() & ~has_expected_header).alias("refused_files"),
            count_if(~csv.is_header()).alias("records"),
        )
    )
    # Duplicates cannot skew this window: each content hash has only one row per delivery.
    is_first = col("batch_no") == F.min("batch_no").over(Window.partitionBy("content"))
    outcome_cols = {
        "refused": when(isnull("content"), col("records")).otherwise(0),
        "stored": (isnotnull("content") & is_first).cast("int"),
    }
    return (
        batch_counts.withColumns(outcome_cols)
        .groupBy("batch_no")
        .agg(
            F.sum("files").alias("file_count"),
            F.sum("refused_files").alias("refused_files"),
            F.sum("records").alias("record_count"),
            F.sum("refused").alias("refused_records"),
            F.sum(col("records") - col("refused") - col("stored")).alias("duplicates"),
            F.sum("stored").alias("stored"),
        )
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all valid records, for each file and column."""
    records = csv.read_records(files.select("file_id", "content"))
    # Keep the header row as a null placeholder so that columns with no values still appear.
    value = when(csv.is_valid_record(), get("fields", col("index")))
    cells = (
        records.filter(csv.is_header() | csv.is_valid_record())
        .select("*", posexplode("header").alias("index", "column_name"))
        .withColumns({"column_pos": col("index") + 1, "value": value})
    )
    value = col("value")
    type_checks = {
        "int": _parse_integer(value).between(-(2**31), 2**31 - 1),
        "bigint": _parse_integer(value).isNotNull(),
        "double": value.rlike(_DECIMAL_PATTERN),
        "boolean": value.rlike(_BOOLEAN_PATTERN),
    }
    inferred_type = when(count(value) == 0, "string")
    for type_name, matches_type in type_checks.items():
        inferred_type = inferred_type.when(
            count_if(matches_type) == count(value), type_name
        )
    return cells.groupBy("file_id", "column_pos", "column_name").agg(
        count(value).alias("non_null"),
        inferred_type.otherwise("string").alias("inferred_type"),
    )


def conform_records(files: DataFrame) -> DataFrame:
    """Conform valid records from files with any header to one schema, matching columns by name.

    Missing columns and non-integer `views` values become null. The row hash covers all fields
    in source order, including dropped columns.
    """
    records = csv.read_records(files.select("file_id", "content"))
    return records.filter(csv.is_valid_record()).select(
        "file_id",
        row_hash("fields").alias("row_hash"),
        *[
            csv.get_field_by_name(name).alias(name)
            for name in ("title", "text", "date")
        ],
        _parse_integer(csv.get_field_by_name("views")).alias("views"),
    )


def _parse_integer(value: Column) -> Column:
    return when(value.rlike(_INTEGER_PATTERN), value.try_cast("bigint"))
