"""Data quality checks for images: corrupt files, dimensions, scan quality and duplicate content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    min_by,
    octet_length,
    substring,
    try_divide,
    when,
)

from threatsift.functions.constants import typed_literal
from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.operators.ocr import Typeface
from threatsift.operators.png import SIGNATURE, image_shape
from threatsift.operators.skew import repartition_if_small
from threatsift.plans.images import fingerprint, origin
from threatsift.session import cached
from threatsift.sources.tables import Table

# Maps channel count to Spark's image mode (OpenCV's CV_8UC1, CV_8UC3 and CV_8UC4).
_MODES = {1: 0, 3: 16, 4: 24}
_UNREADABLE = -1


def describe_images(files: DataFrame) -> DataFrame:
    """Return each file's origin with its dimensions, channels and mode (all -1 if unreadable)."""
    with_shape = with_column_evaluated_once(
        repartition_if_small(files), "shape", image_shape("imagebytes")
    )
    modes = typed_literal([_MODES.get(channels) for channels in range(5)], "array<int>")
    metadata_cols = {
        name: col(f"shape.{name}") for name in ("height", "width", "n_channels")
    }
    metadata_cols["mode"] = get(modes, col("shape.n_channels"))
    return with_shape.select(
        "image_id",
        origin().alias("origin"),
        *[
            coalesce(value, lit(_UNREADABLE)).alias(name)
            for name, value in metadata_cols.items()
        ],
    )


def validate_images(files: DataFrame, accepted: Table, quarantine: Table) -> DataFrame:
    """Write valid files to `accepted` and invalid files to `quarantine`, overwriting both.

    Returns each file's `status` ('ok', 'empty', 'not_png' or 'damaged') and a `misnamed` flag,
    set when the file has either a PNG signature or a PNG extension, but not both.
    """
    has_png_signature = substring("imagebytes", 1, len(SIGNATURE)) == lit(SIGNATURE)
    status = (
        when(octet_length("imagebytes") == 0, "empty")
        .when(~has_png_signature, "not_png")
        .when(isnull(image_shape("imagebytes")), "damaged")
        .otherwise("ok")
    )
    validated = with_column_evaluated_once(
        repartition_if_small(files), "status", status
    ).withColumn("misnamed", has_png_signature != col("filename").rlike(r"(?i)\.png\z"))
    with cached(validated):
        accepted.overwrite(validated.filter(col("status") == "ok"))
        quarantine.overwrite(validated.filter(col("status") != "ok"))
    all_files = accepted.read().unionByName(quarantine.read())
    return all_files.select("image_id", "filename", "status", "misnamed")


def measure_scan_quality(files: DataFrame, typeface: Typeface) -> DataFrame:
    """Compute OCR quality metrics per source folder to identify folders that need rescanning."""
    pages = with_column_evaluated_once(
        repartition_if_small(files), "page", typeface.read("imagebytes")
    )

    def sum_metric(metric: str):
        return coalesce(F.sum(f"page.{metric}"), lit(0))

    return pages.groupBy("folder").agg(
        count("*").alias("file_count"),
        count_if(isnull("page")).alias("unreadable"),
        count_if(col("page.text") == "").alias("blank_pages"),
        sum_metric("cells").alias("cells"),
        sum_metric("inexact_cells").alias("inexact_cells"),
        try_divide(sum_metric("distance"), sum_metric("cells")).alias("mean_distance"),
    )


def find_duplicate_content(files: DataFrame) -> DataFrame:
    """Find identical content under different filenames, which a merge on `filename` misses."""
    return (
        files.select("image_id", "filename", *fingerprint())
        .filter(col("size_bytes") > 0)
        .groupBy("content_hash", "size_bytes")
        .agg(
            count("*").alias("file_count"),
            count_distinct("filename").alias("name_count"),
            min_by("filename", "image_id").alias("first_filename"),
        )
        .filter(col("name_count") > 1)
        .withColumn("spare_bytes", col("size_bytes") * (col("file_count") - 1))
        .drop("size_bytes")
    )
