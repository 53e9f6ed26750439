"""Ingestion, OCR and data quality queries for image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threatsift.operators.extract import with_text
from threatsift.operators.skew import repartition_if_small
from threatsift.plans import image_quality, images
from threatsift.queries.archive import Archive
from threatsift.sources import deliveries
from threatsift.sources.files import list_files
from threatsift.sources.storage import new_scratch_path
from threatsift.sources.tables import Table

_SIZE_AND_HASH_SQL = (
    "octet_length(imagebytes) AS size_bytes, sha256(imagebytes) AS content_hash"
)


def image_folder_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all source folders into one landing directory, keeping the first file per name."""
    files_df = Archive(spark, data_dir).image_files
    landing_dir = new_scratch_path(spark, "landing")
    images.copy_images_to_landing(files_df, landing_dir)
    return images.describe_landing_files(files_df, landing_dir)


IMAGE_FOLDER_GATHER_SQL = f"""
SELECT filename, image_id, folder, {_SIZE_AND_HASH_SQL},
    count(*) OVER (PARTITION BY filename) - 1 AS skipped
FROM image_files
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY batch_no, image_id) = 1
"""


def image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery's files to the image table without deduplication."""
    input_dir = new_scratch_path(spark, "deliveries")
    images_table = Table.scratch(spark, "images")
    deliveries.unpack_images(Archive(spark, data_dir).image_files, input_dir)
    images.append_deliveries(
        deliveries.read_images(list_files(spark, input_dir), input_dir), images_table
    )
    return images_table.read().select("filename", *images.fingerprint())


IMAGE_INGEST_SQL = f"SELECT filename, {_SIZE_AND_HASH_SQL} FROM image_files"


def image_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery into the image table by filename, updating existing files' bytes."""
    images_table = Table.scratch(spark, "images", key=["filename"])
    for delivery in deliveries.iter_deliveries(Archive(spark, data_dir).image_files):
        images.merge_images(delivery.rows, images_table)
    return images_table.read().select(
        "filename", "folder", "first_batch", *images.fingerprint()
    )


IMAGE_UPSERT_SQL = f"""
SELECT filename, folder, first_batch, {_SIZE_AND_HASH_SQL}
FROM (
    SELECT filename, first(folder ORDER BY batch_no, image_id DESC) AS folder,
        min(batch_no) AS first_batch, last(imagebytes ORDER BY batch_no, image_id) AS imagebytes
    FROM image_files GROUP BY filename)
"""


def image_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 content history per filename, with each version's valid batch range."""
    history_table = Table.scratch(spark, "image_history", key=["filename", "revision"])
    images.update_version_history(Archive(spark, data_dir).image_files, history_table)
    return history_table.read()


IMAGE_VERSION_HISTORY_SQL = """
WITH delivered AS (
    SELECT filename, batch_no, arg_max(sha256(imagebytes), image_id) AS content_hash
    FROM image_files GROUP BY ALL),
changes AS (
    SELECT * FROM delivered
    QUALIFY content_hash IS DISTINCT FROM lag(content_hash) OVER (
        PARTITION BY filename ORDER BY batch_no))
SELECT filename, (row_number() OVER in_order)::INT AS revision, content_hash,
    batch_no AS from_batch, lead(batch_no) OVER in_order AS to_batch
FROM changes WINDOW in_order AS (PARTITION BY filename ORDER BY batch_no)
"""


def decoded_image_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert decoded images by origin, replacing the entire row on a match."""
    decoded_table = Table.scratch(spark, "decoded_images", key=["origin"])
    quarantine_table = Table.scratch(spark, "image_quarantine")
    images.merge_decoded(
        Archive(spark, data_dir).image_files, decoded_table, quarantine_table
    )
    return decoded_table.read().drop("pixels")


def image_ocr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OCR text of every delivered image, or null for unreadable files."""
    archive = Archive(spark, data_dir)
    ocr_df = with_text(
        repartition_if_small(archive.image_files), "imagebytes", archive.typeface.text
    )
    return ocr_df.select("image_id", "filename", col("text").alias("ocr_text"))


def image_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered image's origin, size, channels and pixel mode."""
    return image_quality.describe_images(Archive(spark, data_dir).image_files)


def image_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered images, quarantining empty, unsupported or corrupt files."""
    valid_table = Table.scratch(spark, "accepted_images")
    quarantine_table = Table.scratch(spark, "image_quarantine")
    return image_quality.validate_images(
        Archive(spark, data_dir).image_files, valid_table, quarantine_table
    )


def image_scan_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure OCR scan quality per source folder."""
    archive = Archive(spark, data_dir)
    return image_quality.measure_scan_quality(archive.image_files, archive.typeface)


def image_duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical files delivered under different names and report the redundant bytes."""
    return image_quality.find_duplicate_content(Archive(spark, data_dir).image_files)


IMAGE_DUPLICATE_CONTENT_SQL = """
SELECT sha256(imagebytes) AS content_hash, count(*) AS file_count,
    count(DISTINCT filename) AS name_count, arg_min(filename, image_id) AS first_filename,
    octet_length(imagebytes) * (count(*) - 1) AS spare_bytes
FROM image_files WHERE octet_length(imagebytes) > 0
GROUP BY imagebytes HAVING name_count > 1
"""
