"""Load image files into tables and folders.

Each file is a row of `image_id` (arrival order), `batch_no`, `folder`, `filename` and `imagebytes`.
Empty and non-image files are stored like any other file.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    when,
)

from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.functions.hashing import content_hash
from threatsift.operators.merge import merge, stored
from threatsift.operators.png import bgr_pixels, image_shape
from threatsift.operators.ranking import first_per_key
from threatsift.operators.skew import skew_safe_join
from threatsift.session import cached, run_concurrently
from threatsift.sources.deliveries import (
    validate_filename,
    split_by_delivery,
    original_filename,
    delivery_sort_key,
    iter_deliveries,
)
from threatsift.sources.files import read_files, write_files
from threatsift.sources.storage import materialize
from threatsift.sources.tables import Table, require_non_null

log = logging.getLogger(__name__)

# Composite key that uniquely identifies a delivered file.
_FILE_KEY = ["batch_no", "image_id", "folder", "filename"]


def get_latest_images(files: DataFrame, key: str = "filename") -> DataFrame:
    """Return the latest file for each key, which is the one whose bytes a merge keeps."""
    return first_per_key(files, [key], [desc("batch_no"), desc("image_id")])


def fingerprint(content_col: str = "imagebytes") -> list[Column]:
    """Return the `size_bytes` and `content_hash` columns for a file."""
    return [
        octet_length(content_col).cast("bigint").alias("size_bytes"),
        content_hash(content_col).alias("content_hash"),
    ]


def origin() -> Column:
    return concat_ws("/", "folder", "filename")


def append_images(files: DataFrame, image_table: Table) -> int:
    """Append files to the image table without deduplicating. Fails on a null filename or content."""
    rows = files.select(*_FILE_KEY, "imagebytes")
    return image_table.append(require_non_null(rows, ["filename", "imagebytes"]))


def append_deliveries(files: DataFrame, image_table: Table) -> int:
    """Append each file exactly once, even if the load is interrupted and restarted.

    The table itself tracks which files are loaded, so a file added to an already loaded delivery
    is appended by the next load.
    """
    appended_count = 0
    for delivery in split_by_delivery(files):
        new_files = delivery.rows
        if image_table.exists():
            loaded_files = image_table.read().filter(
                col("batch_no") == delivery.batch_no
            )
            if not loaded_files.isEmpty():
                new_files = new_files.join(loaded_files, _FILE_KEY, "left_anti")
        appended_count += append_images(new_files, image_table)
    return appended_count


def compute_delivery_totals(images: DataFrame) -> DataFrame:
    """Count files, distinct names and bytes per delivery to reconcile with the sender's manifest."""
    return images.groupBy("batch_no").agg(
        count("*").alias("file_count"),
        count_distinct("filename").alias("distinct_names"),
        F.sum(octet_length("imagebytes")).alias("total_bytes"),
    )


def merge_images(files: DataFrame, image_table: Table) -> int:
    """Upsert one or more deliveries into the image table on `filename`.

    Existing rows keep their original `folder` and `first_batch`; later files replace only the
    content. Stored bytes are never read, so table size has little effect on cost. Downstream
    jobs detect changes by `content_hash` and by `load_no`, the load that last changed the content.
    """
    # Take the folder from the last file with this filename in its earliest delivery.
    insert_order = struct("batch_no", bitwise_not("image_id"))
    incoming = files.groupBy("filename").agg(
        max_by("imagebytes", struct("batch_no", "image_id")).alias("imagebytes"),
        min_by("folder", insert_order).alias("folder"),
        F.min("batch_no").alias("first_batch"),
    )
    incoming = incoming.withColumns(
        {
            "content_hash": content_hash("imagebytes"),
            "load_no": lit(image_table.snapshot().version),
        }
    )
    is_unchanged = col("content_hash") == stored("content_hash")
    update_exprs = {name: col(name) for name in ("imagebytes", "content_hash")}
    update_exprs["load_no"] = when(is_unchanged, stored("load_no")).otherwise(
        col("load_no")
    )
    return merge(image_table, incoming, update_exprs)


def drop_superseded_files(listing: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Drop listed files for which a newer file with the same name has already been loaded.

    This prevents a late-arriving delivery from overwriting newer scans.
    """
    filename = original_filename().alias("filename")
    latest_loaded = loaded_files.groupBy(filename).agg(
        F.max(delivery_sort_key()).alias("newest")
    )
    return (
        skew_safe_join(
            listing.select("*", filename),
            latest_loaded,
            ["filename"],
            salt_by="path",
            how="left",
        )
        .filter(isnull("newest") | (delivery_sort_key() >= col("newest")))
        .select(*listing.columns)
    )


def deduplicate_and_compact_images(image_table: Table) -> DataFrame:
    """Deduplicate an append-loaded table by filename and content, and compact its files.

    Returns the remaining rows with a `copies_removed` count. Readers see the old rows until the
    rewrite completes. Old files are then deleted where `Table.remove_superseded` allows it.
    """
    dedup_key = ["filename", "content_hash"]
    existing = image_table.read()
    hashed = existing.withColumn("content_hash", content_hash("imagebytes"))
    duplicate_counts = materialize(
        hashed.groupBy(dedup_key).agg((count("*") - 1).alias("copies_removed"))
    )
    deduplicated = first_per_key(hashed, dedup_key, ["batch_no", "image_id"])
    image_table.overwrite(deduplicated.select(*existing.columns))
    image_table.remove_superseded()
    return (
        image_table.read()
        .select("filename", *fingerprint())
        .join(duplicate_counts, dedup_key)
    )


def update_version_history(files: DataFrame, history_table: Table) -> None:
    """Maintain an SCD Type 2 history of file content, keyed by `filename` and `revision`.

    A version is valid from `from_batch` (inclusive) to `to_batch` (exclusive), which is null for
    the current version. Deliveries that are already recorded are skipped.
    """
    files = files.select("filename", "batch_no", "image_id", *fingerprint())
    null_batch = lit(None).cast("int")
    for delivery in iter_deliveries(files):
        incoming = get_latest_images(delivery.rows).select(
            "filename",
            struct(
                lit(1).alias("revision"),
                "content_hash",
                col("batch_no").alias("from_batch"),
                null_batch.alias("to_batch"),
            ).alias("new"),
        )
        history_table.create_if_missing(incoming.select("filename", "new.*").schema)
        current = (
            history_table.read()
            .filter(isnull("to_batch"))
            .select("filename", struct(*incoming.select("new.*").columns).alias("old"))
        )
        new_version = col("new").withField(
            "revision", coalesce(col("old.revision") + 1, lit(1))
        )
        expired_version = col("old").withField("to_batch", col("new.from_batch"))
        changes = (
            incoming.join(current, "filename", "left")
            .filter(~col("new.content_hash").eqNullSafe(col("old.content_hash")))
            .select(
                "filename", inline(array_compact(array(expired_version, new_version)))
            )
        )
        history_table.upsert(changes, delivery.receipt)


def merge_decoded(files: DataFrame, decoded_table: Table, quarantine: Table) -> None:
    """Decode images and upsert them on `origin`, replacing the whole row on a match.

    Unreadable files are quarantined and never replace existing rows. Decoded pixels are much
    larger than the files, so only the latest image per origin is decoded, after the shuffle.
    """
    files = files.select("image_id", "batch_no", origin().alias("origin"), "imagebytes")
    for delivery in iter_deliveries(files):
        with cached(
            with_column_evaluated_once(
                delivery.rows, "shape", image_shape("imagebytes")
            )
        ) as with_shape:
            unreadable = with_shape.filter(isnull("shape")).drop("shape")
            latest_images = get_latest_images(
                with_shape.filter(isnotnull("shape")), "origin"
            )
            decoded = with_column_evaluated_once(
                latest_images, "pixels", bgr_pixels("imagebytes")
            ).select(
                "origin",
                "image_id",
                "batch_no",
                "shape.*",
                "pixels",
                content_hash("pixels").alias("pixel_hash"),
            )
            run_concurrently(
                files.sparkSession,
                partial(quarantine.append, unreadable, delivery.receipt),
                partial(decoded_table.upsert, decoded, delivery.receipt),
            )


def copy_images_to_landing(files: DataFrame, landing_folder: str) -> int:
    """Copy files from multiple folders into one flat folder and return the number copied.

    Only the earliest file for each filename is copied. Existing files are not overwritten.
    """
    files_to_copy = first_per_key(files, ["filename"], ["batch_no", "image_id"]).select(
        validate_filename("filename").alias("path"), col("imagebytes").alias("content")
    )
    copied_count = write_files(files_to_copy, landing_folder)
    log.info("gathered %d files into %s", copied_count, landing_folder)
    return copied_count


def describe_landing_files(files: DataFrame, landing_folder: str) -> DataFrame:
    """Return each landing file's source, fingerprint and count of `skipped` duplicate filenames.

    Files are read by name, because listing a flat folder can't be parallelized across tasks.
    """
    size_bytes = octet_length("imagebytes").alias("size_bytes")
    sources = files.groupBy(col("filename").alias("path")).agg(
        F.min(struct("batch_no", "image_id", "folder", size_bytes)).alias("first"),
        (count("*") - 1).alias("skipped"),
    )
    landing_files = read_files(
        materialize(sources.select("path", "first.*", "skipped")), landing_folder
    )
    return landing_files.select(
        col("path").alias("filename"),
        "image_id",
        "folder",
        *fingerprint("content"),
        "skipped"
    )
