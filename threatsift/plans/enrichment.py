"""Classify stored articles and images into the result tables, by full refresh or incrementally."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    lower,
    regexp_replace,
    when,
)

from threatsift.functions.dates import publication_day
from threatsift.functions.hashing import content_hash
from threatsift.operators.classify import (
    Rules,
    classify,
    classify_tolerantly,
    is_flagged,
)
from threatsift.operators.extract import Extractor, with_text
from threatsift.operators.merge import (
    merge,
    filter_new_or_changed_rows,
    filter_new_rows,
    stored,
)
from threatsift.operators.ranking import first_per_key
from threatsift.operators.skew import (
    broadcast_if_small,
    skew_safe_join,
    repartition_if_small,
)
from threatsift.plans.articles import ARRIVAL_ORDER, deduplicate_articles, with_hashes
from threatsift.plans.images import get_latest_images
from threatsift.plans.taxonomy import TaxonomyVersion, collect_rules
from threatsift.session import cached, run_concurrently
from threatsift.sources.deliveries import iter_deliveries
from threatsift.sources.storage import materialize
from threatsift.sources.tables import REPLACES, Table

log = logging.getLogger(__name__)

# Partition by a copy of the category so that `category` itself stays in each JSON record.
EXPORT_LAYOUT = {"partition_by": ["threat"], "file_format": "json"}


def classify_titles(articles: DataFrame, rules: Rules) -> DataFrame:
    """Add the `keyword` and `category` of each article's title."""
    return classify(articles, "title", rules)


def classify_files(
    files: DataFrame,
    rules: Rules,
    extractor: Extractor,
    content_col: str = "imagebytes",
    long_text: bool = False,
) -> DataFrame:
    """Replace each file's bytes with its extracted `text`, `keyword` and `category`.

    Unreadable files get null text and the category 'Unknown'. The filename is not used.
    """
    return classify(with_text(files, content_col, extractor), "text", rules, long_text)


def enrich_text(text: Table, categories: Table, results: Table) -> int:
    """Classify every stored title and overwrite the text results."""
    classified = classify_titles(text.read(), collect_rules(categories.read()))
    written_count = results.overwrite(
        classified.select("title", "category", "row_hash")
    )
    results.remove_superseded()
    return written_count


def transcribe_images(
    images: Table, extractor: Extractor, extractor_name: str, transcripts: Table
) -> int:
    """Extract and store each image's `text` (null if unreadable) and return the number processed.

    Extraction costs far more than classification, so files already transcribed with the same
    filename and content hash are skipped. Changing `extractor_name` reprocesses all files.
    """
    files = images.read()
    join_keys = ["filename", "content_hash"]
    processed = (
        transcripts.read().filter(col("reader") == extractor_name)
        if transcripts.exists()
        else None
    )
    is_first_run = processed is None or processed.isEmpty()
    if not is_first_run:
        pending = materialize(
            files.join(processed, join_keys, "left_anti").select("filename", "load_no")
        )
        if (min_load_no := pending.agg(F.min("load_no")).first()[0]) is None:
            return 0
        # Filtering on `load_no` lets the scan skip the image bytes of all earlier loads.
        filenames = broadcast_if_small(pending.select("filename"))
        files = images.read(only_keys=filenames).filter(col("load_no") >= min_load_no)
    pages = with_text(
        repartition_if_small(files.select(*join_keys, "imagebytes")),
        "imagebytes",
        extractor,
    )
    pages = pages.withColumn("reader", lit(extractor_name))
    return transcripts.overwrite(pages) if is_first_run else transcripts.upsert(pages)


def enrich_images(
    transcripts: Table, categories: Table, results: Table, unreadable: Table
) -> tuple[int, int]:
    """Classify the text of every stored image and overwrite `results` and `unreadable`.

    Returns the row counts of the two tables.
    """
    pages = transcripts.read()
    classified = classify(
        pages, "text", collect_rules(categories.read()), long_text=True
    )
    is_empty = col("content_hash") == content_hash(lit(""))
    reason = when(is_empty, "empty_file").otherwise("refused_by_reader").alias("reason")
    written_count, unreadable_count = run_concurrently(
        transcripts.spark,
        lambda: results.overwrite(classified.select("filename", "category")),
        lambda: unreadable.overwrite(
            pages.filter(isnull("text")).select("filename", reason)
        ),
    )
    results.remove_superseded()
    log.info("%d stored images are unreadable", unreadable_count)
    return written_count, unreadable_count


def enrich_new_articles(delivery: DataFrame, rules: Rules, results: Table) -> int:
    """Classify and append only the articles whose content is not yet in `results`."""
    incoming = deduplicate_articles(delivery).select(
        "row_hash", "title", "date", "batch_no"
    )
    classified = classify_titles(filter_new_rows(results, incoming), rules)
    return results.append(classified.drop("keyword"))


def enrich_changed_images(
    delivery: DataFrame, rules: Rules, extractor: Extractor, results: Table
) -> int:
    """Extract and classify text only for new or changed files, and upsert the results."""
    incoming = get_latest_images(delivery).select(
        "filename",
        content_hash("imagebytes").alias("content_hash"),
        col("batch_no").alias("changed_batch"),
        "imagebytes",
    )
    is_changed = (col("content_hash") != stored("content_hash")) & (
        col("changed_batch") >= stored("changed_batch")
    )
    classified = classify_files(
        filter_new_or_changed_rows(results, incoming, is_changed), rules, extractor
    )
    return results.upsert(
        classified.select(
            "filename", "content_hash", "category", "changed_batch", REPLACES
        )
    )


def refresh_daily_report(
    articles: DataFrame, rules: Rules, results: Table, report: Table
) -> None:
    """Update article counts by publication `day` and `category`, one delivery at a time.

    Late-arriving articles update their day regardless of age, and no other rows are rewritten.
    Each delivery's receipt acts as an idempotency key, so replays are not double-counted.
    """
    update_exprs = {
        "num_count": stored("num_count") + col("num_count"),
        "first_batch": least(stored("first_batch"), "first_batch"),
        "last_batch": greatest(stored("last_batch"), "last_batch"),
        "revisions": stored("revisions") + 1,
    }
    for delivery in iter_deliveries(articles):
        enrich_new_articles(delivery.rows, rules, results)
        batch_counts = (
            results.read()
            .filter(col("batch_no") == delivery.batch_no)
            .groupBy(publication_day("date").alias("day"), "category")
            .agg(
                count("*").alias("num_count"),
                F.min("batch_no").alias("first_batch"),
                F.max("batch_no").alias("last_batch"),
                lit(0).alias("revisions"),
            )
        )
        merge(report, batch_counts.dropna(subset="day"), update_exprs, delivery.receipt)


def reclassify(results: Table, version: TaxonomyVersion, change_log: Table) -> int:
    """Reclassify stored text results with a taxonomy version and return the changed row count.

    Only changed rows are written. They are appended to the change log first, so a job interrupted
    between the two writes can resume without losing them.
    """
    receipt = ("taxonomy version", version.number)
    existing = results.read().withColumnRenamed("category", "old_category")
    changed = (
        classify_titles(existing, version.rules)
        .filter(col("category") != col("old_category"))
        .drop("keyword")
    )
    with cached(changed):
        change_records = changed.select(
            "row_hash",
            "title",
            "old_category",
            col("category").alias("new_category"),
            lit(version.number).cast("bigint").alias("version_no"),
        )
        change_log.append(change_records, receipt)
        return results.upsert(changed.drop("old_category"))


def export_flagged(articles: DataFrame, rules: Rules, export: Table) -> str | None:
    """Overwrite the moderation export with flagged articles as JSON Lines, partitioned by category.

    Returns the parent directory of the partitions, or None if nothing is flagged. Files from
    earlier exports are deleted if this process wrote them, and logged in a warning otherwise.
    """
    # Benign articles still take part in deduplication, but their text is nulled out first.
    classified = classify_titles(with_hashes(articles), rules)
    pruned = classified.withColumn("text", when(is_flagged(), col("text")))
    flagged = first_per_key(pruned, ["row_hash"], ARRIVAL_ORDER).filter(is_flagged())
    records = flagged.select(
        "row_hash", "category", "keyword", "article_id", "title", "text", "date"
    )
    export.overwrite(records.withColumn("threat", col("category")))
    if outdated := export.remove_superseded():
        log.warning(
            "exports of earlier runs are outdated and can go: %s", ", ".join(outdated)
        )
    return next(
        (export.part_folder(part.name) for part in export.snapshot().parts), None
    )


def classify_image_sample(
    files: DataFrame, rules: Rules, extractor: Extractor, size: int = 100
) -> DataFrame:
    """Classify the first `size` images by filename, for testing rules or an OCR engine."""
    filenames = files.select("filename").distinct().orderBy("filename").limit(size)
    sample = get_latest_images(
        files.join(broadcast(filenames), "filename", "left_semi")
    )
    return classify_files(sample, rules, extractor).select(
        "filename", col("text").alias("ocr_text"), "category"
    )


def classify_images_fuzzy(
    images: DataFrame, rules: Rules, extractor: Extractor
) -> DataFrame:
    """Classify scans by fuzzy match, allowing one wrong character or a line break in a keyword."""
    normalised_text = regexp_replace(lower("text"), "[ \n]+", " ")
    pages = with_text(images, "imagebytes", extractor).withColumn(
        "text", normalised_text
    )
    is_fuzzy_match = ~col("text").contains(col("keyword"))
    return classify_tolerantly(pages, "text", rules).select(
        "filename",
        "keyword",
        "category",
        is_fuzzy_match.cast("int").alias("mismatches"),
    )


def category_changes(files: DataFrame, rules: Rules, extractor: Extractor) -> DataFrame:
    """Find deliveries that replaced a stored image with one of a different category.

    The results hold only the latest file per filename, so overwritten threats don't appear there.
    Text is extracted only for filenames that occur in more than one delivery.
    """
    redelivered = materialize(
        files.groupBy("filename")
        .agg((F.min("batch_no") < F.max("batch_no")).alias("again"))
        .filter("again")
    )
    latest_per_batch = files.groupBy("filename", "batch_no").agg(
        F.max("image_id").alias("image_id")
    )
    candidate_ids = materialize(
        latest_per_batch.join(redelivered, "filename", "left_semi").select("image_id")
    )
    candidates = files.join(broadcast_if_small(candidate_ids), "image_id", "left_semi")
    # Duplicates cannot skew this window: each filename has only one row per delivery.
    previous_category = lag("category").over(
        Window.partitionBy("filename").orderBy("batch_no")
    )
    return (
        classify_files(candidates, rules, extractor)
        .select(
            "filename",
            "batch_no",
            "image_id",
            previous_category.alias("old_category"),
            col("category").alias("new_category"),
        )
        .filter(col("old_category") != col("new_category"))
    )


def recognise_images(files: DataFrame, rules: Rules, extractor: Extractor) -> DataFrame:
    """Return every file's text and category, running the expensive OCR once per content hash."""
    files = files.withColumn("content_hash", content_hash("imagebytes"))
    deduplicated = first_per_key(files, ["content_hash"], ["image_id"])
    classified = materialize(
        classify_files(
            deduplicated.select("content_hash", "imagebytes"), rules, extractor
        )
    )
    file_metadata = files.select("image_id", "filename", "content_hash")
    return skew_safe_join(
        file_metadata, classified, ["content_hash"], salt_by="image_id"
    ).select(
        "image_id",
        "filename",
        isnotnull("text").alias("readable"),
        "text",
        "keyword",
        "category",
    )
