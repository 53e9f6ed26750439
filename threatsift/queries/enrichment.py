"""Enrichment queries that classify articles, images and web pages into result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    map_values,
    sort_array,
    timestamp_micros,
    transform_values,
    unix_micros,
)

from threatsift.functions.dates import MICROS_PER_DAY
from threatsift.operators.classify import Rules
from threatsift.operators.extract import Extractor, html_text
from threatsift.plans import enrichment, retention, taxonomy
from threatsift.plans.articles import (
    deduplicate_articles,
    ingest_news_files,
    with_hashes,
)
from threatsift.plans.images import get_latest_images, merge_images
from threatsift.plans.workflow import Warehouse
from threatsift.queries.archive import Archive
from threatsift.queries.shared_sql import (
    CLASSIFIED_SQL,
    DAYS_SQL,
    RULES_SQL,
    build_classification_sql,
)
from threatsift.session import run_concurrently
from threatsift.sources.deliveries import iter_deliveries
from threatsift.sources.storage import new_scratch_path
from threatsift.sources.tables import Table


def text_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the taxonomy and deduplicated articles, then classify every stored title."""
    archive = Archive(spark, data_dir)
    categories_table = Table.scratch(spark, "categories")
    text_table = Table.scratch(spark, "text", key=["row_hash"])
    results_table = Table.scratch(spark, "text_results", key=["row_hash"])
    run_concurrently(
        spark,
        lambda: taxonomy.load_taxonomy(archive.taxonomy_files, categories_table),
        lambda: text_table.overwrite(deduplicate_articles(archive.articles)),
    )
    enrichment.enrich_text(text_table, categories_table, results_table)
    return results_table.read()


TEXT_ENRICHMENT_SQL = (
    f"WITH {CLASSIFIED_SQL} SELECT title, category, row_hash FROM text_results"
)


def image_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the taxonomy and images, then classify every stored image by its OCR text."""
    archive = Archive(spark, data_dir)
    categories_table = Table.scratch(spark, "categories")
    images_table = Table.scratch(spark, "images", key=["filename"])
    image_text_table = Table.scratch(spark, "image_text", key=["filename"])
    results_table = Table.scratch(spark, "image_results", key=["filename"])
    unreadable_table = Table.scratch(spark, "unreadable_images")
    typeface, *_ = run_concurrently(
        spark,
        lambda: archive.typeface,
        lambda: taxonomy.load_taxonomy(archive.taxonomy_files, categories_table),
        lambda: merge_images(archive.image_files, images_table),
    )
    enrichment.transcribe_images(
        images_table, typeface.text, typeface.name, image_text_table
    )
    enrichment.enrich_images(
        image_text_table, categories_table, results_table, unreadable_table
    )
    return results_table.read()


def incremental_text_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally classify only the new articles in each delivery."""
    archive = Archive(spark, data_dir)
    results_table = Table.scratch(spark, "text_results", key=["row_hash"])
    for delivery in iter_deliveries(archive.articles):
        enrichment.enrich_new_articles(delivery.rows, archive.rules, results_table)
    return results_table.read().select("row_hash", "title", "category", "batch_no")


INCREMENTAL_TEXT_ENRICHMENT_SQL = f"""
WITH {CLASSIFIED_SQL} SELECT row_hash, title, category, batch_no FROM text_results
"""


def incremental_image_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally OCR and classify only the new or changed images in each delivery."""
    archive = Archive(spark, data_dir)
    results_table = Table.scratch(spark, "image_results", key=["filename"])
    extractor = archive.typeface.text
    for delivery in iter_deliveries(archive.image_files):
        enrichment.enrich_changed_images(
            delivery.rows, archive.rules, extractor, results_table
        )
    return results_table.read()


def daily_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh article counts by publication date and category as deliveries add late data."""
    archive = Archive(spark, data_dir)
    results_table = Table.scratch(spark, "text_results", key=["row_hash"])
    report_table = Table.scratch(spark, "daily_report", key=["day", "category"])
    enrichment.refresh_daily_report(
        archive.articles, archive.rules, results_table, report_table
    )
    return report_table.read()


DAILY_REPORT_REFRESH_SQL = f"""
WITH {CLASSIFIED_SQL}, {DAYS_SQL}
SELECT day, category, count(*) AS num_count, min(batch_no) AS first_batch,
    max(batch_no) AS last_batch, (count(DISTINCT batch_no) - 1)::INT AS revisions
FROM text_results JOIN days USING (date) GROUP BY day, category
"""


def results_reclassify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify results from the previous taxonomy version to the latest; return the changes."""
    archive = Archive(spark, data_dir)
    empty_version = taxonomy.TaxonomyVersion(0, 0, Rules())
    versions = taxonomy.collect_valid_versions(archive.taxonomy_files, newest=2)
    *_, previous, latest = [empty_version, empty_version, *versions]
    results_table = Table.scratch(spark, "text_results", key=["row_hash"])
    changes_table = Table.scratch(spark, "category_changes")
    baseline_df = enrichment.classify_titles(
        deduplicate_articles(archive.articles), previous.rules
    )
    results_table.overwrite(baseline_df.select("title", "category", "row_hash"))
    enrichment.reclassify(results_table, latest, changes_table)
    return changes_table.read().drop("version_no")


RESULTS_RECLASSIFY_SQL = f"""
WITH {CLASSIFIED_SQL},
previous AS (
    SELECT row_hash, arg_min(category, rule_rank) AS category
    FROM stored JOIN version_rules ON contains(lower(title), keyword)
    WHERE version_no = (
        SELECT max(version_no) FROM entries
        WHERE version_no < (SELECT max(version_no) FROM entries))
    GROUP BY row_hash)
SELECT row_hash, title, coalesce(p.category, 'Unknown') AS old_category, t.category AS new_category
FROM text_results t LEFT JOIN previous p USING (row_hash) WHERE old_category <> new_category
"""


def flagged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export flagged articles for moderators as JSON Lines, partitioned by category."""
    archive = Archive(spark, data_dir)
    export_table = Table.scratch(spark, "flagged_export", **enrichment.EXPORT_LAYOUT)
    enrichment.export_flagged(archive.articles, archive.rules, export_table)
    return export_table.read().drop("threat")


FLAGGED_EXPORT_SQL = f"""
WITH {CLASSIFIED_SQL}
SELECT row_hash, category, keyword, article_id, title, text, date
FROM text_results WHERE category <> 'Unknown'
"""


def image_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """OCR and classify a sample of 100 stored images before incurring the cost of a full run."""
    archive = Archive(spark, data_dir)
    return enrichment.classify_image_sample(
        archive.image_files, archive.rules, archive.typeface.text
    )


def image_tolerant_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match keywords in scans, allowing a single-character OCR error or a line break."""
    archive = Archive(spark, data_dir)
    latest_images_df = get_latest_images(archive.image_files)
    return enrichment.classify_images_fuzzy(
        latest_images_df, archive.rules, archive.typeface.text
    )


def image_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images whose category changed when a later delivery replaced them."""
    archive = Archive(spark, data_dir)
    return enrichment.category_changes(
        archive.image_files, archive.rules, archive.typeface.text
    )


def image_ocr_free_form(
    spark: SparkSession, data_dir: str, extractor: Extractor | None = None
) -> DataFrame:
    """Extract text from arbitrary images with a caller-supplied OCR engine and classify them.

    For example, pass `command_extractor(["tesseract", "stdin", "stdout"])`. Defaults to the
    built-in engine, which supports only PNG pages in the archive's typeface. The `reader`
    column records which engine was used.
    """
    archive = Archive(spark, data_dir)
    engine_label = lit("supplied engine" if extractor else "built-in PNG reader")
    extractor = extractor or archive.typeface.text
    classified_df = enrichment.recognise_images(
        archive.image_files, archive.rules, extractor
    )
    return classified_df.withColumn("reader", engine_label)


def mixed_header_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV deliveries with differing schemas into one text table and classify them."""
    archive = Archive(spark, data_dir)
    tables = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    taxonomy.load_taxonomy(archive.taxonomy_files, tables.categories)
    for delivery in iter_deliveries(archive.news_files):
        ingest_news_files(
            delivery.rows, tables.text, tables.text_quarantine, any_header=True
        )
    enrichment.enrich_text(tables.text, tables.categories, tables.text_results)
    kv_pairs = transform_values(
        "other_fields", lambda name, value: concat_ws("=", name, value)
    )
    return (
        tables.text.read()
        .join(tables.text_results.read().select("row_hash", "category"), "row_hash")
        .select(
            *("row_hash", "file_id", "title", "text", "subject", "date_hash"),
            sort_array(map_values(kv_pairs)).alias("other_fields"),
            "category",
        )
    )


def retention_purge(
    spark: SparkSession, data_dir: str, retention_days: int = 30
) -> DataFrame:
    """Load and classify all items, then purge benign items older than `retention_days`.

    Age is measured from an item's latest delivery to the latest delivery in the archive. Returns
    every item with a `purged` flag.
    """
    archive = Archive(spark, data_dir)
    tables = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    typeface, *_ = run_concurrently(
        spark,
        lambda: archive.typeface,
        lambda: taxonomy.load_taxonomy(archive.taxonomy_files, tables.categories),
        lambda: tables.text.overwrite(deduplicate_articles(archive.articles)),
        lambda: merge_images(archive.image_files, tables.images),
    )
    enrichment.enrich_text(tables.text, tables.categories, tables.text_results)
    enrichment.transcribe_images(
        tables.images, typeface.text, typeface.name, tables.image_text
    )
    enrichment.enrich_images(
        tables.image_text,
        tables.categories,
        tables.image_results,
        tables.unreadable_images,
    )
    articles_df = with_hashes(archive.articles)
    files_df = archive.image_files
    arrivals_df = articles_df.select("received_at").union(
        files_df.select("received_at")
    )
    latest_micros = arrivals_df.agg(F.max(unix_micros("received_at"))).first()[0] or 0
    cutoff = timestamp_micros(lit(latest_micros - retention_days * MICROS_PER_DAY))
    purge_log_table = Table.scratch(spark, "purged_items", key=retention.PURGE_LOG_KEY)
    text = retention.RetentionTarget(
        "Text", "row_hash", tables.text, tables.text_results, articles_df
    )
    images = retention.RetentionTarget(
        "Images", "filename", tables.images, tables.image_results, files_df
    )
    for target in (text, images):
        retention.purge_expired_items(target, cutoff, purge_log_table)
    retained_df = (
        text.inventory()
        .unionByName(images.inventory())
        .withColumn("purged", lit(False))
    )
    return retained_df.unionByName(
        purge_log_table.read().withColumn("purged", lit(True))
    )


def web_page_enrichment(
    spark: SparkSession, data_dir: str, extractor: Extractor = html_text
) -> DataFrame:
    """Classify saved web pages using the image pipeline with a different text extractor."""
    archive = Archive(spark, data_dir)
    files_df = archive.pages.withColumn("html", col("html").cast("binary"))
    pages_df = enrichment.classify_files(
        files_df, archive.rules, extractor, "html", long_text=True
    )
    return pages_df.select(
        "page_id", "url", length("text").alias("n_chars"), "category"
    )


WEB_PAGE_ENRICHMENT_SQL = f"""
WITH {RULES_SQL},
texts AS (SELECT page_id, url, regexp_replace(html, '<[^>]*>', ' ', 'g') AS text FROM pages)
SELECT page_id, url, length(text)::INT AS n_chars, category FROM {build_classification_sql("texts", "text")}
"""
