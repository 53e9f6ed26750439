"""The whole run, from delivered files to logged reports.

input folder                 output folder
  taxonomy/  JSON files        category_table, refused_taxonomies
  news/      CSV files         loaded_news, text, text_quarantine, text_results
  images/    scanned pages     loaded_images, images, image_text, image_results
  typeface/  glyphs, Parquet   unreadable_images, ratio_report, daily_report, latest_report
                               logs/, run_log/, runs/
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threatsift import schemas
from threatsift.functions.constants import create_literal_df
from threatsift.operators.extract import Extractor
from threatsift.operators.merge import filter_new_rows
from threatsift.operators.ocr import Typeface
from threatsift.plans import reports
from threatsift.plans.articles import QUARANTINE_KEY, TEXT_LAYOUT, ingest_news_files
from threatsift.plans.enrichment import enrich_images, enrich_text, transcribe_images
from threatsift.plans.images import merge_images, drop_superseded_files
from threatsift.plans.run_log import RunLog, StageCounts
from threatsift.plans.taxonomy import list_categories, load_taxonomy
from threatsift.session import run_concurrently
from threatsift.sources import deliveries
from threatsift.sources.files import list_files
from threatsift.sources.storage import Location
from threatsift.sources.tables import Table

log = logging.getLogger(__name__)

STAGES = ("taxonomy", "ingest", "enrich", "report")
MAX_LOGGED_ROWS = 20

# A file is read again only if one of these has changed.
_FILE_KEY = ("path", "size_bytes", "modified_ns")


class Warehouse:
    """The tables in one output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        def table(name: str, **layout) -> Table:
            self._tables[name] = Table(spark, f"{folder}/{name}", **layout)
            return self._tables[name]

        self._tables: dict[str, Table] = {}
        self.folder = Location(spark, folder)
        self.run_log = RunLog(spark, f"{folder}/run_log")
        self.categories = table("category_table")
        self.refused_taxonomies = table("refused_taxonomies")
        self.loaded_news = table("loaded_news", key=_FILE_KEY)
        self.text = table("text", **TEXT_LAYOUT)
        self.text_quarantine = table("text_quarantine", key=QUARANTINE_KEY)
        self.text_results = table("text_results", key=["row_hash"])
        self.loaded_images = table("loaded_images", key=_FILE_KEY)
        self.images = table("images", key=["filename"])
        self.image_text = table("image_text", key=["filename"])
        self.unreadable_images = table("unreadable_images")
        self.image_results = table("image_results", key=["filename"])
        self.reports = {
            name: table(f"{name}_report") for name in ("ratio", "daily", "latest")
        }

    def existing(self) -> dict[str, Table]:
        """The tables that runs have written so far, by the name of their folder."""
        return {name: table for name, table in self._tables.items() if table.exists()}

    def register_views(self) -> None:
        """Make the existing tables and the run log available to SQL."""
        if self.run_log.exists():
            self.run_log.read().createOrReplaceTempView("run_log")
        for name, table in self.existing().items():
            table.read().createOrReplaceTempView(name)

    def items(self, keep: Sequence[str] = ()) -> DataFrame:
        return reports.union_text_and_images(
            self.text_results.read(), self.image_results.read(), keep
        )


def run_reports(spark: SparkSession, table_folder: str) -> DataFrame:
    """Produce the three reports from the result tables, and return their rows as one list.

    The reports are stored beside the results, and the first rows of each go to a new file in
    `logs/`. The results stay available to SQL as `text_results` and `image_results`.
    """
    warehouse = Warehouse(spark, table_folder)
    text = warehouse.text_results.read()
    images = warehouse.image_results.read()
    text.createOrReplaceTempView("text_results")
    images.createOrReplaceTempView("image_results")
    items = reports.union_text_and_images(text, images)

    def produce(name: str, report: DataFrame, order: list) -> str:
        table = warehouse.reports[name]
        table.overwrite(report)
        first_rows = table.read().orderBy(order).limit(MAX_LOGGED_ROWS).collect()
        lines = [report.columns, *(map(repr, row) for row in first_rows)]
        return f"== {name} ==\n" + "".join("\t".join(line) + "\n" for line in lines)

    by_name = ["source", "category"]
    sections = run_concurrently(
        spark,
        partial(produce, "ratio", reports.category_ratio(items), by_name),
        partial(
            produce, "daily", reports.daily_counts(items), reports.daily_report_order()
        ),
        partial(produce, "latest", reports.latest_per_category(items), by_name),
    )
    log_file = (
        warehouse.folder / f"logs/reports-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.log"
    )
    log_file.write_text("\n".join(sections))
    log.info("reports, also in %s:\n%s", log_file, "\n".join(sections))
    return reports.union_reports(
        **{name: t.read() for name, t in warehouse.reports.items()}
    )


class Workflow:
    """The four stages over one input and one output folder.

    `extractor` reads the images. By default that is the built-in reader, with the typeface in
    the input folder. Give an extractor of your own a `reader` name, and later runs under that name
    keep the texts that it has read. With `any_header`, news files may have any columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        extractor: Extractor | None = None,
        reader: str | None = None,
        any_header: bool = False,
    ):
        self.spark = spark
        self.input_folder = input_folder
        self.warehouse = Warehouse(spark, output_folder)
        self._any_header = any_header
        self._extractor = extractor
        self._reader = reader or f"unnamed {uuid.uuid4().hex}"

    def run(
        self, run_id: str | None = None, stages: Sequence[str] = STAGES
    ) -> list[str]:
        """Run the given stages in their order, and return the names of the steps that ran.

        An error stops the run. Each finished step is recorded under `run_id`, so running again
        with the same id does only what is left. A new run loads only new or changed files. What
        every step did, or why it failed, is added to the run log.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(
                f"unknown stages {sorted(unknown)}; there are {list(STAGES)}"
            )
        progress = self.warehouse.folder / f"runs/{run_id or uuid.uuid4().hex}"
        run_no = self.warehouse.run_log.next_run_no()
        # Each stage's steps, by their names in the run log.
        steps = {
            "taxonomy": {"taxonomy": self.load_taxonomy},
            "ingest": {"text": self.ingest_text, "images": self.ingest_images},
            "enrich": {
                "text_results": self.enrich_text,
                "image_results": self.enrich_images,
            },
            "report": {"reports": self.report},
        }

        def finish(name: str, step: Callable[[], StageCounts]) -> str:
            self.warehouse.run_log.record(run_no, name, step)
            (progress / step.__name__).write_text(datetime.now(UTC).isoformat())
            log.info("finished %s", step.__name__)
            return step.__name__

        ran = []
        for stage in (stage for stage in STAGES if stage in stages):
            pending = [
                partial(finish, name, step)
                for name, step in steps[stage].items()
                if not (progress / step.__name__).exists()
            ]
            ran += run_concurrently(self.spark, *pending)
        return ran

    def load_taxonomy(self) -> StageCounts:
        tables = self.warehouse
        files = deliveries.read_taxonomies(self.spark, f"{self.input_folder}/taxonomy")
        problems = load_taxonomy(files, tables.categories)
        refused = [
            {"version_no": number, "reason": why} for number, why in problems.items()
        ]
        schema = "version_no bigint, reason string"
        return StageCounts(
            rows_read=files.count(),
            rows_refused=tables.refused_taxonomies.overwrite(
                create_literal_df(self.spark, refused, schema)
            ),
            rows_written=list_categories(tables.categories.read()).count(),
        )

    def ingest_text(self) -> StageCounts:
        folder = f"{self.input_folder}/news"
        tables = self.warehouse
        with self._unloaded_files(folder, tables.loaded_news) as listing:
            files = deliveries.read_news(listing, folder)
            load = ingest_news_files(
                files, tables.text, tables.text_quarantine, self._any_header
            )
        return StageCounts(
            rows_read=load.received + load.refused,
            rows_refused=load.refused,
            duplicates_removed=load.duplicates,
            rows_written=load.inserted,
        )

    def ingest_images(self) -> StageCounts:
        folder = f"{self.input_folder}/images"
        tables = self.warehouse
        with self._unloaded_files(folder, tables.loaded_images) as listing:
            read = listing.count()
            if tables.loaded_images.exists():
                listing = drop_superseded_files(listing, tables.loaded_images.read())
            written = merge_images(
                deliveries.read_images(listing, folder), tables.images
            )
        return StageCounts(
            rows_read=read, duplicates_removed=read - written, rows_written=written
        )

    def enrich_text(self) -> StageCounts:
        tables = self.warehouse
        written = enrich_text(tables.text, tables.categories, tables.text_results)
        return StageCounts(rows_read=written, rows_written=written)

    def enrich_images(self) -> StageCounts:
        tables = self.warehouse
        extractor, reader = self._extractor, self._reader
        if extractor is None:
            typeface = self._typeface()
            extractor, reader = typeface.text, typeface.name
        transcribe_images(tables.images, extractor, reader, tables.image_text)
        written, unreadable = enrich_images(
            tables.image_text,
            tables.categories,
            tables.image_results,
            tables.unreadable_images,
        )
        return StageCounts(
            rows_read=written, rows_refused=unreadable, rows_written=written
        )

    def report(self) -> StageCounts:
        def rows_in(*tables: Table) -> int:
            return sum(table.snapshot().rows_written for table in tables)

        stored = self.warehouse
        run_reports(self.spark, str(stored.folder))
        read = rows_in(stored.text_results, stored.image_results)
        return StageCounts(
            rows_read=read, rows_written=rows_in(*stored.reports.values())
        )

    @contextmanager
    def _unloaded_files(self, folder: str, loaded: Table) -> Iterator[DataFrame]:
        """The files that no run has loaded yet. They are noted as loaded if the block succeeds."""
        listing = filter_new_rows(loaded, list_files(self.spark, folder))
        yield listing
        loaded.append(listing)

    def _typeface(self) -> Typeface:
        glyphs = self.spark.read.schema(schemas.GLYPHS_SCHEMA).parquet(
            f"{self.input_folder}/typeface"
        )
        return Typeface.load(glyphs)
