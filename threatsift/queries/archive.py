"""Access to the archive: a directory of Parquet tables holding every raw delivery."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threatsift import schemas
from threatsift.operators.classify import Rules
from threatsift.operators.ocr import Typeface
from threatsift.plans.articles import deduplicate_articles
from threatsift.plans.enrichment import classify_files, classify_titles
from threatsift.plans.images import get_latest_images
from threatsift.plans.taxonomy import get_current_taxonomy, collect_rules
from threatsift.session import run_concurrently
from threatsift.sources import deliveries


class Archive:
    """Reader for the archive tables and the derived datasets shared by most queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def articles(self) -> DataFrame:
        return self._table("news_articles", schemas.ARTICLES_SCHEMA)

    @property
    def news_files(self) -> DataFrame:
        return self._table("news_files", schemas.NEWS_FILES_SCHEMA)

    @property
    def image_files(self) -> DataFrame:
        return self._table("image_files", schemas.IMAGE_FILES_SCHEMA)

    @property
    def taxonomy_files(self) -> DataFrame:
        return self._table("taxonomy_files", schemas.TAXONOMY_FILES_SCHEMA)

    @property
    def watch_terms(self) -> DataFrame:
        return self._table("watch_terms", schemas.WATCH_TERMS_SCHEMA)

    @property
    def glyphs(self) -> DataFrame:
        return self._table("glyphs", schemas.GLYPHS_SCHEMA)

    @property
    def reviews(self) -> DataFrame:
        return self._table("article_reviews", schemas.REVIEWS_SCHEMA)

    @property
    def posts(self) -> DataFrame:
        return self._table("reader_posts", schemas.POSTS_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        return self._table("pages", schemas.PAGES_SCHEMA)

    @property
    def documents(self) -> DataFrame:
        return self._table("documents", schemas.DOCUMENTS_SCHEMA)

    @property
    def conversations(self) -> DataFrame:
        return self._table("conversations", schemas.CONVERSATIONS_SCHEMA)

    @cached_property
    def rules(self) -> Rules:
        """Classification rules from the latest valid taxonomy."""
        return collect_rules(get_current_taxonomy(self.taxonomy_files))

    @cached_property
    def typeface(self) -> Typeface:
        return Typeface.load(self.glyphs)

    def classified_articles(self) -> DataFrame:
        """Return all articles, including duplicates, with each title's keyword and category."""
        return classify_titles(self.articles, self.rules)

    def text_results(self) -> DataFrame:
        """Return articles deduplicated by content, as on ingestion, and classified by title."""
        return classify_titles(deduplicate_articles(self.articles), self.rules)

    def image_results(self) -> DataFrame:
        """Return the latest image per filename, as on ingestion, classified by its OCR text.

        Running OCR on the few superseded files is cheaper than shuffling all image bytes to
        deduplicate first.
        """
        return get_latest_images(
            classify_files(self.image_files, self.rules, self.typeface.text)
        )

    def unpack(self, input_folder: str) -> str:
        """Extract the deliveries as their original files into a new workflow input directory."""
        run_concurrently(
            self.spark,
            lambda: deliveries.unpack_taxonomies(
                self.taxonomy_files, f"{input_folder}/taxonomy"
            ),
            lambda: deliveries.unpack_news(self.news_files, f"{input_folder}/news"),
            lambda: deliveries.unpack_images(
                self.image_files, f"{input_folder}/images"
            ),
            lambda: self.glyphs.write.mode("ignore").parquet(
                f"{input_folder}/typeface"
            ),
        )
        return input_folder
