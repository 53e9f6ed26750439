"""Explicit input schemas, which avoid the extra scan needed for schema inference."""

# Article content columns. This order is used for hashing and matches the column order of the
# input CSV files.
ARTICLE_FIELDS = ("title", "text", "subject", "date")

ARTICLES_SCHEMA = (
    "article_id bigint, batch_no int, received_at timestamp, "
    "title string, text string, subject string, date string"
)
NEWS_FILES_SCHEMA = "file_id bigint, batch_no int, received_at timestamp, filename string, content string"
IMAGE_FILES_SCHEMA = (
    "image_id bigint, batch_no int, received_at timestamp, "
    "folder string, doc_type string, filename string, imagebytes binary"
)
TAXONOMY_FILES_SCHEMA = "version_no bigint, valid_from timestamp, content string"
WATCH_TERMS_SCHEMA = "term_id bigint, keyword string, category string"
GLYPHS_SCHEMA = "symbol string, bitmap string"
REVIEWS_SCHEMA = "review_id bigint, article_id bigint, reviewer_id bigint, reviewed_at timestamp, label string"
POSTS_SCHEMA = "post_id bigint, batch_no int, received_at timestamp, title string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Type of the "threat_categories" field in a taxonomy file.
THREAT_CATEGORIES_TYPE = "array<struct<category: string, keywords: array<string>>>"
