"""Plain Python reference implementations for checking results. No code is shared with the library."""

import json
import re
import struct
import zlib
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

FIELDS = ["title", "text", "subject", "date"]


def digest(value: str | bytes | None) -> str | None:
    if value is None:
        return None
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def row_hash(fields) -> str:
    return digest("||".join(field for field in fields if field is not None))


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def percent(count: int, total: int) -> str | None:
    if not total:
        return None
    rounded = (Decimal(100 * count) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return f"{rounded}".removesuffix("0") + "%"


def parse_publication_date(raw: str | None) -> date | None:
    date_str = (raw or "").strip(" ")
    if re.fullmatch(r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}", date_str):
        date_str = f"{date_str[:-2]}20{date_str[-2:]}"
        formats = ["%d-%b-%Y"]
    elif re.fullmatch(
        r"[A-Za-z]+ [0-9]{1,2}, [0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}", date_str
    ):
        formats = ["%B %d, %Y", "%b %d, %Y", "%Y-%m-%d"]
    else:
        return None
    for fmt in formats:
        try:
            return datetime.strptime(date_str, fmt).date()
        except ValueError:
            continue
    return None


def read_csv(content: str) -> list[tuple[list[str], bool]]:
    """Parse CSV character by character, returning (fields, has_unclosed_quote) per record."""
    records = []
    fields = [""]
    state = "line start"
    pos = 0
    while pos < len(content):
        character = content[pos]
        pair = content[pos : pos + 2]
        pos += 1
        if state == "quoted":
            if pair == '""':
                fields[-1] += '"'
                pos += 1
            elif character == '"':
                state = "plain"
            else:
                fields[-1] += character
        elif character == "\n" or pair == "\r\n":
            pos += pair == "\r\n"
            if state != "line start":
                records.append((fields, False))
            fields, state = [""], "line start"
        elif character == ",":
            fields.append("")
            state = "field start"
        elif character == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1] += character
            state = "plain"
    return records + ([] if state == "line start" else [(fields, state == "quoted")])


def parse_news_file(content: str) -> SimpleNamespace:
    (header, header_unclosed), *records = read_csv(content) or [(None, False)]
    valid = [
        fields
        for fields, unclosed in records
        if not unclosed and len(fields) == len(header)
    ]
    return SimpleNamespace(
        header=header,
        ok=header == FIELDS and not header_unclosed,
        records=len(records),
        good=[[field or None for field in fields] for fields in valid],
    )


@cache
def decode_png(content: bytes) -> list[list[list[int]]] | None:
    """Decode a PNG to [row][column][channel]; return None if its signature or trailer is missing."""
    if not (
        content.startswith(b"\x89PNG\r\n\x1a\n") and content.endswith(b"IEND\xaeB`\x82")
    ):
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", content[16:26])
    bpp = {0: 1, 2: 3, 6: 4}[colour_type]
    compressed = b""
    pos = 8
    while pos < len(content):
        size, chunk_type = struct.unpack(">I4s", content[pos : pos + 8])
        compressed += (
            content[pos + 8 : pos + 8 + size] if chunk_type == b"IDAT" else b""
        )
        pos += size + 12
    raw = zlib.decompress(compressed)
    stride = 1 + width * bpp
    prev_line, image = [0] * (bpp + width * bpp), []
    for y in range(height):
        filter_type, line = raw[y * stride], [0] * bpp + list(
            raw[y * stride + 1 : (y + 1) * stride]
        )
        for x in range(bpp, len(line)) if filter_type else ():
            left, up, up_left = line[x - bpp], prev_line[x], prev_line[x - bpp]
            paeth = min(
                (left, up, up_left), key=lambda value: abs(left + up - up_left - value)
            )
            line[x] = (
                line[x] + [0, left, up, (left + up) // 2, paeth][filter_type]
            ) % 256
        image.append([line[x : x + bpp] for x in range(bpp, len(line), bpp)])
        prev_line = line
    return image


class ReferenceArchive:
    """Loads an archive's tables as lists of rows and computes the expected results."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.read_page = cache(self._read_page)
        self._nearest = cache(self._nearest_glyph)

    def rows(self, table: str) -> list[SimpleNamespace]:
        records = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in records]

    @cached_property
    def rules(self) -> dict[str, str]:
        for file in sorted(
            self.rows("taxonomy_files"), key=lambda file: -file.version_no
        ):
            try:
                elements = json.loads(file.content)["threat_categories"]
            except ValueError:
                continue
            rules = {
                keyword.lower(): element["category"]
                for element in elements
                if element and element.get("category") is not None
                for keyword in element.get("keywords") or []
                if keyword
            }
            if rules:
                return rules
        return {}

    def keyword(self, text: str | None) -> str | None:
        return next((word for word in self.rules if word in (text or "").lower()), None)

    def category(self, text: str | None) -> str:
        return self.rules.get(self.keyword(text), "Unknown")

    @cached_property
    def articles(self) -> list[SimpleNamespace]:
        """All articles in ingestion order, with row hash, keyword and category."""
        rows = sorted(
            self.rows("news_articles"), key=lambda row: (row.batch_no, row.article_id)
        )
        for row in rows:
            row.row_hash = row_hash(getattr(row, name) for name in FIELDS)
            row.keyword, row.category = self.keyword(row.title), self.category(
                row.title
            )
        return rows

    @cached_property
    def stored_articles(self) -> list[SimpleNamespace]:
        return [
            rows[0]
            for rows in group_by(self.articles, lambda row: row.row_hash).values()
        ]

    @cached_property
    def verdicts(self) -> dict[int, str]:
        reviews = sorted(
            self.rows("article_reviews"), key=lambda r: (r.reviewed_at, r.review_id)
        )
        return {
            review.article_id: review.label
            for review in reviews
            if review.label is not None
        }

    @cached_property
    def news_files(self) -> dict[int, SimpleNamespace]:
        return {
            file.file_id: parse_news_file(file.content)
            for file in self.rows("news_files")
        }

    @cached_property
    def stored_records(self) -> dict[str, list[str | None]]:
        """Valid, deduplicated CSV records expected after loading, keyed by row hash."""
        valid = [
            record
            for file in self.news_files.values()
            if file.ok
            for record in file.good
        ]
        return {
            key: min(
                records, key=lambda record: [(field is None, field) for field in record]
            )
            for key, records in group_by(valid, row_hash).items()
        }

    @cached_property
    def images(self) -> list[SimpleNamespace]:
        """All image files in ingestion order, with OCR text, keyword and category."""
        rows = sorted(
            self.rows("image_files"), key=lambda row: (row.batch_no, row.image_id)
        )
        for row in rows:
            row.text, row.distances = self.read_page(row.imagebytes)
            row.keyword, row.category = self.keyword(row.text), self.category(row.text)
        return rows

    @cached_property
    def stored_images(self) -> list[SimpleNamespace]:
        return list({image.filename: image for image in self.images}.values())

    @cached_property
    def _glyphs(self) -> list[SimpleNamespace]:
        return [
            glyph
            for glyph in self.rows("glyphs")
            if re.fullmatch("[01]{48}", glyph.bitmap)
        ]

    def _nearest_glyph(self, cell: str) -> tuple[int, str]:
        return min(
            (sum(map(str.__ne__, cell, g.bitmap)), g.symbol) for g in self._glyphs
        )

    def _read_page(self, content: bytes) -> tuple[str | None, list[int]]:
        image = decode_png(content)
        if image is None:
            return None, []
        bitmap = [
            "".join("01"[sum(p[:3]) / len(p[:3]) < 128] for p in line) for line in image
        ]
        cells = [
            [
                self._nearest("".join(line[x : x + 6] for line in bitmap[y : y + 8]))
                for x in range(0, len(bitmap[0]) - 5, 6)
            ]
            for y in range(0, len(bitmap) - 7, 8)
        ]
        lines = ["".join(symbol for _, symbol in row).strip(" ") for row in cells]
        return "\n".join(filter(None, lines)), [
            distance for row in cells for distance, _ in row
        ]
