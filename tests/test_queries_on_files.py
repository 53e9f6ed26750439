"""Compare CSV and image queries against brute-force results, as SQL can't read these inputs."""

import re
from datetime import timedelta

from tests.brute_force import decode_png, digest, group_by, row_hash
from tests.compare import assert_same_rows, collect_rows
from threatsift.operators.extract import engine_extractor
from threatsift.queries import articles, enrichment, images, streams, trends

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def parse_integer(value: str | None, bits: int = 64) -> int | None:
    if (
        value
        and re.fullmatch("[+-]?[0-9]+", value)
        and -(2 ** (bits - 1)) <= int(value)
    ):
        return int(value) if int(value) < 2 ** (bits - 1) else None
    return None


def test_text_ingest(spark, archive):
    expected = [
        (key, title, text, subject, digest(date))
        for key, (title, text, subject, date) in archive.stored_records.items()
    ]
    assert_same_rows(articles.text_ingest(spark, archive.folder), expected)


def test_csv_file_audit(spark, archive):
    expected = [
        (
            file_id,
            "ok" if file.ok else "empty" if file.header is None else "other_header",
            file.records,
            file.records - len(file.good),
            sum(any("\n" in (field or "") for field in record) for record in file.good),
        )
        for file_id, file in archive.news_files.items()
    ]
    assert_same_rows(articles.csv_file_audit(spark, archive.folder), expected)


def test_load_reconciliation(spark, archive):
    expected, stored_hashes = [], set()
    batches = group_by(archive.rows("news_files"), lambda row: row.batch_no)
    for batch_no in sorted(batches):
        files = [archive.news_files[row.file_id] for row in batches[batch_no]]
        total = sum(file.records for file in files)
        valid_hashes = [
            row_hash(record) for file in files if file.ok for record in file.good
        ]
        new_hashes = set(valid_hashes) - stored_hashes
        stored_hashes |= new_hashes
        counts = (
            total - len(valid_hashes),
            len(valid_hashes) - len(new_hashes),
            len(new_hashes),
        )
        expected.append(
            (batch_no, len(files), sum(not file.ok for file in files), total, *counts)
        )
    assert_same_rows(articles.load_reconciliation(spark, archive.folder), expected)


def test_csv_schema_infer(spark, archive):
    type_checks = {
        "int": lambda value: parse_integer(value, 32) is not None,
        "bigint": lambda value: parse_integer(value) is not None,
        "double": re.compile(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        ).fullmatch,
        "boolean": lambda value: value.lower() in ("true", "false"),
    }
    expected = []
    for file_id, file in archive.news_files.items():
        for index, name in enumerate(file.header or []):
            values = [
                record[index] for record in file.good if record[index] is not None
            ]
            types = (
                t
                for t, check in type_checks.items()
                if values and all(map(check, values))
            )
            expected.append(
                (file_id, index + 1, name, len(values), next(types, "string"))
            )
    assert_same_rows(articles.csv_schema_infer(spark, archive.folder), expected)


def test_csv_conform_schema(spark, archive):
    expected = []
    for file_id, file in archive.news_files.items():
        for record in file.good:
            fields = dict(reversed(list(zip(file.header, record))))
            texts = map(fields.get, ("title", "text", "date"))
            expected.append(
                (file_id, row_hash(record), *texts, parse_integer(fields.get("views")))
            )
    assert_same_rows(articles.csv_conform_schema(spark, archive.folder), expected)


def test_stream_csv_enrichment(spark, archive):
    expected = [
        (file_id, row_hash(record), record[0], archive.category(record[0]))
        for file_id, file in archive.news_files.items()
        for record in file.good
        if file.ok
    ]
    assert_same_rows(streams.stream_csv_enrichment(spark, archive.folder), expected)


def test_text_table_detail(spark, archive):
    partitions = collect_rows(articles.text_table_detail(spark, archive.folder))
    expected = group_by(archive.stored_articles, lambda article: digest(article.date))
    assert len(partitions) == len(expected)
    for value, column, row_count, file_count, size in partitions:
        assert (column, row_count) == ("date_hash", len(expected[value]))
        assert 0 < file_count <= row_count and size > 0


def test_image_ocr(spark, archive):
    expected = [
        (image.image_id, image.filename, image.text) for image in archive.images
    ]
    assert_same_rows(images.image_ocr(spark, archive.folder), expected)


def test_image_metadata(spark, archive):
    def get_metadata(pixels):
        if pixels is None:
            return -1, -1, -1, -1
        channels = len(pixels[0][0])
        return len(pixels), len(pixels[0]), channels, {1: 0, 3: 16, 4: 24}[channels]

    expected = [
        (
            row.image_id,
            f"{row.folder}/{row.filename}",
            *get_metadata(decode_png(row.imagebytes)),
        )
        for row in archive.images
    ]
    assert_same_rows(images.image_metadata(spark, archive.folder), expected)


def test_image_validation(spark, archive):
    expected = []
    for image in archive.images:
        has_signature = image.imagebytes.startswith(PNG_SIGNATURE)
        status = (
            "ok"
            if image.text is not None
            else "damaged" if has_signature else "not_png"
        )
        ext_mismatch = has_signature != image.filename.lower().endswith(".png")
        expected.append(
            (
                image.image_id,
                image.filename,
                status if image.imagebytes else "empty",
                ext_mismatch,
            )
        )
    assert_same_rows(images.image_validation(spark, archive.folder), expected)


def test_image_scan_quality(spark, archive):
    expected = []
    for folder, files in group_by(archive.images, lambda image: image.folder).items():
        texts = [image.text for image in files]
        distances = [distance for image in files for distance in image.distances]
        counts = len(files), texts.count(None), texts.count(""), len(distances)
        mean = sum(distances) / len(distances) if distances else None
        expected.append((folder, *counts, len(distances) - distances.count(0), mean))
    assert_same_rows(images.image_scan_quality(spark, archive.folder), expected)


def test_decoded_image_upsert(spark, archive):
    expected = {}
    for image in archive.images:
        if pixels := decode_png(image.imagebytes):
            origin = f"{image.folder}/{image.filename}"
            bgr = bytes(s for line in pixels for p in line for s in p[2::-1] + p[3:])
            shape = len(pixels), len(pixels[0]), len(pixels[0][0])
            expected[origin] = (
                origin,
                image.image_id,
                image.batch_no,
                *shape,
                digest(bgr),
            )
    assert_same_rows(
        images.decoded_image_upsert(spark, archive.folder), expected.values()
    )


def test_image_enrichment(spark, archive):
    expected = [(image.filename, image.category) for image in archive.stored_images]
    assert_same_rows(enrichment.image_enrichment(spark, archive.folder), expected)


def test_stream_image_enrichment(spark, archive):
    expected = [
        (row.filename, row.image_id, row.category) for row in archive.stored_images
    ]
    assert_same_rows(streams.stream_image_enrichment(spark, archive.folder), expected)


def test_incremental_image_enrichment(spark, archive):
    expected = {}
    for row in {
        (image.batch_no, image.filename): image for image in archive.images
    }.values():
        record = (row.filename, digest(row.imagebytes), row.category)
        if expected.get(row.filename, ())[:3] != record:
            expected[row.filename] = (*record, row.batch_no)
    result_df = enrichment.incremental_image_enrichment(spark, archive.folder)
    assert_same_rows(result_df, expected.values())


def test_image_category_changes(spark, archive):
    expected, categories = [], {}
    for row in {
        (image.batch_no, image.filename): image for image in archive.images
    }.values():
        previous = categories.get(row.filename, row.category)
        if previous != row.category:
            expected.append(
                (row.filename, row.batch_no, row.image_id, previous, row.category)
            )
        categories[row.filename] = row.category
    assert_same_rows(enrichment.image_category_changes(spark, archive.folder), expected)


def test_image_trial_run(spark, archive):
    rows = sorted(
        (image.filename, image.text, image.category) for image in archive.stored_images
    )
    assert_same_rows(enrichment.image_trial_run(spark, archive.folder), rows[:100])


def test_image_tolerant_enrichment(spark, archive):
    def find_first_match(text):
        for keyword, category in archive.rules.items():
            substrings = (
                text[i : i + len(keyword)] for i in range(len(text) - len(keyword) + 1)
            )
            min_distance = min(
                (sum(map(str.__ne__, keyword, s)) for s in substrings), default=2
            )
            if min_distance <= (len(keyword) >= 7):
                return keyword, category, min_distance
        return None, "Unknown", None

    expected = [
        (
            image.filename,
            *find_first_match(re.sub("[ \n]+", " ", (image.text or "").lower())),
        )
        for image in archive.stored_images
    ]
    assert_same_rows(
        enrichment.image_tolerant_enrichment(spark, archive.folder), expected
    )


def test_image_ocr_free_form_with_builtin_reader(spark, archive):
    expected = [
        (
            row.image_id,
            row.filename,
            row.text is not None,
            row.text,
            row.keyword,
            row.category,
        )
        for row in archive.images
    ]
    result_df = enrichment.image_ocr_free_form(spark, archive.folder)
    assert_same_rows(result_df, [(*row, "built-in PNG reader") for row in expected])


def test_image_ocr_free_form_with_custom_engine(spark, odd_archive):
    engine = engine_extractor(
        lambda: lambda data: data.decode() if data[:1] == b"<" else None
    )
    result_df = enrichment.image_ocr_free_form(spark, odd_archive.folder, engine)
    readable_df = result_df.filter("readable").select("text", "category")
    assert_same_rows(readable_df, [("<html>arson</html>", "Fire")] * 2)


def test_cross_source_matches(spark, archive):
    expected = []
    for image in (image for image in archive.images if image.keyword):
        gaps = [
            (abs(article.received_at - image.received_at), article.article_id)
            for article in archive.articles
            if article.keyword == image.keyword
        ]
        in_range = [gap for gap in gaps if gap[0] <= timedelta(hours=24)]
        expected.append(
            (
                image.image_id,
                image.keyword,
                len(in_range),
                min(in_range)[1] if in_range else None,
            )
        )
    assert_same_rows(trends.cross_source_matches(spark, archive.folder), expected)
