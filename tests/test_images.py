"""Decoding and reading images. The damaged files are made up for the tests."""

import sys

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.made_up import GLYPHS, encode_png, page, build_png_file
from threatsift.operators import png
from threatsift.operators.extract import command_extractor, with_text
from threatsift.operators.ocr import Typeface


def files(spark, contents):
    return spark.createDataFrame(enumerate(contents), "number int, content binary")


@pytest.mark.parametrize("channels", [1, 3, 4])
@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (4, 0, 3, 1, 2)])
@pytest.mark.parametrize("samples_per_step", [0, 1000], ids=["by diagonals", "by rows"])
def test_png_round_trips_with_every_row_filter(
    channels, filters, samples_per_step, monkeypatch
):
    monkeypatch.setattr(png, "_SAMPLES_PER_STEP", samples_per_step)
    for shape in [(11, 7), (4, 13), (1, 5), (5, 1)]:
        pixels = np.random.default_rng(1).integers(0, 256, (*shape, channels), np.uint8)
        assert np.array_equal(png.decode(encode_png(pixels, filters)), pixels)


def test_png_truncated_or_corrupted_at_any_offset_is_unreadable():
    content = page("A")
    for i in range(len(content)):
        assert png.decode(content[:i]) is None
        assert (
            png.decode(content[:i] + bytes([content[i] ^ 1]) + content[i + 1 :]) is None
        )


@pytest.mark.parametrize(
    "header, raw",
    [
        pytest.param((1, 1, 16, 0, 0, 0, 0), b"\0\0\0", id="16 bits"),
        pytest.param((1, 1, 8, 3, 0, 0, 0), b"\0\0", id="palette"),
        pytest.param((1, 1, 8, 0, 0, 0, 1), b"\0\0", id="interlaced"),
        pytest.param((1, 1, 8, 0, 0, 0, 0), b"\5\0", id="unknown filter"),
        pytest.param((1, 1, 8, 0, 0, 0, 0), b"\0\0\0", id="too many pixels"),
        pytest.param((0, 1, 8, 0, 0, 0, 0), b"\0", id="no width"),
        pytest.param((2**29, 2**29, 8, 6, 0, 0, 0), b"\0\0", id="claims to be huge"),
    ],
)
def test_unsupported_or_invalid_png_is_unreadable(header, raw):
    assert png.decode(build_png_file(header, raw)) is None


def test_ocr_extracts_text_from_rendered_pages(spark):
    typeface = Typeface.load(
        spark.createDataFrame(GLYPHS.items(), "symbol string, bitmap string")
    )
    contents = [page("  ONE  A\n \nTWO ", 3, (4, 2), specks=5), page(" "), b"", None]
    result_df = with_text(files(spark, contents), "content", typeface.text)
    assert_same_rows(result_df, enumerate(["ONE  A\nTWO", "", None, None]))


def test_typeface_requires_a_usable_glyph(spark):
    with pytest.raises(ValueError, match="usable glyphs"):
        Typeface.load(
            spark.createDataFrame([("A", "01")], "symbol string, bitmap string")
        )


def test_file_rejected_by_external_command_is_unreadable(spark):
    extractor = command_extractor(
        [sys.executable, "-c", "print(input().upper(), end='')"]
    )
    result_df = with_text(files(spark, [b"oaf", b""]), "content", extractor)
    assert_same_rows(result_df, enumerate(["OAF", None]))
