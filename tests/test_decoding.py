"""Tests for grayscale image decoding, checked against known pixels and the JVM's decoders."""

import struct
import zlib

import numpy as np
import pytest
from pixlex.operators.extraction import (
    decode_grayscale,
    extract_raster_descriptors,
    summarize_files,
)
from pixlex.schemas import IMAGES_SCHEMA
from pixlex.sources.images import read_rasters
from pixlex.sources.tables import read_table
from tests.samples import make_df, generate_image, png, reencode
from tests.support import tuples

LUMA = np.array([0.299, 0.587, 0.114])


def to_raster(row) -> np.ndarray:
    return (
        np.frombuffer(row.pixels, np.uint8).reshape(row.height, row.width).astype(int)
    )


def tint_image(gray: np.ndarray) -> np.ndarray:
    return np.dstack([gray * 0.8 + 30, gray * 0.9, gray * 0.6 + 60]).astype(np.uint8)


def test_invalid_files_get_a_status_without_failing_the_job(spark):
    valid_png = png(generate_image(5))
    jpeg = reencode(spark, valid_png, "jpeg")
    # The corrupt and non-image contents are synthetic test data.
    files = {
        "whole.jpg": (valid_png, "ok"),
        "null": (None, "empty"),
        "blank": (b"", "empty"),
        "page": (b"<html></html>", "not_image"),
        "cut.png": (valid_png[:-3], "corrupt"),
        "flipped.png": (
            valid_png[:60] + bytes([valid_png[60] ^ 1]) + valid_png[61:],
            "corrupt",
        ),
        "cut.jpg": (jpeg[:-2], "corrupt"),
        "hollow.jpg": (jpeg[: len(jpeg) // 2] + jpeg[-2:], "corrupt"),
        "markers.jpg": (b"\xff\xd8\xff\xd9", "corrupt"),
        "deep.png": (png(generate_image(5), depth=16), "unsupported"),
        "vast.jpg": (
            jpeg.replace(b"\x08\x00\x60\x00\x78", b"\x08\xff\xf0\xff\xf0"),
            "corrupt",
        ),
        "progressive.jpg": (
            reencode(spark, valid_png, "jpeg", progressive=True),
            "unsupported",
        ),
    }
    images_df = make_df(
        spark, [(path, content) for path, (content, _) in files.items()], IMAGES_SCHEMA
    )
    decoded = {row.path: row for row in decode_grayscale(images_df).collect()}
    assert {path: row.status for path, row in decoded.items()} == {
        path: status for path, (_, status) in files.items()
    }
    assert [path for path, row in decoded.items() if row.pixels is not None] == [
        "whole.jpg"
    ]


def test_randomly_corrupted_jpeg_never_raises(spark):
    valid_jpeg = np.frombuffer(
        reencode(spark, png(tint_image(generate_image(6, 24, 24))), "jpeg", restarts=2),
        np.uint8,
    )
    rng, files = np.random.default_rng(0), []
    # Fuzz the decoder with deliberately corrupted copies of a valid JPEG.
    for index in range(3000):
        corrupted = valid_jpeg.copy()
        corrupted[rng.integers(3, len(valid_jpeg), 2)] = rng.choice(
            [0, 1, 17, 255, rng.integers(256)], 2
        )
        files.append((str(index), corrupted.tobytes()))
    assert decode_grayscale(make_df(spark, files, IMAGES_SCHEMA)).count() == len(files)


def test_read_rasters_decodes_formats_unsupported_in_packs(spark, tmp_path):
    (tmp_path / "a b+é.jpg").write_bytes(
        reencode(spark, png(generate_image(7)), "jpeg", progressive=True)
    )
    (tmp_path / "junk.jpg").write_bytes(b"made-up junk")
    descriptors_df = extract_raster_descriptors(read_rasters(spark, tmp_path))
    expected = [
        (f"file:{tmp_path}/a b+é.jpg", "ok"),
        (f"file:{tmp_path}/junk.jpg", "corrupt"),
    ]
    assert tuples(descriptors_df, "path", "status") == expected


def test_summarize_files_handles_unusual_paths(spark):
    valid_png = png(generate_image(8, 4, 4))
    files = [
        ("top.PNG", valid_png),
        ("a/b/wrong.jpg", valid_png),
        ("a/b/cut.png", valid_png[:20]),
        ("/rooted", None),
    ]
    assert tuples(summarize_files(make_df(spark, files, IMAGES_SCHEMA))) == [
        ("", "empty", 1, 0, 0),
        ("", "png", 1, len(valid_png), 0),
        ("a/b", "cut_off", 1, 20, 0),
        ("a/b", "png", 1, len(valid_png), 1),
    ]
