"""Decode images to grayscale rasters and extract SIFT descriptors.

Every image keeps its row and gets a ``status``, so that one bad file never fails a job:

- ``ok``: decoded and, after extraction, has descriptors
- ``featureless``: decoded, but no keypoints were detected
- ``empty``, ``not_image``: the file is empty, or is not a JPEG or PNG
- ``corrupt``: truncated or damaged
- ``unsupported``: a variant such as progressive JPEG, which ``decode_unsupported_images`` decodes in the JVM
"""

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from pixlex.functions.arrays import from_matrix, to_list_array, with_columns
from pixlex.functions.formats import (
    UnsupportedImage,
    file_status,
    image_format,
    is_misnamed,
)
from pixlex.functions.jpeg import decode_jpeg
from pixlex.functions.names import folder_name
from pixlex.functions.png import decode_png
from pixlex.functions.sift import sift
from pixlex.operators.blocks import Task

OK = "ok"
FEATURELESS = "featureless"
UNSUPPORTED = "unsupported"
DECODERS = {"jpeg": decode_jpeg, "png": decode_png}

RASTER_SCHEMA = "status string, height int, width int, pixels binary, mean_grey double"
FEATURES_SCHEMA = (
    "status string, keypoints array<array<double>>, features array<array<double>>"
)
# Rasters are far larger than the encoded files, so decode in small batches to limit memory use.
IMAGES_PER_BATCH = 16


def decode_grayscale(images: DataFrame) -> DataFrame:
    """Replace ``content`` with ``RASTER_SCHEMA`` columns; ``pixels`` holds one byte per pixel in row-major order."""
    schema = _replace_fields(images.schema, ["content"], RASTER_SCHEMA)
    return _with_format(images).mapInArrow(_decode, schema)


def extract_raster_descriptors(rasters: DataFrame) -> DataFrame:
    """Replace the pixels of decoded images with ``keypoints`` (x, y, scale, angle) and their ``features``."""
    schema = _replace_fields(
        rasters.schema, ["status", "pixels", "mean_grey"], FEATURES_SCHEMA
    )
    return rasters.mapInArrow(_extract_batch_descriptors, schema)


def extract_descriptors(images: DataFrame) -> DataFrame:
    """Combine ``decode_grayscale`` and ``extract_raster_descriptors`` in one step, so rasters stay within the task."""
    schema = _replace_fields(
        images.schema, ["content"], f"height int, width int, {FEATURES_SCHEMA}"
    )
    return _with_format(images).mapInArrow(
        lambda batches: _extract_batch_descriptors(_decode(batches)), schema
    )


def extract_and_map(images: DataFrame, task: Task, schema: str) -> DataFrame:
    """Extract descriptors from encoded (``content``) or decoded (``pixels``) images and apply ``task`` in one step."""
    if "pixels" in images.columns:
        return images.mapInArrow(
            lambda batches: task(_extract_batch_descriptors(batches)), schema
        )
    return _with_format(images).mapInArrow(
        lambda batches: task(_extract_batch_descriptors(_decode(batches))), schema
    )


def is_unsupported(content: Column) -> Column:
    """Check whether decoding would return the status ``unsupported``, parsing only the header."""

    @arrow_udf("boolean")
    def check(formats: pa.Array, contents: pa.Array) -> pa.Array:
        files = zip(formats.to_pylist(), contents)
        return pa.array(
            [
                _decode_raster(fmt, file.as_py(), header_only=True)[0] == UNSUPPORTED
                for fmt, file in files
            ]
        )

    return check(image_format(content), content)


def drop_unusable_images(images: DataFrame) -> DataFrame:
    """Keep only the images whose ``status`` is ``ok`` after decoding or extraction."""
    return images.filter(col("status") == OK)


def was_decoded(status: Column) -> Column:
    """Check whether the status indicates that the image was decoded successfully."""
    return status.isin(OK, FEATURELESS)


def count_images(images: DataFrame) -> DataFrame:
    """Return a single row with the total count ``n_images``, including unusable images."""
    return images.agg(count("*").alias("n_images"))


def summarize_files(images: DataFrame) -> DataFrame:
    """Count files, bytes and misnamed files per ``folder`` and ``status``, without decoding the images."""
    status = file_status(col("content"))
    files = images.select(
        "path", length("content").alias("size"), status.alias("status")
    )
    return files.groupBy(folder_name("path").alias("folder"), "status").agg(
        count("*").alias("n_files"),
        coalesce(F.sum("size"), lit(0)).alias("n_bytes"),
        count_if(is_misnamed(col("path"), col("status"))).alias("n_misnamed"),
    )


def _replace_fields(
    schema: StructType, drop_cols: Sequence[str], extra_ddl: str
) -> StructType:
    return StructType(
        [field for field in schema if field.name not in drop_cols]
        + StructType.fromDDL(extra_ddl).fields
    )


def _with_format(images: DataFrame) -> DataFrame:
    """Detect the image format in the JVM and set ``content`` to null for formats with no decoder."""
    with_format = images.withColumn("_format", image_format(col("content")))
    return with_format.withColumn(
        "content", when(col("_format").isin(*DECODERS), col("content"))
    )


def _decode_raster(
    kind: str, content: bytes | None, header_only: bool = False
) -> tuple[str, np.ndarray | None]:
    if kind not in DECODERS:
        return kind, None
    try:
        return OK, DECODERS[kind](content, header_only)
    except UnsupportedImage:
        return UNSUPPORTED, None
    except (ValueError, LookupError, struct.error, zlib.error):
        return "corrupt", None


def raster_columns(
    statuses: Sequence[str], rasters: Sequence[np.ndarray | None]
) -> dict[str, pa.Array]:
    """Build the ``RASTER_SCHEMA`` columns for a small batch of images, using nulls for missing rasters."""

    def build_column(value_fn, dtype: pa.DataType) -> pa.Array:
        return pa.array(
            [None if raster is None else value_fn(raster) for raster in rasters], dtype
        )

    return {
        "status": pa.array(statuses, pa.string()),
        "height": build_column(lambda raster: raster.shape[0], pa.int32()),
        "width": build_column(lambda raster: raster.shape[1], pa.int32()),
        "pixels": build_column(np.ndarray.tobytes, pa.binary()),
        "mean_grey": build_column(np.mean, pa.float64()),
    }


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep_cols = [
            name for name in batch.schema.names if name not in ("content", "_format")
        ]
        for start in range(0, len(batch), IMAGES_PER_BATCH):
            chunk = batch.slice(start, IMAGES_PER_BATCH)
            statuses, rasters = zip(
                *map(
                    _decode_raster,
                    chunk["_format"].to_pylist(),
                    chunk["content"].to_pylist(),
                )
            )
            yield with_columns(chunk, keep_cols, **raster_columns(statuses, rasters))


def _extract_batch_descriptors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    empty_result = sift(np.zeros((1, 1), np.uint8))
    for batch in batches:
        statuses, sift_results = [], []
        for image in batch.select(["status", "height", "width", "pixels"]).to_pylist():
            if image["status"] == OK:
                sift_results.append(
                    sift(
                        np.frombuffer(image["pixels"], np.uint8).reshape(
                            image["height"], -1
                        )
                    )
                )
                statuses.append(OK if len(sift_results[-1][0]) else FEATURELESS)
            else:
                sift_results.append(empty_result)
                statuses.append(image["status"])
        keypoints, features = (
            _to_nested_lists(matrices) for matrices in zip(*sift_results)
        )
        keep_cols = [
            name
            for name in batch.schema.names
            if name not in ("status", "pixels", "mean_grey")
        ]
        yield with_columns(
            batch, keep_cols, status=statuses, keypoints=keypoints, features=features
        )


def _to_nested_lists(matrices: Sequence[np.ndarray]) -> pa.Array:
    rows = from_matrix(np.concatenate(matrices, dtype=np.float64))
    return to_list_array(rows, [len(matrix) for matrix in matrices])
