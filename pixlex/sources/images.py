"""I/O for image files and image packs: SequenceFiles of (path, bytes) records that consolidate many small files."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from pixlex.functions.arrays import with_columns
from pixlex.functions.formats import LUMA_WEIGHTS
from pixlex.functions.names import base_name
from pixlex.operators.bounds import join_lookup
from pixlex.operators.extraction import (
    OK,
    RASTER_SCHEMA,
    UNSUPPORTED,
    extract_raster_descriptors,
    extract_descriptors,
    is_unsupported,
    raster_columns,
)
from pixlex.schemas import IMAGES_SCHEMA
from pixlex.sources.files import write_files
from pixlex.sources.folders import read_files, read_skipped_files
from pixlex.sources.generations import GenerationStore
from pixlex.sources.tables import is_parquet_table
from pixlex.workspace import (
    materialize_with_count,
    create_scratch_folder,
    ensure_min_partitions,
)

log = logging.getLogger(__name__)

SEQUENCE_FILE_OUTPUT_FORMAT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"
SEQUENCE_FILE_TYPES = (
    "org.apache.hadoop.io.Text",
    "org.apache.hadoop.io.BytesWritable",
)


def read_images(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Read (``path``, ``content``) rows from a file, a directory tree or a Parquet table of files.

    The result has at least ``partitions`` partitions, by default one per core.
    """
    files = (
        spark.read.schema(IMAGES_SCHEMA).parquet(str(path))
        if is_parquet_table(spark, path)
        else read_files(spark, path)
    )
    return ensure_min_partitions(files, partitions)


def read_rasters(spark: SparkSession, path: str) -> DataFrame:
    """Decode image files in the JVM, returning ``path`` and the same columns as ``decode_grayscale``.

    Image packs are not supported, but this decoder also handles progressive JPEG, BMP and GIF.
    """
    rasters = _read_with_jvm(spark, path)
    skipped_files = read_skipped_files(spark, path)
    extra_rasters = (
        None
        if skipped_files is None
        else _decode_with_jvm(skipped_files.filter(length("content") > 0))
    )
    return rasters if extra_rasters is None else rasters.unionByName(extra_rasters)


def decode_unsupported_images(images: DataFrame) -> DataFrame | None:
    """Use the JVM to decode the images that ``decode_grayscale`` reports as ``unsupported``, if there are any."""
    return _decode_with_jvm(images.filter(is_unsupported(col("content"))))


def extract_descriptors_with_fallback(images: DataFrame) -> DataFrame:
    """Run ``extract_descriptors``, falling back to the JVM decoder for unsupported JPEG and PNG variants."""
    descriptors = extract_descriptors(images)
    fallback_rasters = decode_unsupported_images(images)
    if fallback_rasters is None:
        return descriptors
    return descriptors.filter(col("status") != UNSUPPORTED).unionByName(
        extract_raster_descriptors(fallback_rasters)
    )


def _decode_with_jvm(images: DataFrame) -> DataFrame | None:
    """Decode images by staging them as numbered files in shared scratch space. Spark's image source only reads files."""
    spark = images.sparkSession
    images_with_ids, count = materialize_with_count(
        images.withColumn("_file", monotonically_increasing_id().cast("string"))
    )
    if not count:
        return None
    staging_dir = create_scratch_folder(spark, "variants")
    write_files(
        images_with_ids.select(col("_file").alias("path"), "content"), staging_dir
    )
    rasters = (
        _read_with_jvm(spark, staging_dir)
        .withColumn("_file", base_name("path"))
        .drop("path")
    )
    return join_lookup(rasters, images_with_ids.drop("content"), "_file").drop("_file")


def _read_with_jvm(spark: SparkSession, path: str) -> DataFrame:
    decoded = (
        spark.read.format("image").option("recursiveFileLookup", True).load(str(path))
    )
    source_path = url_decode(replace("image.origin", lit("+"), lit("%2B")))
    images = decoded.select(
        regexp_replace(source_path, "^file:///", "file:/").alias("path"),
        "image.height",
        "image.width",
        "image.data",
    )

    def convert_to_grayscale(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rasters = [
                _to_grayscale(**image)
                for image in batch.drop_columns("path").to_pylist()
            ]
            statuses = ["corrupt" if raster is None else OK for raster in rasters]
            yield with_columns(batch, ["path"], **raster_columns(statuses, rasters))

    return images.mapInArrow(convert_to_grayscale, f"path string, {RASTER_SCHEMA}")


def _to_grayscale(height: int, width: int, data: bytes) -> np.ndarray | None:
    if height <= 0:
        return None
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, -1)
    # Colour channels are in BGR order.
    return (
        pixels[..., 0]
        if pixels.shape[2] == 1
        else np.rint(pixels[..., 2::-1] @ LUMA_WEIGHTS).astype(np.uint8)
    )


def write_image_pack(
    images: DataFrame, path: str, partitions: int | None = None, mode: str = "overwrite"
) -> str:
    """Write (``path``, ``content``) rows to ``partitions`` SequenceFiles and return the output directory.

    The output directory is ``path`` if it does not exist yet. SequenceFile output cannot overwrite, so later packs
    go into a ``generation=N`` subdirectory, which ``read_image_pack`` reads once it is committed. Superseded paths
    are logged but not deleted. Null content is written as empty bytes.
    """
    if mode not in ("overwrite", "error"):
        raise ValueError(f"mode must be 'overwrite' or 'error', not {mode!r}")
    store = GenerationStore(images.sparkSession, path)
    if mode == "error" and store.root.exists():
        raise FileExistsError(f"{path} already exists")
    files = images.select("path", coalesce("content", lit(b"")))
    if partitions and partitions != files.rdd.getNumPartitions():
        files = files.repartition(partitions)
    superseded_paths = store.root.matches("{part-,generation=}*")
    output_dir = store.next_folder() if store.root.exists() else store.root
    files.rdd.map(tuple).saveAsHadoopFile(
        str(output_dir), SEQUENCE_FILE_OUTPUT_FORMAT, *SEQUENCE_FILE_TYPES
    )
    output_dir.mark_complete()
    if superseded_paths:
        log.warning(
            "the pack is now %s; no longer read, and safe to remove: %s",
            output_dir,
            ", ".join(superseded_paths),
        )
    return str(output_dir)


def read_image_pack(
    spark: SparkSession, path: str, min_splits: int | None = None
) -> DataFrame:
    """Read (``path``, ``content``) rows from the latest pack under ``path``, or from plain SequenceFiles there."""
    store = GenerationStore(spark, path)
    pack_dir = store.latest() or store.root
    if (pack_dir / "_temporary").exists():
        raise FileNotFoundError(f"the pack {pack_dir} was not written to the end")
    # If the root also contains an uncommitted generation, select only the original pack's part files.
    input_path = (
        pack_dir / "part-*" if pack_dir is store.root and store.exist() else pack_dir
    )
    files = spark.sparkContext.sequenceFile(
        str(input_path), *SEQUENCE_FILE_TYPES, minSplits=min_splits
    )
    return spark.createDataFrame(files, IMAGES_SCHEMA, verifySchema=False)
