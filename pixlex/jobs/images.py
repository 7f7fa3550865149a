"""Image ingestion jobs: packing files and extracting their descriptors."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pixlex.jobs.arguments import check_counts, check_paths
from pixlex.operators.extraction import extract_raster_descriptors
from pixlex.sources.descriptors import to_descriptor_rows, write_descriptors
from pixlex.sources.images import (
    extract_descriptors_with_fallback,
    read_image_pack,
    read_images,
    read_rasters,
    write_image_pack,
)
from pixlex.workspace import small_batches

log = logging.getLogger(__name__)


def pack(
    spark: SparkSession, images: str, output: str, partitions: int | None = None
) -> DataFrame:
    """Pack a directory of small image files into a few splittable SequenceFiles without decoding them."""
    check_counts(partitions=partitions)
    check_paths(spark, [images], output)
    write_image_pack(read_images(spark, images, partitions), output, partitions)
    return read_image_pack(spark, output)


def extract(
    spark: SparkSession, pack: str, output: str, partitions: int | None = None
) -> DataFrame:
    """Extract SIFT descriptors from an image pack into a table, recording a reason for each rejected image."""
    check_counts(partitions=partitions)
    check_paths(spark, [pack], output)
    images = read_image_pack(
        spark, pack, partitions or spark.sparkContext.defaultParallelism
    )
    with small_batches(spark):
        return _write_descriptors(extract_descriptors_with_fallback(images), output)


def extract_files(spark: SparkSession, images: str, output: str) -> DataFrame:
    """Extract descriptors directly from a directory of images, in any format the JVM can decode."""
    check_paths(spark, [images], output)
    with small_batches(spark):
        return _write_descriptors(
            extract_raster_descriptors(read_rasters(spark, images)), output
        )


def _write_descriptors(image_features: DataFrame, output: str) -> DataFrame:
    descriptors = write_descriptors(to_descriptor_rows(image_features), output)
    status_counts = dict(sorted(descriptors.groupBy("status").count().collect()))
    log.info("read %d images: %s", sum(status_counts.values()), status_counts)
    return descriptors
