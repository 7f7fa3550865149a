"""Feature extraction stages that transform image files into descriptor points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, size

from pixlex.functions.sift import KEYPOINT_FIELDS
from pixlex.operators import descriptors, extraction, search
from pixlex.plans.collection import Collection


def count_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the image files."""
    return extraction.count_images(Collection(spark, data_dir).table("image_files"))


def extract_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per SIFT keypoint in each image, with its position, scale, angle and descriptor."""
    extractions = extraction.extract_descriptors(Collection(spark, data_dir).images())
    keypoints = extractions.select("path", inline(arrays_zip("keypoints", "features")))
    keypoint_cols = [
        col("keypoints")[i].alias(name) for i, name in enumerate(KEYPOINT_FIELDS)
    ]
    return keypoints.select("path", *keypoint_cols, col("features").alias("vec"))


def drop_unusable_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and descriptor count of each decodable image that has descriptors."""
    usable_images = extraction.drop_unusable_images(
        extraction.extract_descriptors(Collection(spark, data_dir).images())
    )
    return usable_images.select(
        "path", "height", "width", size("features").alias("n_descriptors")
    )


def explode_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the archive into one row per descriptor without persisting the result."""
    return descriptors.explode_descriptors(Collection(spark, data_dir).descriptors())


def search_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each image's clusters from its raw bytes in a single lazy plan, without persisting any data."""
    collection = Collection(spark, data_dir)
    return search.search_images(collection.images(), collection.codebook())
