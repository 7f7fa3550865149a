"""Current-state tables with the latest extraction and the latest annotations for each image."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, size

from pixlex.functions.vectors import filter_valid_vectors
from pixlex.operators.annotations import extract_image_records, parse_annotations
from pixlex.schemas import DESCRIPTORS_SCHEMA
from pixlex.sources.revisions import VersionedTable

# Keep the latest extraction per image, breaking timestamp ties by the highest record_id (the later arrival).
EXTRACTION_ORDER = ("extracted_at", "record_id")
DOCUMENT_ORDER = ("delivered_at", "doc_id")
CURRENT_LABELS_SCHEMA = "image_id long, delivered_at timestamp_ntz, doc_id long, image_path string, category_ids array<long>"


def get_descriptors_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """Return the versioned table maintained by ``upsert_descriptors``."""
    return VersionedTable(
        spark, table_path, DESCRIPTORS_SCHEMA, "file_name", EXTRACTION_ORDER
    )


def get_labels_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """Return the versioned table maintained by ``upsert_labels``."""
    return VersionedTable(
        spark, table_path, CURRENT_LABELS_SCHEMA, "image_id", DOCUMENT_ORDER
    )


def upsert_descriptors(batch_df: DataFrame, table_path: str) -> None:
    """Upsert descriptor rows, keeping the latest extraction for each image.

    An extraction with no valid descriptors is stored as a tombstone, so that an older one cannot reappear.
    """
    get_descriptors_table(batch_df.sparkSession, table_path).merge(
        batch_df,
        prepare=lambda latest_df: latest_df.withColumn(
            "features", filter_valid_vectors("features")
        ),
    )


def read_current_descriptors(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table maintained by ``upsert_descriptors``, excluding images with no descriptors."""
    return get_descriptors_table(spark, table_path).read().filter(size("features") > 0)


def upsert_labels(documents_df: DataFrame, table_path: str) -> None:
    """Upsert labels from annotation documents, keeping those of the latest document for each image."""
    image_records_df = extract_image_records(parse_annotations(documents_df))
    get_labels_table(documents_df.sparkSession, table_path).merge(
        image_records_df.withColumn("image_path", array_min("names")).drop("names")
    )


def read_current_labels(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table maintained by ``upsert_labels``."""
    return get_labels_table(spark, table_path).read()
