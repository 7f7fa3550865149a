"""The descriptor table: one row per extraction, with the image's name and its list of descriptors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    localtimestamp,
    xxhash64,
)

from pixlex.operators.extraction import OK
from pixlex.schemas import DESCRIPTORS_SCHEMA
from pixlex.sources.current import read_current_descriptors
from pixlex.sources.generations import GenerationStore
from pixlex.sources.tables import write_table


def to_descriptor_rows(extracted_df: DataFrame) -> DataFrame:
    """Convert extraction results to descriptor rows with ``file_name``, an ID and a UTC timestamp; drop keypoints."""
    now_utc = convert_timezone(None, lit("UTC"), localtimestamp())
    descriptors_df = extracted_df.withColumnRenamed("path", "file_name").drop(
        "keypoints"
    )
    # Exclude the extraction time from the ID so that sampling is reproducible when the same files are re-extracted.
    hash_cols = [
        name
        for name in ("file_name", "modified_at", "features")
        if name in descriptors_df.columns
    ]
    return descriptors_df.withColumns(
        {"record_id": xxhash64(*hash_cols), "extracted_at": now_utc}
    )


def write_descriptors(
    descriptors_df: DataFrame, path: str, mode: str = "overwrite"
) -> DataFrame:
    """Write rows with ``file_name`` and ``features`` as Parquet, and return the stored rows.

    The output is partitioned by extraction ``status`` if that column is present. A single pass thus writes the
    descriptors to ``status=ok`` and the rejected images to one partition per rejection reason.
    """
    return write_table(
        descriptors_df,
        path,
        mode,
        ["status"] if "status" in descriptors_df.columns else [],
    )


def read_descriptors(spark: SparkSession, path: str) -> DataFrame:
    """Read a descriptor table with the declared schema, excluding images rejected during extraction.

    The name may be stored as ``file_name`` or ``fileName``. A missing ``record_id`` falls back to a hash of the row.
    For a table maintained by ``upsert_descriptors``, only the current rows are returned.
    """
    if GenerationStore(spark, path).exist():
        return read_current_descriptors(spark, path)
    stored_df = spark.read.schema(
        f"{DESCRIPTORS_SCHEMA}, fileName string, status string"
    ).parquet(str(path))
    file_name = coalesce("file_name", "fileName")
    record_id = coalesce("record_id", xxhash64(file_name, "extracted_at", "features"))
    accepted_df = stored_df.filter(col("status").isNull() | (col("status") == OK))
    return accepted_df.select(
        record_id.alias("record_id"),
        file_name.alias("file_name"),
        "extracted_at",
        "features",
    )
