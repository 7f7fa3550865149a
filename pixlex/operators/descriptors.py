"""Explode the descriptor table (one row per extraction) into points (one row per valid descriptor)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from pixlex.functions.vectors import is_valid_vector, vector_rejection_reason
from pixlex.operators.bounds import broadcast_if_small
from pixlex.schemas import DESCRIPTOR_DIM

POINT_KEY = ("record_id", "pos")
QUERY_POINT_KEY = ("query_id", "query_pos")
# Maximum number of query points sent to executors per pass (about 50 MB).
QUERY_POINTS_PER_PASS = 50_000
WHOLE_ROW_POS = -1


def explode_vectors(
    df: DataFrame, *keep_cols: str, width: int = DESCRIPTOR_DIM
) -> DataFrame:
    """Return ``keep_cols``, ``pos`` and ``vec`` for each vector in ``features`` that has ``width`` finite values.

    ``pos`` is the zero-based position in the original array, before invalid vectors are filtered out.
    """
    exploded = df.select(*keep_cols, posexplode("features").alias("pos", "vec"))
    return exploded.filter(is_valid_vector(col("vec"), width))


def explode_descriptors(
    descriptors: DataFrame, *extra_cols: str, width: int = DESCRIPTOR_DIM
) -> DataFrame:
    """Explode rows with a file name into points (``record_id``, ``pos``, ``file_name``, ``vec``).

    Duplicates are preserved.
    """
    named_rows = descriptors.filter(col("file_name").isNotNull())
    points = explode_vectors(
        named_rows, "record_id", "file_name", *extra_cols, width=width
    )
    return points.select("record_id", "pos", "file_name", *extra_cols, "vec")


def get_latest_extractions(descriptors: DataFrame) -> DataFrame:
    """Return the latest row for each non-null ``file_name``.

    Null timestamps are treated as the oldest, and ties are broken by the highest ``record_id``.
    """
    latest_id = F.max(struct("extracted_at", "record_id"))["record_id"].alias(
        "record_id"
    )
    latest_per_image = (
        descriptors.filter(col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(latest_id)
    )
    return descriptors.join(
        broadcast_if_small(latest_per_image.select("record_id")),
        "record_id",
        "left_semi",
    )


def explode_queries(queries: DataFrame, width: int = DESCRIPTOR_DIM) -> DataFrame:
    """Explode the descriptors of query images into points (``query_id``, ``query_pos``, ``vec``)."""
    return explode_vectors(queries, "query_id", width=width).withColumnRenamed(
        "pos", "query_pos"
    )


def validate_descriptors(
    descriptors: DataFrame, width: int = DESCRIPTOR_DIM
) -> DataFrame:
    """Return every descriptor as a point with a rejection ``reason``, which is null for valid descriptors.

    A row with no file name or no features is rejected as a whole and appears once, at ``pos`` -1.
    """
    row_rejection_reason = when(col("file_name").isNull(), "no_name").when(
        coalesce(array_size("features"), lit(0)) == 0, "no_features"
    )
    exploded = descriptors.withColumn("row_fault", row_rejection_reason).select(
        "record_id",
        "file_name",
        "row_fault",
        posexplode_outer(when(col("row_fault").isNull(), col("features"))).alias(
            "pos", "vec"
        ),
    )
    return exploded.select(
        "record_id",
        coalesce("pos", lit(WHOLE_ROW_POS)).alias("pos"),
        "file_name",
        "vec",
        coalesce("row_fault", vector_rejection_reason(col("vec"), width)).alias(
            "reason"
        ),
    )
