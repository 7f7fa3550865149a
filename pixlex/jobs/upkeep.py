"""Batch and streaming jobs that incrementally update stored tables and indexes.

Batch writes are append-only. Pass ``compact`` periodically to also rewrite the data without superseded rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pixlex.jobs.arguments import check_counts, check_paths
from pixlex.operators.assignment import quantize
from pixlex.operators.codebook import Codebook
from pixlex.operators.descriptors import explode_descriptors
from pixlex.operators.kmeans import fit_kmeans
from pixlex.schemas import (
    ANNOTATION_DOCS_SCHEMA,
    DESCRIPTORS_SCHEMA,
    IMAGE_FILES_SCHEMA,
)
from pixlex.sources import current, indexes
from pixlex.sources.descriptors import read_descriptors
from pixlex.sources.snapshots import find_snapshot, read_codebook
from pixlex.streaming.intake import (
    read_extractions,
    read_intake,
    start_extraction,
    start_intake,
)
from pixlex.streaming.runner import read_inbox_stream


def upsert(
    spark: SparkSession, batch: str, table: str, compact: bool = False
) -> DataFrame:
    """Upsert a batch of descriptor rows into a table of the latest extraction per image."""
    check_paths(spark, [batch], table)
    current.upsert_descriptors(read_descriptors(spark, batch), table)
    if compact:
        current.get_descriptors_table(spark, table).compact()
    return current.read_current_descriptors(spark, table)


def update_index(
    spark: SparkSession, batch: str, snapshot: str, index: str, compact: bool = False
) -> DataFrame:
    """Merge a batch of descriptor rows into an inverted index. Use the same snapshot for every batch."""
    check_paths(spark, [batch, find_snapshot(spark, snapshot)], index)
    indexes.update_live_index(
        read_descriptors(spark, batch), read_codebook(spark, snapshot), index
    )
    if compact:
        indexes.live_index(spark, index).compact()
    return indexes.read_live_index(spark, index)


def refresh(
    spark: SparkSession, table: str, start: str, output: str, max_iter: int = 10
) -> DataFrame:
    """Refine a codebook on a table's current extractions, rebuild the index, and publish both atomically.

    ``start`` is a codebook, a snapshot, or the output path itself to continue from the last published version. Searches
    on the output see the previous codebook and index until the new ones are complete. Returns the published postings.
    """
    check_counts(max_iter=max_iter)
    check_paths(spark, [table], output)
    points = explode_descriptors(read_descriptors(spark, table))
    codebook = read_codebook(spark, start)
    if not points.isEmpty():
        codebook = fit_kmeans(
            points, init=Codebook.collect(codebook), max_iter=max_iter
        ).codebook.to_frame(spark)
    grouped = quantize(points.select("file_name", "vec"), codebook).groupBy(
        "cluster_id", "file_name"
    )
    indexes.publish_index(
        codebook.coalesce(1),
        grouped.agg(count("*").alias("n"), F.sum("dist2").alias("sse")),
        output,
    )
    return indexes.read_published_index(spark, output)[1]


def merge_labels(
    spark: SparkSession, delivery: str, table: str, compact: bool = False
) -> DataFrame:
    """Upsert a Parquet batch of annotation documents into a table of the current categories per image."""
    check_paths(spark, [delivery], table)
    current.upsert_labels(
        spark.read.schema(ANNOTATION_DOCS_SCHEMA).parquet(str(delivery)), table
    )
    if compact:
        current.get_labels_table(spark, table).compact()
    return current.read_current_labels(spark, table)


def watch_images(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream image file listings from the ``inbox`` directory and extract their descriptors.

    Stops after processing all available data, unless a trigger ``interval`` such as "1 minute" is given.
    """
    check_counts(batch_bytes=batch_bytes)
    check_paths(spark, [inbox], output)
    files = read_inbox_stream(spark, inbox, IMAGE_FILES_SCHEMA, batch_bytes)
    start_extraction(
        files, output, spark.sparkContext.defaultParallelism, interval
    ).awaitTermination()
    return read_extractions(spark, output)


def watch_descriptors(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream descriptor rows from the ``inbox`` directory, validate them, and write deduplicated extractions.

    Stops after processing all available data, unless a trigger ``interval`` such as "1 minute" is given.
    """
    check_counts(batch_bytes=batch_bytes)
    check_paths(spark, [inbox], output)
    start_intake(
        read_inbox_stream(spark, inbox, DESCRIPTORS_SCHEMA, batch_bytes),
        output,
        interval,
    ).awaitTermination()
    return read_intake(spark, output)
