"""Streaming jobs, backfilled from the stored tables.

Rows are replayed in micro-batches. Each job stops after a micro-batch and restarts for the next.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, size

from pixlex.functions.vectors import element_sum
from pixlex.operators.extraction import OK, was_decoded
from pixlex.plans.collection import Collection, period_index, bucket_index
from pixlex.streaming import intake, pairing, searches, vocabulary
from pixlex.streaming.runner import replay
from pixlex.workspace import create_scratch_folder

NUM_MICRO_BATCHES = 3
WEEK_STARTS = ("2024-03-08", "2024-03-15", "2024-03-22")


def stream_extract_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract descriptors from incoming files, and report how many were stored for each file."""
    output_dir = create_scratch_folder(spark, "extraction")
    for files_df in _replay_micro_batches(
        Collection(spark, data_dir).table("image_files"), "path"
    ):
        intake.start_extraction(
            files_df, output_dir, spark.sparkContext.defaultParallelism
        ).awaitTermination()
    return intake.read_extractions(spark, output_dir).select(
        col("file_name").alias("path"),
        col("modified_at").cast("date").alias("day"),
        was_decoded(col("status")).alias("decoded"),
        size("features").alias("n_descriptors"),
    )


def stream_descriptor_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate incoming descriptor rows, and summarize the accepted records."""
    output_dir = create_scratch_folder(spark, "intake")
    for stream_df in _replay_micro_batches(
        Collection(spark, data_dir).descriptors(), "record_id"
    ):
        intake.start_intake(stream_df, output_dir).awaitTermination()
    accepted_df = intake.read_intake(spark, output_dir).filter(col("status") == OK)
    return accepted_df.select(
        "file_name",
        col("extracted_at").cast("date").alias("day"),
        size("features").alias("n_descriptors"),
        element_sum(flatten("features")).alias("value_sum"),
    )


def stream_ranked_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cluster search on every descriptor row as it arrives."""
    collection = Collection(spark, data_dir)
    output_dir = create_scratch_folder(spark, "ranked-clusters")
    for stream_df in _replay_micro_batches(collection.descriptors(), "record_id"):
        searches.start_cluster_search(
            stream_df, collection.codebook(), output_dir
        ).awaitTermination()
    return searches.read_ranked_clusters(spark, output_dir)


def stream_standing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an incoming image's descriptors are similar to a saved query."""
    collection = Collection(spark, data_dir)
    output_dir = create_scratch_folder(spark, "alerts")
    queries_df = collection.table("query_descriptors")
    for stream_df in _replay_micro_batches(collection.descriptors(), "record_id"):
        searches.start_saved_search_alerts(
            stream_df, queries_df, collection.codebook(), output_dir
        ).awaitTermination()
    return searches.read_alerts(spark, output_dir)


def stream_daily_codebook_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily cluster distribution and quantization error of incoming descriptors."""
    collection = Collection(spark, data_dir)
    output_dir = create_scratch_folder(spark, "daily-fit")
    for stream_df in _replay_micro_batches(collection.descriptors(), "record_id"):
        vocabulary.start_daily_fit_metrics(
            stream_df, collection.codebook(), output_dir
        ).awaitTermination()
    return vocabulary.read_daily_fit_metrics(spark, output_dir)


def stream_online_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the vocabulary with online k-means over weekly batches of descriptors."""
    collection = Collection(spark, data_dir)
    output_dir = create_scratch_folder(spark, "online-codebook")
    for stream_df in replay(
        collection.descriptors(),
        period_index("extracted_at", *WEEK_STARTS),
        len(WEEK_STARTS) + 1,
    ):
        vocabulary.start_online_codebook(
            stream_df, collection.codebook(), output_dir
        ).awaitTermination()
    return vocabulary.read_online_codebook(spark, output_dir, collection.codebook())


def stream_label_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming image files to their annotations, regardless of arrival order."""
    collection = Collection(spark, data_dir)
    output_dir = create_scratch_folder(spark, "pairing")
    paths_df = collection.table("image_files").select("path")
    for files_df, documents_df in zip(
        _replay_micro_batches(paths_df, "path"),
        _replay_micro_batches(collection.table("annotation_docs"), "doc_id"),
    ):
        pairing.start_file_annotation_join(
            files_df, documents_df, output_dir
        ).awaitTermination()
    return pairing.read_pairs(spark, output_dir)


def _replay_micro_batches(df: DataFrame, key_col: str) -> Iterator[DataFrame]:
    return replay(df, bucket_index(key_col, NUM_MICRO_BATCHES), NUM_MICRO_BATCHES)
