"""Streaming jobs that monitor how well the vocabulary fits incoming data and update it online."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from pixlex.functions.arrays import from_matrix, to_matrix
from pixlex.operators.assignment import quantize
from pixlex.operators.blocks import aggregate_sums
from pixlex.operators.codebook import Codebook
from pixlex.operators.descriptors import explode_descriptors
from pixlex.operators.histograms import with_shares
from pixlex.operators.lloyd import COUNT, VALUES, accumulate_cluster_sums
from pixlex.schemas import CODEBOOK_SCHEMA
from pixlex.sources.generations import GENERATION_COLUMN, GenerationStore
from pixlex.streaming.runner import start

DAILY_FIT_SCHEMA = "day date, cluster_id long, n_descriptors long, mean_error double"
ONLINE_CODEBOOK_SCHEMA = f"{CODEBOOK_SCHEMA}, n_descriptors long, sums array<double>"


def start_daily_fit_metrics(
    descriptors: DataFrame,
    codebook: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track descriptor counts and mean quantization error per extraction day and cluster.

    Late rows update the metrics for their extraction day. The state store holds one row per day and cluster, and
    each micro-batch writes only the metrics that changed.
    """
    dated_df = descriptors.withColumn("day", col("extracted_at").cast("date")).filter(
        "day IS NOT NULL"
    )
    metrics_df = (
        quantize(explode_descriptors(dated_df, "day").select("day", "vec"), codebook)
        .groupBy("day", "cluster_id")
        .agg(count("*").alias("n_descriptors"), avg("dist2").alias("mean_error"))
    )
    # Metrics are cumulative rather than deltas, so appending them again on a batch retry is safe.
    metrics_store = GenerationStore(descriptors.sparkSession, output)
    writer = metrics_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: metrics_store.append(batch_df)
    )
    return start(writer, output, interval)


def read_daily_fit_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest metrics from ``start_daily_fit_metrics``, adding each cluster's ``share`` of the daily count."""
    latest_values = [
        max_by(name, GENERATION_COLUMN).alias(name)
        for name in ("n_descriptors", "mean_error")
    ]
    metrics_df = (
        GenerationStore(spark, output)
        .read(DAILY_FIT_SCHEMA)
        .groupBy("day", "cluster_id")
        .agg(*latest_values)
    )
    metrics_df = with_shares(metrics_df, ["day"], "n_descriptors")
    return metrics_df.select(
        "day", "cluster_id", "n_descriptors", "share", "mean_error"
    )


def start_online_codebook(
    descriptors: DataFrame,
    codebook: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run online k-means: each centroid is the mean of its initial position and all descriptors assigned to it so far.

    Each model is derived from the previous micro-batch's model and saved under its batch id, so a batch
    replayed after a restart is not applied twice.
    """
    spark = descriptors.sparkSession
    initial_codebook = Codebook.collect(codebook)
    model_store = GenerationStore(spark, output)

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        counts = np.zeros(len(initial_codebook), np.int64)
        sums = initial_codebook.centroids
        if batch_id:
            previous_model = (
                model_store.read(ONLINE_CODEBOOK_SCHEMA, [batch_id - 1])
                .toArrow()
                .sort_by("cluster_id")
            )
            counts = previous_model["n_descriptors"].to_numpy()
            sums = to_matrix(previous_model["sums"])
        batch_sums = _compute_cluster_sums(
            explode_descriptors(batch_df), sums / (counts + 1)[:, None]
        )
        counts = counts + batch_sums[:, COUNT].astype(np.int64)
        sums = sums + batch_sums[:, VALUES:]
        model = Codebook(initial_codebook.ids, sums / (counts + 1)[:, None]).to_table()
        model = model.append_column("n_descriptors", [counts]).append_column(
            "sums", from_matrix(sums)
        )
        model_store.write_once(
            batch_id, spark.createDataFrame(model, ONLINE_CODEBOOK_SCHEMA).coalesce(1)
        )

    return start(descriptors.writeStream.foreachBatch(update_model), output, interval)


def read_online_codebook(
    spark: SparkSession, output: str, codebook: DataFrame
) -> DataFrame:
    """Read the latest model from ``start_online_codebook``, falling back to ``codebook`` before the first batch."""
    model_store = GenerationStore(spark, output)
    if latest := model_store.numbers()[-1:]:
        return model_store.read(ONLINE_CODEBOOK_SCHEMA, latest).select(
            "cluster_id", "centroid", "n_descriptors"
        )
    return codebook.select(
        "cluster_id", "centroid", lit(0).cast("long").alias("n_descriptors")
    )


def _compute_cluster_sums(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def accumulate_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        accumulate_cluster_sums(sums, to_matrix(batch["vec"]), centroids)

    return aggregate_sums(
        points.select("vec"),
        (len(centroids), VALUES + centroids.shape[1]),
        accumulate_batch,
    )
