"""Evaluate clusters against the labels of their members' images, and build reports on training runs.

*Purity* is T / (N * U), for a cluster with N member descriptors, T label occurrences among them and U distinct
labels: the mean share of a label. It is not majority-class purity, and can exceed 1 if label lists contain duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log2,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from pixlex.operators.history import (
    CLUSTER_KEY,
    get_latest_snapshots,
    postings,
    summarize_run_iterations,
    stored_clusters,
)
from pixlex.operators.labels import join_member_labels
from pixlex.operators.pca import Projection, project_centroids
from pixlex.operators.ranking import rank_large_groups

PURITY_DECIMALS = 9


def cluster_label_counts(
    labelled: DataFrame, cluster_key: Sequence[str] = CLUSTER_KEY
) -> DataFrame:
    """Aggregate member counts with ``labels`` into each ``label``'s count ``n`` and ``share`` of its cluster.

    Unlabelled members count toward the size of the cluster.
    """
    size = F.sum("members").over(Window.partitionBy(*cluster_key))
    counts = _count_labels(labelled, cluster_key).select(
        *cluster_key, "label", "n", (col("n") / size).alias("share")
    )
    return counts.filter(col("label").isNotNull())


def cluster_purity(
    history: DataFrame, labels: DataFrame, on_missing: str = "empty"
) -> DataFrame:
    """Compute ``cluster_size`` and ``cluster_purity`` per stored cluster. Purity is null for unlabelled clusters."""
    label_counts = _count_labels(
        join_member_labels(postings(history), labels, on_missing, hot=True), CLUSTER_KEY
    )
    return label_counts.groupBy(*CLUSTER_KEY).agg(
        F.sum("members").alias("cluster_size"), _purity()
    )


def label_agreement(histogram: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute size, distinct label count, purity, top label and its share, and entropy (bits) per non-empty cluster."""
    label_counts = _count_labels(join_member_labels(histogram, labels), ["cluster_id"])
    label_counts = label_counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("cluster_id"))
    )
    label_sort_key = when(col("label").isNotNull(), struct(-col("n"), "label"))
    return label_counts.groupBy("cluster_id").agg(
        F.sum("members").alias("cluster_size"),
        count("label").alias("n_labels"),
        _purity(),
        F.min(label_sort_key)["label"].alias("top_label"),
        F.max("share").alias("top_share"),
        F.sum(col("share") * log2(1 / col("share"))).alias("entropy"),
    )


def _count_labels(labelled: DataFrame, cluster_key: Sequence[str]) -> DataFrame:
    """Count occurrences ``n`` per cluster and ``label``, grouping unlabelled members under a null label.

    ``members`` counts each member under its first label only, so that it sums to the size of the cluster.
    """
    exploded = labelled.select(
        *cluster_key, "n", posexplode_outer("labels").alias("place", "label")
    )
    return exploded.groupBy(*cluster_key, "label").agg(
        F.sum(when(col("label").isNotNull(), col("n"))).alias("n"),
        F.sum(when(col("place") > 0, 0).otherwise(col("n"))).alias("members"),
    )


def _purity() -> Column:
    return try_divide(F.sum("n"), F.sum("members") * count("label")).alias(
        "cluster_purity"
    )


def unlabelled_members(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the unlabelled images in each run's latest snapshot, with a ``reason`` of ``no_row`` or ``no_labels``."""
    images = (
        postings(get_latest_snapshots(history))
        .groupBy("run_id", "file_name")
        .agg(F.sum("n").alias("n_descriptors"), count("*").alias("n_clusters"))
    )
    reason = when(col("labels").isNull(), "no_row").when(
        F.size("labels") == 0, "no_labels"
    )
    with_reason = join_member_labels(
        images, labels, on_missing="null", hot=True
    ).withColumn("reason", reason)
    return with_reason.dropna(subset="reason").select(
        "run_id", "file_name", "reason", "n_descriptors", "n_clusters"
    )


def visual_report(history: DataFrame, model: Projection) -> DataFrame:
    """Report the projected position and size of every cluster in every iteration."""
    projected = project_centroids(stored_clusters(history), model)
    return projected.select(*CLUSTER_KEY, "component1", "component2", "cluster_size")


def analysis_report(
    history: DataFrame, labels: DataFrame, on_missing: str = "empty"
) -> DataFrame:
    """Report the loss and purity of every cluster in every iteration."""
    losses = stored_clusters(history).select(*CLUSTER_KEY, "loss")
    return losses.join(cluster_purity(history, labels, on_missing), CLUSTER_KEY).drop(
        "cluster_size"
    )


def full_report(
    history: DataFrame, labels: DataFrame, model: Projection, on_missing: str = "empty"
) -> DataFrame:
    """Compute the columns of ``visual_report`` and ``analysis_report`` in a single pass over the member lists."""
    projected = project_centroids(stored_clusters(history).drop("cluster_size"), model)
    return projected.join(
        cluster_purity(history, labels, on_missing), CLUSTER_KEY
    ).select(
        *CLUSTER_KEY,
        "cluster_size",
        "loss",
        "component1",
        "component2",
        "cluster_purity"
    )


def rank_runs(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Summarize each run's latest snapshot and ``rank`` the runs by purity, weighted by cluster size."""
    latest = get_latest_snapshots(history)
    clusters = cluster_purity(latest, labels).join(
        stored_clusters(latest).select(*CLUSTER_KEY, "loss"), CLUSTER_KEY
    )
    weight = when(col("cluster_purity").isNotNull(), col("cluster_size"))
    final_metrics = clusters.groupBy("run_id").agg(
        count("*").cast("int").alias("n_clusters"),
        F.max("loss").alias("loss"),
        (F.max("loss") == 0).alias("converged"),
        (F.sum(weight * col("cluster_purity")) / F.sum(weight)).alias("purity"),
    )
    order = [F.round("purity", PURITY_DECIMALS).desc_nulls_last(), "run_id"]
    return rank_large_groups(
        summarize_run_iterations(history).join(final_metrics, "run_id"), [], order
    )
