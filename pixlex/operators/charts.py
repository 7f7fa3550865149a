"""Data preparation for the animated charts of a training run. Rendering is left to a charting tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    format_string,
    map_from_entries,
    struct,
    try_element_at,
)

from pixlex.operators.ranking import rank_small_groups

# Padding around the clusters on each axis, and the format string for cluster labels.
AXIS_PADDING = 30
CLUSTER_LABEL = "cluster_%d"


def axis_ranges(projections: DataFrame, padding: float = AXIS_PADDING) -> DataFrame:
    """Return the bounding box of each run's clusters across all iterations, with ``padding`` on every side."""
    return projections.groupBy("run_id").agg(*_axis_range_exprs(padding))


def trajectory_frames(
    projections: DataFrame, padding: float = AXIS_PADDING
) -> DataFrame:
    """Build one animation frame per run and iteration, each with all of the run's clusters and its axis ranges.

    ``x``, ``y`` and ``cluster_size`` are null where a cluster is absent from an iteration.
    """
    runs = projections.groupBy("run_id").agg(
        collect_set("iteration").alias("iterations"), *_axis_range_exprs(padding)
    )
    point = struct(
        col("component1").alias("x"), col("component2").alias("y"), "cluster_size"
    )
    trajectories = projections.groupBy("run_id", "cluster_id").agg(
        map_from_entries(collect_list(struct("iteration", point))).alias("stops")
    )
    frames = trajectories.join(runs, "run_id").withColumn(
        "iteration", explode("iterations")
    )
    return frames.withColumn("stop", try_element_at("stops", "iteration")).select(
        "run_id",
        "iteration",
        "cluster_id",
        "stop.*",
        "x_min",
        "x_max",
        "y_min",
        "y_max",
    )


def chart_series(analysis: DataFrame, *metric_cols: str) -> DataFrame:
    """Return the given metrics by ``cluster_label``, with each bar's ``position`` in its run's animation."""
    ranked = rank_small_groups(analysis, ["run_id"], ["iteration", "cluster_id"])
    label = format_string(CLUSTER_LABEL, "cluster_id").alias("cluster_label")
    return ranked.select(
        "run_id", col("rank").alias("position"), "iteration", label, *metric_cols
    )


def loss_series(analysis: DataFrame) -> DataFrame:
    """Return the data series for the loss chart."""
    return chart_series(analysis, "loss")


def purity_series(analysis: DataFrame) -> DataFrame:
    """Return the data series for the purity chart."""
    return chart_series(analysis, "cluster_purity")


def _axis_range_exprs(padding: float) -> list[Column]:
    return [
        bound
        for axis, column in (("x", "component1"), ("y", "component2"))
        for bound in (
            (F.min(column) - padding).alias(f"{axis}_min"),
            (F.max(column) + padding).alias(f"{axis}_max"),
        )
    ]
