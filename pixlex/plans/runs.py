"""Analyses of the stored training runs."""

from pyspark.sql import DataFrame, SparkSession

from pixlex.jobs.reports import analyze
from pixlex.operators import evaluation
from pixlex.operators.charts import chart_series, trajectory_frames
from pixlex.operators.descriptors import get_latest_extractions
from pixlex.operators.history import (
    track_centroid_movement,
    compute_membership_churn,
    postings,
    compute_snapshot_errors,
)
from pixlex.operators.labels import join_member_labels
from pixlex.plans.collection import Collection
from pixlex.schemas import ANALYSIS_REPORT_SCHEMA, VISUAL_REPORT_SCHEMA
from pixlex.sources.reports import read_report, write_report
from pixlex.sources.tables import register_views
from pixlex.workspace import create_scratch_folder

COVERAGE_SQL = """
WITH members AS (SELECT DISTINCT run_id, explode(images) AS file_name FROM IterationSummary),
described AS (SELECT DISTINCT file_name FROM images WHERE size(features) > 0),
coverage AS (
    SELECT run_id, count(*) AS n_images, count(described.file_name) AS n_described
    FROM members LEFT JOIN described ON members.file_name = described.file_name
    GROUP BY run_id
),
runs AS (SELECT run_id, count(DISTINCT snapshot_dir) AS n_snapshots FROM IterationSummary GROUP BY run_id)
SELECT run_id, n_snapshots, n_images, n_described FROM runs JOIN coverage USING (run_id)
"""


def analyze_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, loss, PCA coordinates and label purity of each cluster in each stored iteration."""
    input_paths = map(
        Collection(spark, data_dir).path,
        ["cluster_snapshots", "label_lists", "pca_model"],
    )
    return analyze(spark, *input_paths, create_scratch_folder(spark, "reports"))


def export_trajectory_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the visual report as CSV and build the cluster trajectory chart frames from the export."""
    collection = Collection(spark, data_dir)
    return trajectory_frames(
        _round_trip_csv(
            evaluation.visual_report(collection.history(), collection.projection()),
            VISUAL_REPORT_SCHEMA,
        )
    )


def export_loss_purity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analysis report as CSV and build the loss and purity chart series from the export."""
    collection = Collection(spark, data_dir)
    report = _round_trip_csv(
        evaluation.analysis_report(collection.history(), collection.labels()),
        ANALYSIS_REPORT_SCHEMA,
    )
    return chart_series(report, "loss", "cluster_purity")


def sql_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Spark SQL to count how many of each run's images still have features in the descriptor table."""
    collection = Collection(spark, data_dir)
    register_views(
        images=collection.descriptors(),
        IterationSummary=collection.table("cluster_snapshots"),
    )
    return spark.sql(COVERAGE_SQL)


def cluster_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored cluster's super-category distribution from its members' image labels."""
    collection = Collection(spark, data_dir)
    return evaluation.cluster_label_counts(
        join_member_labels(
            postings(collection.history()), collection.labels(), hot=True
        )
    )


def find_unlabelled_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clustered images that have no labels. Check these before relying on purity scores."""
    collection = Collection(spark, data_dir)
    return evaluation.unlabelled_members(collection.history(), collection.labels())


def compare_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by final purity and report their convergence, to help select a snapshot for search."""
    collection = Collection(spark, data_dir)
    return evaluation.rank_runs(collection.history(), collection.labels())


def centroid_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each centroid's shift between consecutive snapshots and detect swapped cluster IDs."""
    return track_centroid_movement(Collection(spark, data_dir).history())


def membership_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members that changed cluster between consecutive stored iterations of each run."""
    return compute_membership_churn(Collection(spark, data_dir).history())


def measure_snapshot_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored snapshot's squared error on the latest descriptors of its run's images."""
    collection = Collection(spark, data_dir)
    return compute_snapshot_errors(
        collection.history(), get_latest_extractions(collection.descriptors())
    )


def _round_trip_csv(report: DataFrame, schema: str) -> DataFrame:
    path = f"{create_scratch_folder(report.sparkSession, 'export')}/report"
    write_report(report, path, "csv")
    return read_report(report.sparkSession, path, schema, "csv")
