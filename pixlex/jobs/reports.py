"""Jobs that report on training runs and export chart data."""

from pyspark.sql import DataFrame, SparkSession

from pixlex.jobs.arguments import check_paths
from pixlex.operators.charts import chart_series, trajectory_frames
from pixlex.operators.evaluation import full_report
from pixlex.operators.history import CLUSTER_KEY
from pixlex.schemas import ANALYSIS_REPORT_SCHEMA, VISUAL_REPORT_SCHEMA
from pixlex.sources.labels import read_label_map
from pixlex.sources.projections import load_projection
from pixlex.sources.reports import read_report, write_report
from pixlex.sources.snapshots import read_history
from pixlex.workspace import materialize


def analyze(
    spark: SparkSession,
    snapshots: str,
    labels: str,
    model: str,
    output: str,
    on_missing: str = "empty",
) -> DataFrame:
    """Write the visual report (position, size) and the analysis report (loss, purity) for saved training runs."""
    check_paths(spark, [snapshots, labels, model], output)
    history = read_history(spark, snapshots)
    projection = load_projection(spark, model)
    report = materialize(
        full_report(history, read_label_map(spark, labels), projection, on_missing)
    )
    write_report(
        report.select(*CLUSTER_KEY, "component1", "component2", "cluster_size"),
        f"{output}/visual",
    )
    write_report(
        report.select(*CLUSTER_KEY, "loss", "cluster_purity"), f"{output}/analysis"
    )
    return report


def read_reports(spark: SparkSession, reports: str) -> DataFrame:
    """Read both reports written by ``analyze`` and join them on the cluster key."""
    visual, analysis = _read_report_pair(spark, reports)
    return visual.join(analysis, CLUSTER_KEY).select(
        *CLUSTER_KEY,
        "cluster_size",
        "loss",
        "component1",
        "component2",
        "cluster_purity",
    )


def export_charts(spark: SparkSession, reports: str, output: str) -> DataFrame:
    """Export both reports, the trajectory chart frames and the loss and purity series as CSV."""
    check_paths(spark, [reports], output)
    visual, analysis = _read_report_pair(spark, reports)
    tables = {
        "visual": visual,
        "analysis": analysis,
        "frames": trajectory_frames(visual),
        "series": chart_series(analysis, "loss", "cluster_purity"),
    }
    for name, table in tables.items():
        write_report(table, f"{output}/{name}", "csv")
    return tables["frames"]


def _read_report_pair(spark: SparkSession, reports: str) -> tuple[DataFrame, DataFrame]:
    visual = read_report(spark, f"{reports}/visual", VISUAL_REPORT_SCHEMA)
    return visual, read_report(spark, f"{reports}/analysis", ANALYSIS_REPORT_SCHEMA)
