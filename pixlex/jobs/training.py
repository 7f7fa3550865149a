"""Training jobs that fit a k-means codebook or a PCA model on a descriptor table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pixlex.jobs.arguments import check_counts, check_paths
from pixlex.operators.codebook import Codebook
from pixlex.operators.descriptors import explode_descriptors
from pixlex.operators.kmeans import KMeansResult, fit_kmeans
from pixlex.operators.pca import fit_pca, build_loadings_table
from pixlex.schemas import SNAPSHOT_SCHEMA
from pixlex.sources.descriptors import read_descriptors
from pixlex.sources.files import Location
from pixlex.sources.projections import load_projection, save_projection
from pixlex.sources.snapshots import (
    list_complete_snapshots,
    find_snapshot,
    read_codebook,
    validate_run_folder,
    write_snapshot,
)

log = logging.getLogger(__name__)


def train(
    spark: SparkSession,
    descriptors: str,
    output: str,
    k: int | None = None,
    init: str = "k-means++",
    start: str | None = None,
    seed: int = 0,
    max_iter: int = 10,
    tol: float = 0.0,
    resume: bool = False,
) -> DataFrame:
    """Train a visual vocabulary with k-means, writing a snapshot after every iteration.

    Initializes from ``k`` sampled centroids, or from the codebook or snapshot at ``start``. A new run overwrites any
    previous run at ``output``. With ``resume``, an interrupted run continues from its last complete snapshot
    and a finished run is left unchanged. Returns the history of the iterations run by this call.
    """
    check_counts(k=k, max_iter=max_iter)
    if (k is None) == (start is None):
        raise ValueError("give either k or a codebook to start from")
    check_paths(
        spark,
        [descriptors, find_snapshot(spark, start)] if start else [descriptors],
        output,
    )
    validate_run_folder(Location(spark, output))

    snapshots = list_complete_snapshots(spark, output) if resume else {}
    first_iteration = max(snapshots, default=-1) + 1
    start = snapshots.get(first_iteration - 1, start)
    initialization = Codebook.collect(read_codebook(spark, start)) if start else init
    if snapshots and (
        first_iteration >= max_iter or _read_snapshot_loss(spark, start) <= tol
    ):
        result = KMeansResult(initialization, {})
    else:
        result = fit_kmeans(
            explode_descriptors(read_descriptors(spark, descriptors)),
            k,
            initialization,
            seed,
            max_iter,
            tol,
            first_iteration=first_iteration,
            on_snapshot=lambda snapshot, iteration: write_snapshot(
                snapshot, output, iteration
            ),
        )
    log.info("final centres %s:\n%s", result.codebook.ids, result.codebook.centroids)
    return result.history(spark)


def fit_projection(
    spark: SparkSession, descriptors: str, output: str, components: int = 2
) -> DataFrame:
    """Fit PCA on all descriptors and save the model. Returns the reloaded model's loadings."""
    check_counts(components=components)
    check_paths(spark, [descriptors], output)
    save_projection(
        spark,
        fit_pca(explode_descriptors(read_descriptors(spark, descriptors)), components),
        output,
    )
    return spark.createDataFrame(build_loadings_table(load_projection(spark, output)))


def _read_snapshot_loss(spark: SparkSession, snapshot: str) -> float:
    row = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot).select("loss").first()
    return float(row.loss) if row else 0.0
