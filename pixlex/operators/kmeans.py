"""Train a single codebook with k-means, recording every iteration."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, count_distinct, explode, lit

from pixlex.functions.arrays import from_matrix, to_raw_matrix
from pixlex.operators.blocks import PARTIAL_SUMS_SCHEMA, Blocks, merge_sums
from pixlex.operators.centroids import (
    compact_members,
    group_batches_for_flush,
    iteration_summary,
    member_lists,
)
from pixlex.operators.codebook import Codebook
from pixlex.operators.descriptors import POINT_KEY
from pixlex.operators.lloyd import (
    COUNT,
    VALUES,
    Step,
    accumulate_cluster_sums,
    lloyd_step,
)
from pixlex.operators.seeding import init_uniform, seed_models, cache_training_blocks
from pixlex.workspace import materialize

log = logging.getLogger(__name__)

INIT_METHODS = ("k-means++", "uniform")
HISTORY_SCHEMA = "iteration int, cluster_id long, centroid array<double>, cluster_size long, loss double, sse double"


@dataclass(frozen=True)
class KMeansResult:
    """The final codebook and the training steps, keyed by iteration number."""

    codebook: Codebook
    steps: dict[int, Step]

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one ``HISTORY_SCHEMA`` row per iteration and cluster; ``sse`` uses the updated centroid."""
        tables = [
            step.table_after()
            .add_column(0, "iteration", [np.full(len(step.ids), iteration, np.int32)])
            .add_column(4, "loss", [np.full(len(step.ids), step.loss)])
            for iteration, step in self.steps.items()
        ]
        return spark.createDataFrame(
            pa.concat_tables(tables) if tables else [], HISTORY_SCHEMA
        )


def fit_kmeans(
    points: DataFrame,
    k: int | None = None,
    init: str | Codebook = "k-means++",
    seed: int = 0,
    max_iter: int = 10,
    tol: float = 0.0,
    key: Sequence[str] = POINT_KEY,
    first_iteration: int = 0,
    on_snapshot: Callable[[DataFrame, int], None] | None = None,
) -> KMeansResult:
    """Cluster the points' ``vec`` values, starting from ``k`` sampled centroids or from a given codebook.

    Training ends after the first iteration whose loss is at most ``tol``, or after iteration
    ``max_iter - 1``. Integer sums are exact, so descriptors converge to a loss of 0; real-valued vectors
    need a small ``tol``.

    ``on_snapshot(snapshot, iteration)`` is called every iteration with the updated centroids and the ``file_name`` of
    each member they were computed from. An iteration is one pass over the points, with or without the callback.
    """
    if not isinstance(init, Codebook) and (init not in INIT_METHODS or k is None):
        raise ValueError(
            f"init must be a codebook, or one of {INIT_METHODS} together with k"
        )
    steps = {}
    with cache_training_blocks(
        points, ["vec", "file_name"] if on_snapshot else ["vec"], key, seed
    ) as blocks:
        if isinstance(init, Codebook):
            codebook = init
        elif init == "uniform":
            codebook = Codebook.collect(init_uniform(points, k, seed, key))
        else:
            (seeds,) = seed_models(blocks, [k], seed)
            seeds.require_complete()
            codebook = seeds.codebook
        if not len(codebook):
            raise ValueError("there are no centres to start from")

        for iteration in range(first_iteration, max_iter):
            if on_snapshot:
                step = _run_step_with_snapshot(blocks, codebook, iteration, on_snapshot)
            else:
                step = lloyd_step(blocks, {0: codebook})[0]
            log.info(
                "iteration %d: loss %r over %d clusters",
                iteration,
                step.loss,
                len(step.ids),
            )
            steps[iteration], codebook = step, step.codebook
            if step.loss <= tol:
                break
    return KMeansResult(codebook, steps)


def run_kmeans_iteration(points: DataFrame, codebook: Codebook) -> DataFrame:
    """Run one k-means iteration and return statistics for each non-empty cluster.

    The result has ``centroid``, ``cluster_size``, ``n_images``, ``shift`` (squared distance the centroid moved) and
    ``loss`` (the sum of all shifts).
    """
    partial_aggregates = materialize(
        _compute_partial_aggregates(points.select("file_name", "vec"), codebook)
    )
    step = _step_from_aggregates(partial_aggregates, codebook)
    image_counts = (
        partial_aggregates.select(
            "cluster_id", explode(array_distinct("images")).alias("file_name")
        )
        .groupBy("cluster_id")
        .agg(count_distinct("file_name").alias("n_images"))
    )
    updated_centroids = points.sparkSession.createDataFrame(
        step.table_after().append_column("shift", [step.shifts])
    )
    return image_counts.join(updated_centroids, "cluster_id").select(
        "cluster_id",
        "centroid",
        "cluster_size",
        "n_images",
        "shift",
        lit(step.loss).alias("loss"),
    )


def _run_step_with_snapshot(
    blocks: Blocks, codebook: Codebook, iteration: int, on_snapshot: Callable
) -> Step:
    partial_aggregates = _compute_partial_aggregates(blocks, codebook).persist()
    try:
        step = _step_from_aggregates(partial_aggregates, codebook)
        on_snapshot(
            iteration_summary(step.codebook, partial_aggregates, step.loss), iteration
        )
    finally:
        partial_aggregates.unpersist()
    return step


def _sums_shape(codebook: Codebook) -> tuple[int, int]:
    return len(codebook), VALUES + codebook.centroids.shape[1]


def _step_from_aggregates(partial_aggregates: DataFrame, codebook: Codebook) -> Step:
    return Step.from_sums(
        codebook, merge_sums(partial_aggregates, _sums_shape(codebook))
    )


def _compute_partial_aggregates(
    points: DataFrame | Blocks, codebook: Codebook
) -> DataFrame:
    """Assign points to clusters in one pass, emitting bounded lists of member file names with their partial sums."""
    ids = codebook.ids
    centroids = codebook.centroids
    shape = _sums_shape(codebook)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)

        def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return compact_members(
                accumulate_cluster_sums(sums, to_raw_matrix(batch["vec"]), centroids),
                batch["file_name"],
            )

        for buffered_batches in group_batches_for_flush(map(assign_batch, batches)):
            for members in member_lists(buffered_batches):
                cluster_idx = members["cluster_id"].to_numpy()
                columns = [
                    ids[cluster_idx],
                    members["images"],
                    cluster_idx * shape[1],
                    from_matrix(sums[cluster_idx]),
                ]
                yield pa.record_batch(
                    columns, ["cluster_id", "images", "start", "sums"]
                )
            sums.fill(0.0)

    return points.mapInArrow(
        aggregate_partition,
        f"cluster_id long, images array<string>, {PARTIAL_SUMS_SCHEMA}",
    )
