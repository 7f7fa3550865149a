"""Cluster size, centroid movement and membership metrics from stored training snapshots.

A *history* has the columns ``run_id``, ``iteration``, ``cluster_id``, ``centroid``, ``images`` and ``loss``.
``images`` has one entry per member descriptor, and a large cluster's entries may be spread over several rows.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pixlex.functions.arrays import to_matrix, with_columns
from pixlex.functions.distances import nearest, squared_norms
from pixlex.functions.names import iteration_number
from pixlex.functions.vectors import filter_valid_vectors
from pixlex.operators.bounds import join_lookup, join_skewed
from pixlex.workspace import materialize

SNAPSHOT_KEY = ["run_id", "iteration"]
CLUSTER_KEY = [*SNAPSHOT_KEY, "cluster_id"]
DESCRIPTORS_PER_PART = 50_000


def parse_history(raw_snapshots: DataFrame) -> DataFrame:
    """Convert stored snapshots, which have a ``snapshot_dir`` and a string ``loss``, to the history schema."""
    iteration = iteration_number("snapshot_dir").alias("iteration")
    return raw_snapshots.select(
        "run_id",
        iteration,
        "cluster_id",
        "centroid",
        "images",
        col("loss").cast("double"),
    )


def union_iterations(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union history or report DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def stored_clusters(history: DataFrame) -> DataFrame:
    """Return one row per run, iteration and cluster, with ``centroid``, ``cluster_size`` and ``loss``."""
    return history.groupBy(*CLUSTER_KEY).agg(
        any_value("centroid").alias("centroid"),
        F.sum(size("images")).alias("cluster_size"),
        any_value("loss").alias("loss"),
    )


def cluster_sizes(history: DataFrame) -> DataFrame:
    """Return the ``cluster_size`` of every stored cluster, counting descriptors rather than distinct images."""
    return stored_clusters(history).select(*CLUSTER_KEY, "cluster_size")


def postings(history: DataFrame) -> DataFrame:
    """Return the descriptor count ``n`` for each ``file_name`` in each stored cluster."""
    members = history.select(*CLUSTER_KEY, explode("images").alias("file_name"))
    return members.groupBy(*CLUSTER_KEY, "file_name").agg(count("*").alias("n"))


def summarize_run_iterations(history: DataFrame) -> DataFrame:
    """Return each run's ``last_iteration`` and ``n_missing``, the number of earlier iterations not stored."""
    last_iteration = F.max("iteration")
    n_missing = (last_iteration + 1 - count_distinct("iteration")).cast("int")
    return history.groupBy("run_id").agg(
        last_iteration.alias("last_iteration"), n_missing.alias("n_missing")
    )


def get_latest_snapshots(history: DataFrame) -> DataFrame:
    """Return the rows of each run's latest iteration."""
    latest_iterations = history.groupBy("run_id").agg(
        F.max("iteration").alias("iteration")
    )
    return join_lookup(history, latest_iterations, SNAPSHOT_KEY)


def build_snapshot_codebooks(history: DataFrame) -> DataFrame:
    """Return one row per snapshot with ``centres`` sorted by id. Row size depends on the model, not on member count."""
    centres = sort_array(collect_list(struct("cluster_id", "centroid")))
    return stored_clusters(history).groupBy(*SNAPSHOT_KEY).agg(centres.alias("centres"))


def codebook_to_arrays(centres: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Convert one snapshot's ``centres`` to NumPy arrays of cluster ids and centroids, for use inside a task."""
    ids, centroids = centres.values.flatten()
    return ids.to_numpy(), to_matrix(centroids)


def compute_snapshot_errors(history: DataFrame, images: DataFrame) -> DataFrame:
    """Compute each snapshot's squared error (``sse`` and ``mean_error``) over the descriptors of its run's images.

    ``images`` has one row of ``features`` per ``file_name``. The stored loss is no substitute, as it only measures
    centroid movement. Each run's images are hash-partitioned, and each partition is cogrouped with the run's codebooks.
    """

    def compute_partial_errors(members: pa.Table, snapshots: pa.Table) -> pa.Table:
        vectors = to_matrix(members["features"].combine_chunks().flatten())
        codebooks = (codebook_to_arrays(centres)[1] for centres in snapshots["centres"])
        errors = [
            nearest(vectors, centroids)[1].sum() if len(vectors) else None
            for centroids in codebooks
        ]
        counts = {
            "n_images": [len(members)] * len(errors),
            "n_descriptors": [len(vectors)] * len(errors),
        }
        return pa.table(
            {
                **{key: snapshots[key] for key in SNAPSHOT_KEY},
                **counts,
                "sse": pa.array(errors, pa.float64()),
            }
        )

    run_images = history.select(
        "run_id", explode("images").alias("file_name")
    ).distinct()
    image_features = images.select(
        "file_name", filter_valid_vectors("features").alias("features")
    )
    members = join_skewed(materialize(run_images), image_features, ["file_name"])
    members = materialize(members.withColumn("n", size("features"))).filter("n > 0")
    partition_counts = members.groupBy("run_id").agg(
        ceil(F.sum("n") / DESCRIPTORS_PER_PART).alias("parts")
    )
    partitioned_members = join_lookup(members, partition_counts, "run_id").withColumn(
        "part", pmod(xxhash64("file_name"), "parts")
    )
    replicated_codebooks = join_lookup(
        materialize(build_snapshot_codebooks(history)),
        partition_counts,
        "run_id",
        "left",
    )
    replicated_codebooks = replicated_codebooks.withColumn(
        "part", explode(sequence(lit(0), coalesce("parts", lit(1)) - 1))
    )
    schema = "run_id long, iteration int, n_images long, n_descriptors long, sse double"
    partial_errors = (
        partitioned_members.groupBy("run_id", "part")
        .cogroup(replicated_codebooks.groupBy("run_id", "part"))
        .applyInArrow(compute_partial_errors, schema)
    )
    totals = partial_errors.groupBy(*SNAPSHOT_KEY).agg(
        *[F.sum(name).alias(name) for name in partial_errors.columns[2:]]
    )
    return totals.withColumn("mean_error", try_divide("sse", "n_descriptors"))


def track_centroid_movement(history: DataFrame) -> DataFrame:
    """Compare every centroid with the run's previous stored snapshot, identified by ``previous_iteration``.

    ``shift`` is the squared distance to the previous centroid with the same id, if any. ``nearest_previous_id`` and
    ``nearest_shift`` describe the nearest previous centroid, which helps detect swapped ids.
    """
    run_window = Window.partitionBy("run_id").orderBy("iteration")
    snapshot_pairs = build_snapshot_codebooks(history).withColumns(
        {
            "previous_iteration": lag("iteration").over(run_window),
            "previous": lag("centres").over(run_window),
        }
    )
    shifts = snapshot_pairs.filter(col("previous").isNotNull()).mapInArrow(
        _compute_centroid_shifts,
        "run_id long, iteration int, previous_iteration int, cluster_id long, shift double, "
        "nearest_previous_id long, nearest_shift double",
    )
    return shifts.select(
        *CLUSTER_KEY,
        "previous_iteration",
        "shift",
        "nearest_previous_id",
        "nearest_shift",
    )


def _compute_centroid_shifts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    passthrough_columns = [*SNAPSHOT_KEY, "previous_iteration"]
    for batch in batches:
        results = []
        for row_idx, (current, previous) in enumerate(
            zip(batch["centres"], batch["previous"])
        ):
            (ids, centroids), (prev_ids, prev_centroids) = codebook_to_arrays(
                current
            ), codebook_to_arrays(previous)
            prev_idx = np.searchsorted(prev_ids, ids).clip(max=len(prev_ids) - 1)
            shifts = np.where(
                prev_ids[prev_idx] == ids,
                squared_norms(centroids - prev_centroids[prev_idx]),
                np.nan,
            )
            nearest_idx, distances = nearest(centroids, prev_centroids)
            results.append(
                (
                    np.full(len(ids), row_idx),
                    ids,
                    shifts,
                    prev_ids[nearest_idx],
                    distances,
                )
            )
        row_indices, ids, shifts, nearest_ids, distances = map(
            np.concatenate, zip(*results)
        )
        yield with_columns(
            batch.select(passthrough_columns).take(row_indices),
            passthrough_columns,
            cluster_id=ids,
            shift=pa.array(shifts, mask=np.isnan(shifts)),
            nearest_previous_id=nearest_ids,
            nearest_shift=distances,
        )


def compute_membership_churn(history: DataFrame) -> DataFrame:
    """Measure how cluster membership changed since each run's previous stored snapshot.

    ``n_moved`` sums every increase of an image's count in a cluster, ``n_images_changed`` counts the images
    with any difference, and ``churn`` is ``n_moved`` divided by ``n_members``.
    """
    run_window = Window.partitionBy("run_id").orderBy("iteration")
    # Count each snapshot as +1 in its own comparison and -1 in the next one, so a single scan replaces a self-join.
    current_iteration = when(
        lag("iteration").over(run_window).isNotNull(), col("iteration")
    )
    comparison_signs = (
        history.select(*SNAPSHOT_KEY)
        .distinct()
        .select(
            *SNAPSHOT_KEY,
            current_iteration.alias("own"),
            lead("iteration").over(run_window).alias("next"),
        )
        .selectExpr(*SNAPSHOT_KEY, "stack(2, own, 1, next, -1) AS (compared, sign)")
        .filter(col("compared").isNotNull())
    )
    deltas = (
        join_lookup(
            history.select(*CLUSTER_KEY, "images"), comparison_signs, SNAPSHOT_KEY
        )
        .select(
            "run_id",
            "compared",
            "cluster_id",
            "sign",
            explode("images").alias("file_name"),
        )
        .groupBy(
            "run_id", col("compared").alias("iteration"), "cluster_id", "file_name"
        )
        .agg(count_if(col("sign") > 0).alias("n"), F.sum("sign").alias("change"))
    )
    totals = deltas.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("n").alias("n_members"),
        F.sum(greatest("change", lit(0))).alias("n_moved"),
        count_distinct(when(col("change") != 0, col("file_name"))).alias(
            "n_images_changed"
        ),
    )
    return totals.withColumn("churn", col("n_moved") / col("n_members"))
