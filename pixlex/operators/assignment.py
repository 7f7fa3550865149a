"""Nearest-centroid assignment, computed within each partition without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, concat, get, inline, sort_array

from pixlex.functions.arrays import to_list_array, to_matrix
from pixlex.functions.distances import nearest
from pixlex.operators.bounds import collect_in_slices
from pixlex.operators.codebook import CENTRES_PER_PASS, Codebook
from pixlex.workspace import materialize

CANDIDATES_TYPE = "array<struct<dist2: double, cluster_id: long>>"


def assign_clusters(points: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and ``dist2``: the centroid nearest to ``vec`` and the squared distance to it.

    Ties are broken by lowest id. Vectors must be valid and have the same dimension as the centroids.
    """
    df, candidates = _nearest_centres(points, codebook, 1)
    return df.select("*", inline(candidates)).select(
        *points.columns, "cluster_id", "dist2"
    )


def quantize(points: DataFrame, codebook: DataFrame) -> DataFrame:
    """Apply ``assign_clusters`` and drop ``vec``."""
    return assign_clusters(points, codebook).drop("vec")


def min_squared_distance(points: DataFrame, codebook: DataFrame) -> DataFrame:
    """Replace ``vec`` with ``dist2``, its squared distance to the nearest centroid."""
    return quantize(points, codebook).drop("cluster_id")


def two_nearest_clusters(points: DataFrame, codebook: DataFrame) -> DataFrame:
    """Like ``quantize``, but add the second-nearest cluster as ``rival_id`` and ``rival_dist2`` (null if none)."""
    df, candidates = _nearest_centres(points, codebook, 2)
    first = get("_best", 0)
    second = get("_best", 1)
    return df.withColumn("_best", candidates).select(
        *points.drop("vec").columns,
        first["cluster_id"].alias("cluster_id"),
        first["dist2"].alias("dist2"),
        second["cluster_id"].alias("rival_id"),
        second["dist2"].alias("rival_dist2"),
    )


def _nearest_centres(
    points: DataFrame, codebook: DataFrame, count: int
) -> tuple[DataFrame, Column]:
    """Return the points and a ``CANDIDATES_TYPE`` expression for their ``count`` (1 or 2) nearest centroids.

    A codebook too large for one task is processed in slices. For batch input, the best candidates so far are
    materialized between slices.
    """
    best_candidates = array().cast(CANDIDATES_TYPE)
    slices = collect_in_slices(
        codebook.select("cluster_id", "centroid"), CENTRES_PER_PASS
    )
    for slice_index, centroids in enumerate(slices):
        candidates = _nearest_candidates_expr(Codebook.from_table(centroids), count)
        if slice_index:
            points = points.withColumn("_best", best_candidates)
            points = points if points.isStreaming else materialize(points)
            candidates = F.slice(sort_array(concat("_best", candidates)), 1, count)
        best_candidates = candidates
    return points, best_candidates


def _nearest_candidates_expr(codebook: Codebook, count: int) -> Column:
    ids, centroids = codebook.ids, codebook.centroids

    @arrow_udf(CANDIDATES_TYPE)
    def find_nearest_centroids(column: pa.Array) -> pa.Array:
        vectors = to_matrix(column)
        matches = [nearest(vectors, centroids)]
        if min(count, len(ids)) > 1:
            matches.append(nearest(vectors, centroids, skip=matches[0][0]))
        indices, distances = (
            np.column_stack(values).ravel() for values in zip(*matches)
        )
        candidates = pa.StructArray.from_arrays(
            [distances, ids[indices]], ["dist2", "cluster_id"]
        )
        return to_list_array(candidates, np.full(len(vectors), len(matches)))

    return find_nearest_centroids("vec")
