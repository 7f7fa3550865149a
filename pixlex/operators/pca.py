"""Fit PCA on descriptors and project them onto the principal components.

Projections are plain dot products, without centring or scaling, as in Spark ML's PCA.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, count_distinct, floor

from pixlex.functions.arrays import from_matrix, to_matrix
from pixlex.functions.distances import squared_norms
from pixlex.functions.vectors import dot, vector_literal
from pixlex.operators.blocks import aggregate_sums
from pixlex.schemas import DESCRIPTOR_DIM

# Variances at or below this fraction of the points' mean squared norm may be floating-point noise.
NOISE_TOLERANCE = 1e-9


class TooFewPointsError(ValueError):
    """Raised when there are not enough distinct points to determine the components."""


@dataclass(frozen=True)
class Projection:
    """A PCA model with one row of ``loadings`` per component. External models may omit the other two fields."""

    loadings: np.ndarray
    explained_variance: np.ndarray | None = None
    mean: np.ndarray | None = None


def fit_pca(points: DataFrame, k: int = 2, width: int = DESCRIPTOR_DIM) -> Projection:
    """Fit the top ``k`` principal components of ``vec`` by summing outer products in a single pass.

    Signs are normalized so each component's largest loading is positive. Requires more than ``k`` distinct points.
    """
    if not 1 <= k <= width:
        raise ValueError(f"k must be from 1 to {width}, not {k}")

    def accumulate_moments(moments: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = to_matrix(batch["vec"])
        moments[0, 0] += len(vectors)
        moments[1] += vectors.sum(axis=0)
        moments[2:] += vectors.T @ vectors

    vectors = points.select("vec")
    moments = aggregate_sums(vectors, (2 + width, width), accumulate_moments)
    mean = moments[1] / max(moments[0, 0], 1)
    second_moment = moments[2:] / max(moments[0, 0], 1)
    variances, eigenvectors = np.linalg.eigh(second_moment - np.outer(mean, mean))
    if (
        variances[-k] <= NOISE_TOLERANCE * second_moment.trace()
        and vectors.distinct().limit(k + 1).count() <= k
    ):
        raise TooFewPointsError(f"{k} components need at least {k + 1} distinct points")

    loadings = eigenvectors.T[::-1][:k]
    signs = np.sign(loadings[np.arange(k), np.abs(loadings).round(12).argmax(axis=1)])
    loadings = np.ascontiguousarray(loadings * signs[:, None])
    return Projection(loadings, variances[::-1][:k].clip(0) / variances.sum(), mean)


def build_loadings_table(model: Projection) -> pa.Table:
    """Return loadings and explained variance ratios in long format, by 1-based ``component`` and 0-based ``dimension``."""
    component, dimension = np.indices(model.loadings.shape, np.int32).reshape(2, -1)
    columns = [
        component + 1,
        dimension,
        model.loadings.ravel(),
        model.explained_variance[component],
    ]
    return pa.table(
        columns, ["component", "dimension", "loading", "explained_variance"]
    )


def project_centroids(clusters: DataFrame, model: Projection) -> DataFrame:
    """Add ``component1`` and ``component2``, the 2D projection of ``centroid`` for plotting."""
    axes = enumerate(model.loadings[:2], start=1)
    return clusters.withColumns(
        {f"component{n}": dot("centroid", vector_literal(axis)) for n, axis in axes}
    )


def project_points(points: DataFrame, model: Projection) -> DataFrame:
    """Replace ``vec`` with its projection (``reduced``) and reconstruction error (``lost``).

    ``lost`` is the squared norm of the centred point's residual after projection, or null if the model has no mean.
    """
    loadings, mean = model.loadings, model.mean

    @arrow_udf("reduced array<double>, lost double")
    def project(column: pa.Array) -> pa.Array:
        # Unlike matmul, einsum gives bit-identical results regardless of a row's position in the batch.
        vectors = to_matrix(column)
        projected = np.einsum("ij,kj->ik", vectors, loadings)
        errors = pa.nulls(len(vectors), pa.float64())
        if mean is not None:
            errors = (
                squared_norms(vectors - mean)
                - squared_norms(projected - loadings @ mean)
            ).clip(0)
        return pa.StructArray.from_arrays(
            [from_matrix(projected), errors], ["reduced", "lost"]
        )

    return points.withColumn("vec", project("vec")).select("*", "vec.*").drop("vec")


def compute_density_grid(
    points: DataFrame, model: Projection, cell_size: float = 16
) -> DataFrame:
    """Count descriptors and distinct images per non-empty cell of a grid over the first two components."""
    projected = project_points(
        points.select("file_name", "vec"), Projection(model.loadings[:2])
    )
    cell_cols = [
        floor(col("reduced")[axis] / cell_size).cast("int").alias(name)
        for axis, name in enumerate(["cell_x", "cell_y"])
    ]
    return projected.groupBy(*cell_cols).agg(
        count("*").alias("n_descriptors"), count_distinct("file_name").alias("n_images")
    )
