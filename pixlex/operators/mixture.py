"""Fit a soft-assignment vocabulary: a diagonal-covariance Gaussian mixture trained by expectation-maximization."""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixlex.functions.arrays import from_matrix, row_chunks, to_matrix
from pixlex.operators.blocks import Blocks, aggregate_sums
from pixlex.operators.descriptors import POINT_KEY
from pixlex.operators.lloyd import fit_models
from pixlex.operators.seeding import cache_training_blocks

log = logging.getLogger(__name__)

MIXTURE_SCHEMA = "component int, weight double, means array<double>, variances array<double>, log_likelihood double"
KMEANS_ITERATIONS = 2
# A component at least this many nats below a point's most likely component gets zero responsibility for the point.
LOG_DENSITY_CUTOFF = 60.0


def fit_mixture(
    points: DataFrame,
    components: int = 16,
    seed: int = 0,
    max_iter: int = 25,
    tol: float = 0.01,
    min_variance: float = 1.0,
    key: Sequence[str] = POINT_KEY,
) -> DataFrame:
    """Fit a Gaussian mixture and return one ``MIXTURE_SCHEMA`` row per component.

    ``log_likelihood`` is the points' mean log density under the full mixture. Training is initialized with k-means and
    stops once an iteration improves that mean by less than ``tol``. Empty components keep a weight of 0.
    """
    with cache_training_blocks(points, ["vec"], key, seed) as blocks:
        centroids = fit_models(blocks, [components], seed, KMEANS_ITERATIONS)[
            0
        ].centroids
        if not len(centroids):
            return points.sparkSession.createDataFrame([], MIXTURE_SCHEMA)
        weights = (np.arange(components) < len(centroids)) / len(centroids)
        means = np.resize(centroids, (components, centroids.shape[1]))
        variances = np.full(means.shape, float(min_variance))
        log_likelihood, counts, sums, sums_of_squares = _expectation_step(
            blocks, weights, means, variances
        )
        for iteration in range(max_iter):
            non_empty, prev_log_likelihood = counts > 0, log_likelihood
            weights = counts / counts.sum()
            means[non_empty] = sums[non_empty] / counts[non_empty, None]
            raw_variances = (
                sums_of_squares[non_empty] / counts[non_empty, None]
                - means[non_empty] ** 2
            )
            variances[non_empty] = np.maximum(raw_variances, min_variance)
            log_likelihood, counts, sums, sums_of_squares = _expectation_step(
                blocks, weights, means, variances
            )
            log.info("iteration %d: mean log density %.4f", iteration, log_likelihood)
            if log_likelihood - prev_log_likelihood < tol:
                break
    mixture = {
        "component": np.arange(components),
        "weight": weights,
        "means": from_matrix(means),
        "variances": from_matrix(variances),
        "log_likelihood": np.full(components, log_likelihood),
    }
    return points.sparkSession.createDataFrame(pa.table(mixture), MIXTURE_SCHEMA)


def _expectation_step(
    blocks: Blocks, weights: np.ndarray, means: np.ndarray, variances: np.ndarray
):
    """Compute the mean log density and each component's weighted count, sum and sum of squares in one pass."""
    # A component's log density is linear in a point's values and their squares.
    coefficients = np.hstack([means / variances, -0.5 / variances]).T
    with np.errstate(divide="ignore"):
        intercepts = np.log(weights) - 0.5 * (
            means**2 / variances + np.log(2 * np.pi * variances)
        ).sum(axis=1)

    def accumulate_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = to_matrix(batch["vec"])
        for chunk in row_chunks(len(vectors), max(coefficients.shape), 1 << 17):
            terms = np.hstack([vectors[chunk], vectors[chunk] ** 2])
            log_joint = terms @ coefficients + intercepts
            max_log_joint = log_joint.max(axis=1, keepdims=True)
            responsibilities = np.exp(
                np.maximum(log_joint - max_log_joint, -LOG_DENSITY_CUTOFF)
            ) * (log_joint > max_log_joint - LOG_DENSITY_CUTOFF)
            normalizer = responsibilities.sum(axis=1, keepdims=True)
            responsibilities /= normalizer
            totals[0, 0] += (max_log_joint + np.log(normalizer)).sum()
            totals[:, 1] += responsibilities.sum(axis=0)
            totals[:, 2:] += responsibilities.T @ terms

    totals = aggregate_sums(
        blocks, (len(weights), 2 + len(coefficients)), accumulate_batch
    )
    return totals[0, 0] / totals[:, 1].sum(), totals[:, 1], *np.hsplit(totals[:, 2:], 2)
