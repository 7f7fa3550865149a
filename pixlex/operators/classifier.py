"""A multi-label classifier: one logistic regression per label on the square roots of relative word frequencies.

Each word is a separate feature and bags stay sparse, so the cost scales with the number of non-zero entries rather
than the vocabulary size. Multiple labels share each training pass, each optimized with L-BFGS (Nocedal, 1980).
"""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from pixlex.functions.arrays import from_matrix, to_matrix, with_columns
from pixlex.operators.blocks import Blocks, aggregate_sums
from pixlex.operators.bounds import (
    collect_in_slices,
    map_over_slices,
    union_materialized,
)
from pixlex.operators.histograms import Bags, split_batch_by_width

CLASSIFIER_SCHEMA = "label string, bias double, weights array<double>"
# Labels are processed in slices of approximately this many weights.
WEIGHTS_PER_PASS = 1 << 20
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-4


def fit_classifier(
    images: DataFrame, vocabulary: np.ndarray, penalty: float = 0.3, passes: int = 20
) -> DataFrame:
    """Fit a classifier on bags with distinct ``labels`` and return it as ``CLASSIFIER_SCHEMA`` rows.

    ``penalty`` is the L2 regularization strength for the weights.
    """
    spark = images.sparkSession
    distinct_labels = images.select(explode("labels").alias("label")).distinct()

    def fit(labels: pa.ChunkedArray) -> DataFrame:
        def objective(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            loss, grad = _loss_and_gradient(blocks, vocabulary, labels, weights)
            grad[1:] += penalty * weights[1:]
            return loss + penalty / 2 * np.square(weights[1:]).sum(axis=0), grad

        weights = _minimize(
            objective, np.zeros((1 + len(vocabulary), len(labels))), passes
        )
        model = {
            "label": labels,
            "bias": weights[0],
            "weights": from_matrix(weights[1:].T),
        }
        return spark.createDataFrame(pa.table(model), CLASSIFIER_SCHEMA)

    with Blocks(images.select("words", "counts", "labels")) as blocks:
        label_slices = collect_in_slices(distinct_labels, _labels_per_pass(vocabulary))
        return union_materialized(
            spark,
            (fit(label_slice["label"]) for label_slice in label_slices),
            CLASSIFIER_SCHEMA,
        )


def score_labels(
    bags: DataFrame, model: DataFrame, vocabulary: np.ndarray
) -> DataFrame:
    """Replace each bag with one row per model ``label`` and its predicted probability, ``score``."""
    passthrough_df = bags.drop("words", "counts")
    columns = passthrough_df.columns

    def score_batches(
        batches: Iterator[pa.RecordBatch], labels: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        weights = np.column_stack(
            [labels["bias"].to_numpy(), to_matrix(labels["weights"])]
        ).T.copy()
        names = labels["label"].combine_chunks()
        for chunk, images, features, values in _iter_sparse_chunks(
            batches, vocabulary, len(names)
        ):
            scores = _logistic(weights[0] + images.per_bag(values * weights[features]))
            row, label = np.indices(scores.shape).reshape(2, -1)
            yield with_columns(
                chunk.select(columns).take(row),
                columns,
                label=names.take(label),
                score=scores.ravel(),
            )

    slices = collect_in_slices(model, _labels_per_pass(vocabulary))
    return map_over_slices(
        bags,
        slices,
        score_batches,
        f"{passthrough_df.schema.toDDL()}, label string, score double",
    )


def _labels_per_pass(vocabulary: np.ndarray) -> int:
    return max(1, WEIGHTS_PER_PASS // (1 + len(vocabulary)))


def _iter_sparse_chunks(
    batches, vocabulary: np.ndarray, labels: int
) -> Iterator[tuple]:
    """Yield each chunk of the batches with its bags, and the weight row index and feature value of each entry."""
    for batch in batches:
        for _, chunk in split_batch_by_width(
            batch, labels * len(batch["words"].flatten()) // max(1, len(batch))
        ):
            images = Bags.of(chunk)
            frequencies = images.counts / images.per_bag(images.counts)[
                images.rows
            ].clip(min=1)
            yield chunk, images, 1 + np.searchsorted(vocabulary, images.words), np.sqrt(
                frequencies
            )[:, None]


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _loss_and_gradient(
    blocks: Blocks, vocabulary: np.ndarray, labels: pa.ChunkedArray, weights: np.ndarray
):
    """Compute each label's negative log-likelihood and gradient in one pass over the data."""

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk, images, features, values in _iter_sparse_chunks(
            [batch], vocabulary, len(labels)
        ):
            margins = weights[0] + images.per_bag(values * weights[features])
            rows = np.repeat(
                np.arange(len(chunk)), chunk["labels"].value_lengths().to_numpy()
            )
            columns = (
                pc.index_in(chunk["labels"].flatten(), labels).fill_null(-1).to_numpy()
            )
            targets = np.zeros(margins.shape)
            targets[rows[columns >= 0], columns[columns >= 0]] = 1.0
            errors = _logistic(margins) - targets
            sums[0] += errors.sum(axis=0)
            np.add.at(sums, features, values * errors[images.rows])
            sums[-1] += (np.logaddexp(0, margins) - targets * margins).sum(axis=0)

    sums = aggregate_sums(blocks, (len(weights) + 1, len(labels)), accumulate)
    return sums[-1], sums[:-1]


def _minimize(objective: Callable, weights: np.ndarray, max_iter: int) -> np.ndarray:
    """Run L-BFGS on each column independently, rejecting the step and halving its size if the loss increases."""

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", a, b)

    loss, grad = objective(weights)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_size = 1.0
    scale = 1 / np.sqrt(dot(grad, grad)).clip(min=1)
    for _ in range(max_iter):
        direction, alphas = grad.copy(), []
        for step, grad_diff, rho in reversed(history):
            alphas.append(rho * dot(step, direction))
            direction -= alphas[-1] * grad_diff
        direction *= scale
        for step, grad_diff, rho in history:
            direction += (alphas.pop() - rho * dot(grad_diff, direction)) * step
        step = -step_size * direction
        new_loss, new_grad = objective(weights + step)
        grad_diff = new_grad - grad
        has_positive_curvature = (curvature := dot(step, grad_diff)) > 1e-12
        history.append(
            (
                step,
                grad_diff,
                np.divide(
                    1, curvature, out=np.zeros(len(loss)), where=has_positive_curvature
                ),
            )
        )
        np.divide(
            curvature,
            dot(grad_diff, grad_diff),
            out=scale,
            where=has_positive_curvature,
        )
        accepted = new_loss <= loss
        weights = weights + accepted * step
        loss = np.minimum(loss, new_loss)
        grad = np.where(accepted, new_grad, grad)
        step_size = np.where(accepted, 1.0, step_size / 2) * (
            np.abs(grad).max(axis=0) >= TOLERANCE * loss
        )
        if not step_size.any():
            break
    return weights
