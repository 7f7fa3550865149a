"""Lloyd's algorithm for any number of k-means models at once, with one pass over the points per iteration.

Tasks emit only per-cluster partial sums, so skew towards one cluster or image does not slow a pass down.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pixlex.functions.arrays import from_matrix, group_indices_by_value
from pixlex.functions.distances import (
    squared_distances_to_centres,
    nearest_centre_indices,
    squared_norms,
)
from pixlex.operators.blocks import Blocks, aggregate_sums
from pixlex.operators.codebook import Codebook
from pixlex.operators.seeding import ModelSplitter, one_model, seed_models

# Column offsets into a cluster's sums: member count, sum of squared errors, then the element-wise vector sum.
COUNT, ERROR, VALUES = 0, 1, 2


@dataclass(frozen=True)
class Step:
    """The result of one iteration of one model. Empty clusters are dropped; the others keep their ids."""

    ids: np.ndarray
    before: np.ndarray
    after: np.ndarray
    sizes: np.ndarray
    errors_before: np.ndarray

    @classmethod
    def from_sums(cls, codebook: Codebook, sums: np.ndarray) -> "Step":
        non_empty = sums[:, COUNT] > 0
        sums = sums[non_empty]
        means = sums[:, VALUES:] / sums[:, [COUNT]]
        prev_centroids = codebook.centroids[non_empty].reshape(means.shape)
        return cls(
            codebook.ids[non_empty],
            prev_centroids,
            means,
            sums[:, COUNT].astype(np.int64),
            sums[:, ERROR],
        )

    @property
    def codebook(self) -> Codebook:
        """The codebook with each centroid updated to the mean of its members."""
        return Codebook(self.ids, self.after)

    @property
    def shifts(self) -> np.ndarray:
        return squared_norms(self.after - self.before)

    @property
    def loss(self) -> float:
        """The sum of squared centroid shifts. This is not the within-cluster squared error."""
        return float(self.shifts.sum())

    def table_before(self) -> pa.Table:
        """Return ``cluster_id``, ``centroid``, ``cluster_size`` and ``sse`` for the centroids before the update."""
        return self._table(self.before, self.errors_before)

    def table_after(self) -> pa.Table:
        """Return the ``table_before`` columns for the updated centroids, with the same cluster assignments."""
        return self._table(
            self.after, np.maximum(self.errors_before - self.sizes * self.shifts, 0.0)
        )

    def _table(self, centroids: np.ndarray, errors: np.ndarray) -> pa.Table:
        columns = [self.ids, from_matrix(centroids), self.sizes, errors]
        return pa.table(columns, ["cluster_id", "centroid", "cluster_size", "sse"])


def accumulate_cluster_sums(
    sums: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, errors: bool = True
) -> np.ndarray:
    """Add each vector to its nearest centroid's ``sums`` in place, and return the indices of those centroids."""
    assignments = nearest_centre_indices(vectors, centroids)
    sums[:, COUNT] += np.bincount(assignments, minlength=len(centroids))
    if errors:
        sums[:, ERROR] += np.bincount(
            assignments,
            squared_distances_to_centres(vectors, centroids, assignments),
            minlength=len(centroids),
        )
    sum_dtype = (
        np.uint32
        if vectors.dtype == np.uint8 and len(vectors) < 1 << 24
        else np.float64
    )
    for cluster_idx, member_indices in group_indices_by_value(assignments):
        sums[cluster_idx, VALUES:] += vectors.take(member_indices, axis=0).sum(
            axis=0, dtype=sum_dtype
        )
    return assignments


def lloyd_step(
    blocks: Blocks,
    models: dict[int, Codebook],
    split: ModelSplitter = one_model,
    errors: bool = True,
) -> dict[int, Step]:
    """Run one iteration of each model, keyed by model id. ``errors=False`` is faster and leaves the errors at 0."""
    centroids = {
        model_id: codebook.centroids
        for model_id, codebook in models.items()
        if len(codebook)
    }
    end_offsets = np.cumsum([len(codebook) for codebook in models.values()]).tolist()
    row_slices = {
        model_id: slice(end - len(models[model_id]), end)
        for model_id, end in zip(models, end_offsets)
    }
    dim = max((matrix.shape[1] for matrix in centroids.values()), default=0)

    def accumulate_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for model_id, _, vectors in split(batch):
            if model_id in centroids:
                accumulate_cluster_sums(
                    sums[row_slices[model_id]], vectors, centroids[model_id], errors
                )

    sums = aggregate_sums(
        blocks, (max(end_offsets, default=0), VALUES + dim), accumulate_batch
    )
    return {
        model_id: Step.from_sums(codebook, sums[row_slices[model_id]])
        for model_id, codebook in models.items()
    }


def fit_models(
    blocks: Blocks,
    sizes: Sequence[int],
    seed: int,
    max_iter: int,
    split: ModelSplitter = one_model,
) -> dict[int, Codebook]:
    """Seed one model per size with k-means++, then iterate each until it converges or reaches ``max_iter``."""
    model_seeds = seed_models(blocks, sizes, seed, split) if sizes else []
    models = {model_id: seeds.codebook for model_id, seeds in enumerate(model_seeds)}
    unconverged = dict(models)
    for _ in range(max_iter):
        if not unconverged:
            break
        steps = lloyd_step(blocks, unconverged, split, errors=False)
        unconverged = {
            model_id: step.codebook for model_id, step in steps.items() if step.loss > 0
        }
        models.update(unconverged)
    return models
