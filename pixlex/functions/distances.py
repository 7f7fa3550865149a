"""Squared Euclidean distances between a batch of vectors and a bounded set of reference vectors."""

import numpy as np

from pixlex.functions.arrays import row_chunks

# Vectors are compared in chunks of about this many values so that each chunk fits in the CPU cache.
CACHE_BLOCK_CELLS = 1 << 18
MIN_ROWS_PER_PRODUCT = 64


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def pairwise_squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return squared distances from each row of ``a`` to each row of ``b``. Exact for integer values."""
    distances = (-2.0 * a) @ b.T
    distances += squared_norms(a)[:, None]
    distances += squared_norms(b)
    return np.maximum(distances, 0.0, out=distances)


def pop_k_smallest(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and value of each row's ``k`` smallest finite scores. Ties go to the first column.

    Modifies ``scores`` in place, overwriting the selected entries with infinity.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), k), np.int64)
    values = np.empty((len(scores), k))
    for rank in range(k):
        min_columns = columns[:, rank] = scores.argmin(axis=1)
        values[:, rank] = scores[rows, min_columns]
        scores[rows, min_columns] = np.inf
    finite_mask = np.isfinite(values)
    return np.nonzero(finite_mask)[0], columns[finite_mask], values[finite_mask]


def nearest(
    vectors: np.ndarray, centres: np.ndarray, skip: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the result of ``nearest_centre_indices`` and the squared distances to those centres."""
    indices = nearest_centre_indices(vectors, centres, skip)
    return indices, squared_distances_to_centres(vectors, centres, indices)


def nearest_centre_indices(
    vectors: np.ndarray, centres: np.ndarray, skip: np.ndarray | None = None
) -> np.ndarray:
    """Return the index of each vector's nearest centre. Ties go to the lowest index.

    ``skip`` excludes one centre per vector, which is used to find the second nearest. Centres are scored with a
    matrix product, in float32 for uint8 vectors. Where rounding error could affect the result, distances are
    recomputed from element-wise differences.
    """
    dtype = np.float32 if vectors.dtype == np.uint8 else np.float64
    scaled_centres = (-2.0 * centres.T).astype(dtype)
    centre_sq_norms = squared_norms(centres).astype(dtype)
    rtol = 4 * (centres.shape[1] + 2) * np.finfo(dtype).eps
    indices = np.empty(len(vectors), np.int64)
    width = max(centres.shape)
    for chunk in row_chunks(
        len(vectors), width, max(CACHE_BLOCK_CELLS, width * MIN_ROWS_PER_PRODUCT)
    ):
        block = vectors[chunk].astype(dtype, copy=False)
        rows = np.arange(len(block))
        scores = block @ scaled_centres
        scores += centre_sq_norms
        if skip is not None:
            scores[rows, skip[chunk]] = np.inf
        indices[chunk] = scores.argmin(axis=1)
        is_close = (
            scores
            <= (
                scores[rows, indices[chunk]]
                + rtol * (squared_norms(block) + centre_sq_norms.max())
            )[:, None]
        )
        if np.count_nonzero(is_close) > len(block):
            _resolve_near_ties(block, centres, is_close, indices[chunk])
    return indices


def squared_distances_to_centres(
    vectors: np.ndarray, centres: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return each vector's squared distance to its assigned centre, computed from element-wise differences."""
    distances = np.empty(len(vectors))
    for chunk in row_chunks(len(vectors), centres.shape[1], CACHE_BLOCK_CELLS):
        diffs = centres.take(indices[chunk], axis=0)
        diffs -= vectors[chunk]
        distances[chunk] = squared_norms(diffs)
    return distances


def sparse_dot_products(
    rows: np.ndarray, keys: np.ndarray, values: np.ndarray, num_vectors: int
) -> np.ndarray:
    """Return the pairwise dot products of ``num_vectors`` sparse vectors given as (row, key, value) entries."""
    unique_keys, columns = np.unique(keys, return_inverse=True)
    products = np.zeros((num_vectors, num_vectors), values.dtype)
    for chunk in row_chunks(len(unique_keys), num_vectors):
        in_chunk = (columns >= chunk.start) & (columns < chunk.stop)
        dense = np.zeros((num_vectors, chunk.stop - chunk.start), values.dtype)
        dense[rows[in_chunk], columns[in_chunk] - chunk.start] = values[in_chunk]
        products += dense @ dense.T
    return products


def _resolve_near_ties(
    vectors: np.ndarray, centres: np.ndarray, is_close: np.ndarray, indices: np.ndarray
) -> None:
    """Recompute distances for vectors with several candidates in ``is_close`` and update ``indices`` in place."""
    rows, candidates = np.divmod(np.flatnonzero(is_close), len(centres))
    is_tied = np.bincount(rows)[rows] > 1
    rows, candidates = rows[is_tied], candidates[is_tied]
    chunks = row_chunks(len(rows), centres.shape[1])
    distances = np.concatenate(
        [
            squared_distances_to_centres(
                vectors[rows[chunk]], centres, candidates[chunk]
            )
            for chunk in chunks
        ]
    )
    order = np.lexsort((candidates, distances, rows))
    unique_rows, first_indices = np.unique(rows[order], return_index=True)
    indices[unique_rows] = candidates[order][first_indices]
