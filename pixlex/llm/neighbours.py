"""Exact k-nearest-neighbour search over embeddings, using a block matrix join on int8 codes.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile of bounded size. Neither
side is broadcast, so both can scale. The int8 distances have error bounds, and a pair is pruned only if it provably
cannot be in the top k, so the result matches a brute-force search.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from pixlex.functions.arrays import row_chunks, to_matrix
from pixlex.operators.ranking import top_per_group
from pixlex.workspace import get_shuffle_partitions

TILE_KEY = ["dimension", "query_block", "candidate_block"]
# Number of candidates per matrix multiplication with a tile's queries.
STRIP_ROWS = 4096
MAX_BLOCK_SPLITS = 16
# Allowance for floating-point error in the distance bounds, relative to the vector norm.
ROUNDING_TOLERANCE = 1e-6


class Codes(NamedTuple):
    """Quantised vectors (int8 ``codes`` times ``scale``) with an upper bound on each one's quantisation error."""

    codes: np.ndarray
    scale: np.ndarray
    squared_length: np.ndarray
    error: np.ndarray

    def rows(self, part: slice) -> "Codes":
        return Codes(*(values[part] for values in self))


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    values_per_block: int = 1 << 20,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain null
    or non-finite values. Only vectors of equal dimension are compared. Duplicate ids count once, at their minimum
    distance. Queries without candidates yield no rows. Each block holds about ``values_per_block`` embedding values.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shuffle_partitions = get_shuffle_partitions(candidates.sparkSession)
    min_blocks = _count_embedding_values(candidates) / values_per_block
    num_query_blocks = math.ceil(_count_embedding_values(queries) / values_per_block)
    # Smaller blocks increase parallelism, but each block emits its own top k for every query.
    num_candidate_blocks = math.ceil(
        min(
            max(min_blocks, shuffle_partitions / num_query_blocks),
            min_blocks * MAX_BLOCK_SPLITS,
        )
    )
    num_partitions = max(shuffle_partitions, num_candidate_blocks)
    left = _filter_valid_embeddings(queries).withColumns(
        {
            "query_block": _assign_block_id(num_query_blocks),
            "candidate_block": _explode_block_ids(num_candidate_blocks),
        }
    )
    right = _filter_valid_embeddings(candidates).withColumns(
        {
            "query_block": _explode_block_ids(num_query_blocks),
            "candidate_block": _assign_block_id(num_candidate_blocks),
        }
    )
    tiles = (
        left.repartition(num_partitions, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .cogroup(right.repartition(num_partitions, *TILE_KEY).groupBy(*TILE_KEY))
    )
    matches = tiles.applyInArrow(
        lambda query_block, candidate_block: _search_tile(
            query_block, candidate_block, k
        ),
        "query_id long, vec_id long, score double",
    )
    return top_per_group(matches, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def quantise(vectors: np.ndarray) -> Codes:
    """Quantise non-zero vectors to int8, scaling each so that its largest absolute component is 127."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    dequantised = codes * scale[:, None]
    squared_length = np.square(dequantised).sum(axis=1)
    error = np.linalg.norm(
        vectors - dequantised, axis=1
    ) + ROUNDING_TOLERANCE * np.sqrt(squared_length)
    return Codes(codes, scale, squared_length, error)


def distance_bounds(left: Codes, right: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the true pairwise distances, using the triangle inequality."""
    # NumPy has no fast integer matrix multiplication. Floats are exact as long as the sums fit in the mantissa.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    squared = (
        left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    ) * right.scale
    squared *= -2 * left.scale[:, None]
    squared += left.squared_length[:, None]
    squared += right.squared_length
    estimate = np.sqrt(squared.clip(min=0, out=squared), out=squared)
    error = left.error[:, None] + right.error
    return estimate - error, estimate + error


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's nearest candidates within one tile, using a bounded max-heap of distances per query."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(queries))]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        query_vectors = to_matrix(queries["embedding"])
        candidate_vectors = to_matrix(candidates["embedding"])
        query_codes = quantise(query_vectors)
        candidate_codes = quantise(candidate_vectors)
        # Duplicate ids hash to the same block, so reserve an extra heap slot for each duplicate.
        capacity = k + np.count_nonzero(np.diff(candidate_ids) == 0)
        for strip in row_chunks(len(candidate_vectors), 1, STRIP_ROWS):
            kth = min(capacity, strip.stop - strip.start) - 1
            for rows in row_chunks(len(query_vectors), STRIP_ROWS, 1 << 19):
                lower, upper = distance_bounds(
                    query_codes.rows(rows), candidate_codes.rows(strip)
                )
                not_self = query_ids[rows, None] != candidate_ids[strip]
                cutoff = np.partition(np.where(not_self, upper, np.inf), kth, axis=1)[
                    :, kth
                ]
                cutoff = np.minimum(
                    cutoff,
                    [
                        -heap[0][0] if len(heap) == capacity else np.inf
                        for heap in heaps[rows]
                    ],
                )
                for row, candidate_mask in enumerate(
                    not_self & (lower <= cutoff[:, None]), start=rows.start
                ):
                    distances = np.sqrt(
                        np.square(
                            candidate_vectors[strip][candidate_mask]
                            - query_vectors[row]
                        ).sum(axis=1)
                    )
                    _update_top_k(
                        heaps[row],
                        distances,
                        candidate_ids[strip][candidate_mask],
                        capacity,
                    )
    matches = [
        (query_id, -neg_id, -neg_score)
        for query_id, heap in zip(queries["vec_id"].to_pylist(), heaps)
        for neg_score, neg_id in heap
    ]
    pairs = np.array(
        matches, [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
    )
    table = pa.table({name: pairs[name] for name in pairs.dtype.names})
    min_scores = table.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "min")]
    )
    return min_scores.rename_columns({"score_min": "score"})


def _update_top_k(
    heap: list[tuple[float, int]], distances: np.ndarray, ids: np.ndarray, capacity: int
) -> None:
    top_indices = np.argsort(distances, kind="stable")[:capacity]
    for distance, vec_id in zip(
        distances[top_indices].tolist(), ids[top_indices].tolist()
    ):
        (heapq.heappush if len(heap) < capacity else heapq.heappushpop)(
            heap, (-distance, -vec_id)
        )


def _filter_valid_embeddings(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    embeddings = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("embedding")
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return embeddings.filter(is_valid).withColumn("dimension", size("embedding"))


def _count_embedding_values(vectors: DataFrame) -> int:
    return vectors.select(F.sum(array_size("embedding"))).first()[0] or 1


def _assign_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))
