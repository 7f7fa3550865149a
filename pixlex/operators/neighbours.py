"""Nearest-neighbour search over archive descriptors: exact with a full scan, or approximate with an index.

Query descriptors are sent to the executors in slices of bounded size, and each task emits only its local top k.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixlex.functions.arrays import (
    row_chunks,
    group_indices_by_value,
    sort_rows,
    to_matrix,
    unpack_rows,
)
from pixlex.functions.distances import pairwise_squared_distances, pop_k_smallest
from pixlex.operators.bounds import (
    collect_in_slices,
    map_over_slices,
    union_materialized,
)
from pixlex.operators.descriptors import (
    POINT_KEY,
    QUERY_POINT_KEY,
    QUERY_POINTS_PER_PASS,
)
from pixlex.operators.ranking import top_per_group
from pixlex.operators.tree import MAX_FAN_OUT, collect_tree

NEIGHBOUR_SCHEMA = "query_id long, query_pos int, record_id long, pos int, file_name string, dist2 double"
PROBES_PER_ROOT = 1.5
# Distances are computed in tiles of this many queries by this many points.
TILE_SIZE = 768

# Decodes a batch's ``vec`` column from its storage format into a matrix.
Decoder = Callable[[pa.Array], np.ndarray]


def find_exact_neighbours(
    points: DataFrame,
    query_points: DataFrame,
    count: int = 5,
    decode: Decoder = to_matrix,
) -> DataFrame:
    """Return the ``count`` points nearest to each query point, ranked by ``dist2``, ``record_id`` and ``pos``."""

    def search_partition(
        batches: Iterator[pa.RecordBatch], queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        top_k = TopKCandidates(queries, count, decode)
        for batch in batches:
            top_k.offer(batch, np.arange(len(queries)))
        yield from top_k.to_batches()

    query_slices = collect_in_slices(query_points, QUERY_POINTS_PER_PASS)
    return select_top_neighbours(
        map_over_slices(points, query_slices, search_partition, NEIGHBOUR_SCHEMA), count
    )


def find_approximate_neighbours(
    entries: DataFrame,
    tree: DataFrame,
    query_points: DataFrame,
    count: int = 5,
    probes: int | None = None,
) -> DataFrame:
    """Like ``find_exact_neighbours``, but search only the ``probes`` tree leaves nearest to each query point.

    ``entries`` are points with ``vec`` encoded by ``pack_rows``, and the ``branch_id`` and ``leaf_id`` from
    ``assign_leaves``. The default number of probes grows with the square root of the number of leaves. Distances are
    exact, but a neighbour may be missed.
    """
    leaves = collect_tree(tree)
    cell_ids = _cell_ids(leaves)
    centroids = to_matrix(leaves["leaf_centroid"])
    # No leaf is empty, so ``count`` leaves always hold enough points.
    probes = min(
        len(leaves), max(count, probes or round(PROBES_PER_ROOT * len(leaves) ** 0.5))
    )

    def search_slice(queries: pa.Table) -> DataFrame:
        vectors = to_matrix(queries["vec"])
        chunks = row_chunks(len(vectors), len(centroids))
        probed_leaves = np.concatenate(
            [
                pop_k_smallest(
                    pairwise_squared_distances(vectors[rows], centroids), probes
                )[1]
                for rows in chunks
            ]
        )
        query_indices_by_cell = {
            cell_id: (probe_indices // probes).astype(np.int32)
            for cell_id, probe_indices in group_indices_by_value(
                cell_ids[probed_leaves]
            )
        }
        return _search_cells(entries, queries, query_indices_by_cell, count)

    query_slices = (
        collect_in_slices(query_points, QUERY_POINTS_PER_PASS) if probes else []
    )
    return select_top_neighbours(
        union_materialized(
            entries.sparkSession, map(search_slice, query_slices), NEIGHBOUR_SCHEMA
        ),
        count,
    )


class TopKCandidates:
    """Tracks the nearest points that one task has seen so far for each query point."""

    def __init__(self, queries: pa.Table, count: int, decode: Decoder):
        self._queries = queries
        self._decode = decode
        self._vectors = to_matrix(queries["vec"])
        self._count = count
        self._held: list[pa.Table] = []
        # Per-query pruning threshold: the maximum squared distance at which a point can enter a full top-k list.
        self._bars = np.full(len(queries), np.inf)

    def offer(self, points: pa.RecordBatch, query_indices: np.ndarray) -> None:
        """Compare the points with the query points at ``query_indices`` and buffer the nearest candidates."""
        points = sort_rows(points, *POINT_KEY)
        vectors = self._decode(points["vec"])
        point_keys = pa.table(points.select([*POINT_KEY, "file_name"]))
        for offset in range(0, len(points), TILE_SIZE):
            for query_tile in np.split(
                query_indices, range(TILE_SIZE, len(query_indices), TILE_SIZE)
            ):
                distances = pairwise_squared_distances(
                    self._vectors[query_tile], vectors[offset : offset + TILE_SIZE]
                )
                candidate_rows = np.flatnonzero(
                    distances.min(axis=1) <= self._bars[query_tile]
                )
                if len(candidate_rows):
                    row_idx, point_idx, dist2 = pop_k_smallest(
                        distances[candidate_rows], self._count
                    )
                    candidates = point_keys.take(offset + point_idx).append_column(
                        "dist2", [dist2]
                    )
                    self._held.append(
                        candidates.append_column(
                            "asker", [query_tile[candidate_rows[row_idx]]]
                        )
                    )
            if sum(map(len, self._held)) > 2 * self._count * len(self._bars):
                self._trim()

    def to_batches(self) -> list[pa.RecordBatch]:
        """Return the top-k candidates as record batches matching ``NEIGHBOUR_SCHEMA``."""
        if not self._held:
            return []
        top_k = self._trim()
        for column_idx, name in enumerate(QUERY_POINT_KEY):
            top_k = top_k.add_column(
                column_idx, name, self._queries[name].take(top_k["asker"])
            )
        return top_k.drop_columns("asker").to_batches()

    def _trim(self) -> pa.Table:
        sorted_candidates = sort_rows(
            pa.concat_tables(self._held).combine_chunks(), "asker", "dist2", *POINT_KEY
        )
        query_indices = sorted_candidates["asker"].to_numpy()
        ranks = (
            1
            + np.arange(len(query_indices))
            - np.searchsorted(query_indices, query_indices)
        )
        self._bars[query_indices[ranks == self._count]] = sorted_candidates[
            "dist2"
        ].to_numpy()[ranks == self._count]
        self._held = [sorted_candidates.filter(ranks <= self._count)]
        return self._held[0]


def _cell_ids(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Encode each row's ``branch_id`` and ``leaf_id`` as a single cell id."""
    return (
        rows["branch_id"].to_numpy().astype(np.int64) * MAX_FAN_OUT
        + rows["leaf_id"].to_numpy()
    )


def _search_cells(
    entries: DataFrame,
    queries: pa.Table,
    query_indices_by_cell: dict[int, np.ndarray],
    count: int,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKCandidates(
            queries, count, lambda packed: unpack_rows(packed, len(queries["vec"][0]))
        )
        for batch in batches:
            for cell_id, rows in group_indices_by_value(_cell_ids(batch)):
                top_k.offer(batch.take(rows), query_indices_by_cell[cell_id])
        yield from top_k.to_batches()

    # The first two predicates enable partition pruning and page skipping; the third selects the exact cells.
    cell_ids = np.array(list(query_indices_by_cell))
    for column, values in (
        ("branch_id", cell_ids // MAX_FAN_OUT),
        ("leaf_id", cell_ids % MAX_FAN_OUT),
        (f"branch_id * {MAX_FAN_OUT} + leaf_id", cell_ids),
    ):
        entries = entries.filter(
            f"{column} IN ({', '.join(map(str, np.unique(values)))})"
        )
    return entries.mapInArrow(search_partition, NEIGHBOUR_SCHEMA)


def select_top_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` nearest ``NEIGHBOUR_SCHEMA`` rows for each query point, with their ``rank``."""
    top_neighbours = top_per_group(
        candidates, QUERY_POINT_KEY, ["dist2", *POINT_KEY], count
    )
    return top_neighbours.select(
        *QUERY_POINT_KEY, "rank", *POINT_KEY, "file_name", "dist2"
    )
