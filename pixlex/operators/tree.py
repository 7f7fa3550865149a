"""Two-level vocabulary tree (Nistér and Stewénius, 2006): b * b words at 2 * b comparisons per point."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline

from pixlex.functions.arrays import (
    from_matrix,
    group_indices_by_value,
    sort_rows,
    to_matrix,
    to_raw_matrix,
)
from pixlex.functions.distances import nearest_centre_indices
from pixlex.operators.blocks import Blocks, aggregate_sums
from pixlex.operators.bounds import collect_model
from pixlex.operators.codebook import MAX_CENTRES
from pixlex.operators.descriptors import POINT_KEY
from pixlex.operators.lloyd import fit_models, lloyd_step
from pixlex.operators.seeding import ModelSplitter, cache_training_blocks

TREE_SCHEMA = (
    "branch_id int, leaf_id int, branch_centroid array<double>, leaf_centroid array<double>, "
    "leaf_size long, sse double"
)
MAX_FAN_OUT = int(MAX_CENTRES**0.5)


class TooManyPointsError(ValueError):
    """Raised when the fan-out derived from the number of points would exceed ``MAX_FAN_OUT``."""

    def __init__(self, count: int):
        super().__init__(
            f"{count} points need more than {MAX_FAN_OUT} branches; give a fan_out, or split them"
        )
        self.trees = -(-count // MAX_FAN_OUT**4)


def train_tree(
    points: DataFrame,
    fan_out: int | None = None,
    seed: int = 0,
    max_iter: int = 10,
    key: Sequence[str] = POINT_KEY,
) -> DataFrame:
    """Train up to ``fan_out`` branches with up to ``fan_out`` leaves each.

    Return one ``TREE_SCHEMA`` row per non-empty leaf. By default, ``fan_out`` is chosen so that the number of
    leaves roughly equals the number of points per leaf. The leaves of all branches are trained in the same
    passes, without shuffling the points.
    """
    if fan_out is not None and not 1 <= fan_out <= MAX_FAN_OUT:
        raise ValueError(f"fan_out must be from 1 to {MAX_FAN_OUT}, not {fan_out}")
    with cache_training_blocks(points, ["vec"], key, seed) as blocks:
        if fan_out is None:
            if (count := int(_count(blocks))) > MAX_FAN_OUT**4:
                raise TooManyPointsError(count)
            fan_out = max(1, int(np.ceil(count**0.25)))
        branch_centroids = fit_models(blocks, [fan_out], seed, max_iter)[0].centroids
        splitter = _make_branch_splitter(branch_centroids)
        steps = lloyd_step(
            blocks,
            fit_models(
                blocks, [fan_out] * len(branch_centroids), seed, max_iter, splitter
            ),
            splitter,
        )
    if not steps:
        return points.sparkSession.createDataFrame([], TREE_SCHEMA)
    branch_ids = np.repeat(list(steps), [len(step.ids) for step in steps.values()])
    leaves = pa.concat_tables(
        step.table_before() for step in steps.values()
    ).combine_chunks()
    tree = {
        "branch_id": branch_ids,
        "leaf_id": leaves["cluster_id"],
        "branch_centroid": from_matrix(branch_centroids[branch_ids]),
        "leaf_centroid": leaves["centroid"],
        "leaf_size": leaves["cluster_size"],
        "sse": leaves["sse"],
    }
    return points.sparkSession.createDataFrame(pa.table(tree), TREE_SCHEMA)


def collect_tree(tree: DataFrame) -> pa.Table:
    """Collect the leaves to the driver, sorted by ``branch_id`` and ``leaf_id``."""
    return sort_rows(
        collect_model(tree, MAX_CENTRES, "a vocabulary tree"), "branch_id", "leaf_id"
    )


def assign_leaves(points: DataFrame, tree: DataFrame) -> DataFrame:
    """Add ``branch_id`` and ``leaf_id``: the branch nearest to ``vec`` and the nearest leaf in that branch."""
    leaves = collect_tree(tree)
    branch_rows = [
        rows for _, rows in group_indices_by_value(leaves["branch_id"].to_numpy())
    ]
    splitter = _make_branch_splitter(
        to_matrix(leaves["branch_centroid"])[[rows[0] for rows in branch_rows]]
    )
    leaf_centroids = to_matrix(leaves["leaf_centroid"])
    ids = leaves.select(["branch_id", "leaf_id"])

    @arrow_udf("branch_id int, leaf_id int")
    def find_nearest_leaf(column: pa.Array) -> pa.Array:
        leaf_indices = np.empty(len(column), np.int64)
        for branch, rows, vectors in splitter(pa.record_batch({"vec": column})):
            leaf_indices[rows] = branch_rows[branch][
                nearest_centre_indices(vectors, leaf_centroids[branch_rows[branch]])
            ]
        return ids.take(leaf_indices).to_struct_array().combine_chunks()

    return points.select("*", inline(array(find_nearest_leaf("vec"))))


def _make_branch_splitter(branch_centroids: np.ndarray) -> ModelSplitter:
    def split(batch: pa.RecordBatch):
        vectors = to_raw_matrix(batch["vec"])
        for branch, rows in group_indices_by_value(
            nearest_centre_indices(vectors, branch_centroids)
        ):
            yield branch, rows, vectors[rows]

    return split


def _count(blocks: Blocks) -> float:
    def accumulate(count: np.ndarray, batch: pa.RecordBatch) -> None:
        count += len(batch)

    return aggregate_sums(blocks, (1,), accumulate)[0]
