"""Train multiple vocabularies together so that they share each pass over the points."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pixlex.functions.arrays import group_indices_by_value, to_raw_matrix
from pixlex.operators.blocks import Blocks
from pixlex.operators.bounds import collect_in_slices, union_all
from pixlex.operators.descriptors import POINT_KEY
from pixlex.operators.lloyd import fit_models, lloyd_step
from pixlex.operators.seeding import ModelSplitter, cache_training_blocks

CLUSTER_SCHEMA = (
    "cluster_id long, centroid array<double>, cluster_size long, sse double"
)
CENTRES_PER_PASS = 1 << 14


def train_vocabularies(
    points: DataFrame,
    sizes: Sequence[int],
    seed: int = 0,
    max_iter: int = 10,
    key: Sequence[str] = POINT_KEY,
) -> DataFrame:
    """Train one vocabulary per size, returning ``k``, ``cluster_id``, ``centroid``, ``cluster_size`` and ``sse``.

    Cluster sizes and errors are computed against the final centroids. Empty clusters are dropped.
    """
    num_models = len(sizes)

    def split(batch: pa.RecordBatch):
        rows = np.arange(len(batch))
        vectors = to_raw_matrix(batch["vec"])
        return [(model_id, rows, vectors) for model_id in range(num_models)]

    with cache_training_blocks(points, ["vec"], key, seed) as blocks:
        clusters = _train_models(
            blocks,
            split,
            pa.table({"k": pa.array(sizes, pa.int32())}),
            sizes,
            seed,
            max_iter,
        )
    return points.sparkSession.createDataFrame(clusters, f"k int, {CLUSTER_SCHEMA}")


def train_label_vocabularies(
    points: DataFrame,
    k: int,
    seed: int = 0,
    max_iter: int = 10,
    key: Sequence[str] = POINT_KEY,
) -> DataFrame:
    """Train one vocabulary of up to ``k`` words per ``label``, on the points whose ``labels`` include it.

    Points are not repartitioned by label, so a label that covers most of the archive does not cause skew.
    If there are too many labels to send all their centres to each task, the labels are trained in slices.
    """
    spark = points.sparkSession
    schema = f"label string, {CLUSTER_SCHEMA}"
    vocabulary_dfs = []
    with cache_training_blocks(points, ["labels", "vec"], key, seed) as blocks:
        labels = blocks.mapInArrow(
            _distinct_labels_per_batch, "label string"
        ).distinct()
        for label_slice in collect_in_slices(labels, max(1, CENTRES_PER_PASS // k)):
            label_slice = label_slice.sort_by("label").combine_chunks()
            clusters = _train_models(
                blocks,
                _make_label_splitter(label_slice["label"]),
                label_slice,
                [k] * len(label_slice),
                seed,
                max_iter,
            )
            vocabulary_dfs.append(spark.createDataFrame(clusters, schema))
    return union_all(spark, vocabulary_dfs, schema)


def _train_models(
    blocks: Blocks,
    splitter: ModelSplitter,
    model_keys: pa.Table,
    sizes: Sequence[int],
    seed: int,
    max_iter: int,
) -> pa.Table:
    """Train all models and return their clusters and metrics, keyed by the single column of ``model_keys``."""
    steps = lloyd_step(
        blocks, fit_models(blocks, sizes, seed, max_iter, splitter), splitter
    )
    model_ids = np.repeat(list(steps), [len(step.ids) for step in steps.values()])
    clusters = pa.concat_tables(step.table_before() for step in steps.values())
    return clusters.add_column(
        0, model_keys.field(0), model_keys.column(0).take(model_ids)
    ).combine_chunks()


def _distinct_labels_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"label": batch["labels"].flatten().unique()})
        for batch in batches
    )


def _make_label_splitter(label_names: pa.ChunkedArray) -> ModelSplitter:
    def split(batch: pa.RecordBatch):
        vectors = to_raw_matrix(batch["vec"])
        parent_rows = pc.list_parent_indices(batch["labels"]).to_numpy()
        model_ids = (
            pc.index_in(batch["labels"].flatten(), label_names).fill_null(-1).to_numpy()
        )
        for model_id, indices in group_indices_by_value(model_ids):
            if model_id >= 0:
                yield model_id, parent_rows[indices], vectors[parent_rows[indices]]

    return split
