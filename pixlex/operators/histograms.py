"""Bag-of-visual-words representations of images.

A *histogram* has one row per image and cluster, with the count ``n``. A *bag* holds the same data in one row per
image, as the arrays ``words`` and ``counts``. Both are bounded by the vocabulary size regardless of an image's
descriptor count, so per-image windows and collected lists are safe downstream.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    lit,
    log,
    min_by,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from pixlex.functions.arrays import row_chunks, to_matrix, with_columns
from pixlex.functions.distances import nearest_centre_indices
from pixlex.functions.vectors import filter_valid_vectors
from pixlex.operators.assignment import assign_clusters, quantize
from pixlex.operators.blocks import Task
from pixlex.operators.bounds import broadcast_if_small, collect_if_small
from pixlex.operators.codebook import CENTRES_PER_PASS, Codebook
from pixlex.operators.descriptors import explode_vectors
from pixlex.operators.ranking import rank_small_groups

IMAGE_KEY = ("file_name",)
QUERY_KEY = ("query_id",)


def cluster_histogram(quantized: DataFrame, by: Sequence[str] = IMAGE_KEY) -> DataFrame:
    """Count points per ``by`` and ``cluster_id``. Empty clusters are omitted."""
    return quantized.groupBy(*by, "cluster_id").agg(F.count("*").alias("n"))


def count_words(
    points: DataFrame, codebook: DataFrame, by: Sequence[str] = IMAGE_KEY
) -> DataFrame:
    """Quantize raw points with a codebook and return their histogram."""
    return cluster_histogram(quantize(points.select(*by, "vec"), codebook), by)


def rank_clusters(histogram: DataFrame, by: Sequence[str] = IMAGE_KEY) -> DataFrame:
    """Add ``rank``, ordering each image's clusters by descending descriptor count and breaking ties by id."""
    return rank_small_groups(histogram, by, [desc("n"), "cluster_id"])


def rank_row_clusters(
    df: DataFrame, codebook: DataFrame, examples: bool = False
) -> DataFrame:
    """Replace each row's valid ``features`` with ``cluster_id``, ``n`` and ``rank``.

    The other columns must form a unique key. With ``examples``, the first descriptor of each cluster is included as
    ``example``. Counting and ranking need no shuffle unless the codebook is too large to send to executors in one
    pass, in which case the rows are exploded into points and aggregated.
    """
    by = df.drop("features").columns
    if (
        task_and_schema := build_row_ranking_task(df.select(by), codebook, examples)
    ) is not None:
        return df.withColumn("features", filter_valid_vectors("features")).mapInArrow(
            *task_and_schema
        )
    clusters = assign_clusters(explode_vectors(df, *by), codebook).groupBy(
        *by, "cluster_id"
    )
    histogram = clusters.agg(
        F.count("*").alias("n"), min_by("vec", "pos").alias("example")
    )
    return rank_clusters(histogram, by).select(
        *by, "cluster_id", "n", "rank", *["example"] * examples
    )


def build_row_ranking_task(
    keys: DataFrame, codebook: DataFrame, examples: bool
) -> tuple[Task, str] | None:
    """Return the task and schema for ``rank_row_clusters``, or None if the codebook is empty or too large."""
    if not (
        centroids := collect_if_small(
            codebook.select("cluster_id", "centroid"), CENTRES_PER_PASS
        )
    ):
        return None
    vocabulary = Codebook.from_table(centroids)
    key_cols = keys.columns

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(vectors := batch["features"].flatten()):
                continue
            row_indices = np.repeat(
                np.arange(len(batch)), batch["features"].value_lengths().to_numpy()
            )
            bins = row_indices * len(vocabulary) + nearest_centre_indices(
                to_matrix(vectors), vocabulary.centroids
            )
            bins, first_indices, counts = np.unique(
                bins, return_index=True, return_counts=True
            )
            row_indices, words = np.divmod(bins, len(vocabulary))
            order = np.lexsort((words, -counts, row_indices))
            ranks = 1 + np.arange(len(bins)) - np.searchsorted(row_indices, row_indices)
            new_cols = {
                "cluster_id": vocabulary.ids[words[order]],
                "n": counts[order],
                "rank": ranks.astype(np.int32),
            }
            new_cols |= (
                {"example": vectors.take(first_indices[order])} if examples else {}
            )
            yield with_columns(
                batch.select(key_cols).take(row_indices), key_cols, **new_cols
            )

    return (
        rank,
        f"{keys.schema.toDDL()}, cluster_id long, n long, rank int"
        + ", example array<double>" * examples,
    )


def with_shares(
    histogram: DataFrame, by: Sequence[str] = IMAGE_KEY, count: str = "n"
) -> DataFrame:
    """Add ``share``: the count as a fraction of the total for its ``by`` group."""
    return histogram.withColumn(
        "share", col(count) / F.sum(count).over(Window.partitionBy(*by))
    )


def image_frequencies(histogram: DataFrame) -> DataFrame:
    """Count the images (``n_images``) and descriptors (``n_descriptors``) in each non-empty cluster."""
    return histogram.groupBy("cluster_id").agg(
        F.count("*").alias("n_images"), F.sum("n").alias("n_descriptors")
    )


def total_image_count(histogram: DataFrame) -> Column:
    """Return the number of distinct images as a scalar subquery."""
    return histogram.agg(count_distinct("file_name")).scalar()


def compute_idf(histogram: DataFrame) -> DataFrame:
    """Compute each non-empty cluster's ``idf`` as ln(total images / images containing the cluster)."""
    idf = log(total_image_count(histogram) / col("n_images"))
    return broadcast_if_small(
        image_frequencies(histogram).select("cluster_id", idf.alias("idf"))
    )


def compute_tfidf_weights(
    histogram: DataFrame, idf: DataFrame, by: Sequence[str] = IMAGE_KEY
) -> DataFrame:
    """Add ``idf`` and ``weight``, the L2-normalized ``n * idf``. Clusters missing from ``idf`` are dropped."""
    weighted = histogram.join(idf, "cluster_id").withColumn(
        "weight", col("n") * col("idf")
    )
    return l2_normalize(weighted, by).select(*by, "cluster_id", "n", "idf", "weight")


def l2_normalize(weights: DataFrame, by: Sequence[str] = IMAGE_KEY) -> DataFrame:
    """Scale each image's ``weight`` values to unit L2 norm. Zero vectors are left unchanged."""
    norm = sqrt(F.sum(col("weight") * col("weight")).over(Window.partitionBy(*by)))
    return weights.withColumn("weight", coalesce(try_divide("weight", norm), lit(0.0)))


def build_bags_of_words(
    histogram: DataFrame, by: Sequence[str] = IMAGE_KEY, *extra_aggs: Column
) -> DataFrame:
    """Build one bag per image, with ``words`` in ascending order and a column for each of ``extra_aggs``."""
    entries = sort_array(collect_list(struct("cluster_id", "n")))
    bags = histogram.groupBy(*by).agg(*extra_aggs, entries.alias("entries"))
    return bags.withColumns(
        {"words": col("entries.cluster_id"), "counts": col("entries.n")}
    ).drop("entries")


class Bags(NamedTuple):
    """A batch of non-empty bags as a sparse matrix: ``words[i]`` occurs ``counts[i]`` times in bag ``rows[i]``."""

    starts: np.ndarray
    rows: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Bags":
        lengths = batch["words"].value_lengths().to_numpy()
        rows = np.repeat(np.arange(len(batch)), lengths)
        counts = batch["counts"].flatten().to_numpy().astype(np.float64)
        return cls(
            np.cumsum(lengths) - lengths,
            rows,
            batch["words"].flatten().to_numpy(),
            counts,
        )

    def per_bag(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or row vectors within each bag."""
        return np.add.reduceat(values, self.starts, axis=0)

    def unit_counts(self) -> np.ndarray:
        """Return the counts with each bag scaled to unit L2 norm."""
        return np.sqrt(self.counts**2 / self.per_bag(self.counts**2)[self.rows])

    def dense(self, columns: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
        """Build a dense matrix with one row per bag, summing the values of entries that map to the same column."""
        flat_matrix = np.bincount(
            self.rows * width + columns, values, len(self.starts) * width
        )
        return flat_matrix.reshape(-1, width)


def split_batch_by_width(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield (row indices, chunk) pairs, with each chunk small enough to expand to ``width`` values per row."""
    return (
        (np.arange(rows.start, rows.stop), batch[rows])
        for rows in row_chunks(len(batch), width)
    )
