"""Unsupervised image grouping: hard clustering into themes (k-means) and topic modelling (pLSA).

Both take bags of words and the sorted word ids of the vocabulary used to build them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixlex.functions.arrays import from_matrix, with_columns
from pixlex.functions.distances import nearest_centre_indices, squared_norms
from pixlex.operators.blocks import Blocks, aggregate_sums
from pixlex.operators.histograms import IMAGE_KEY, Bags, split_batch_by_width
from pixlex.operators.lloyd import fit_models, lloyd_step
from pixlex.operators.seeding import ModelSplitter, cache_training_blocks
from pixlex.workspace import materialize, ensure_min_partitions

TOPIC_MIXTURE_ITERATIONS = 12
# Pseudo-count that keeps all topic-word and image-topic probabilities non-zero.
SMOOTHING = 0.01


def cluster_image_themes(
    bags: DataFrame,
    vocabulary: np.ndarray,
    num_themes: int = 12,
    seed: int = 0,
    max_iter: int = 10,
) -> DataFrame:
    """Cluster L2-normalized word counts, returning each image's ``theme_id`` and ``dist2`` to the theme mean."""
    bags = materialize(bags)
    splitter = _make_unit_vector_splitter(vocabulary)
    with cache_training_blocks(bags, ["words", "counts"], IMAGE_KEY, seed) as blocks:
        final_step = lloyd_step(
            blocks,
            fit_models(blocks, [num_themes], seed, max_iter - 1, splitter),
            splitter,
        )[0]
    centres = final_step.before
    means = final_step.after

    def assign_themes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, vectors in splitter(batch):
                nearest = nearest_centre_indices(vectors, centres)
                columns = [
                    batch["file_name"].take(rows),
                    nearest.astype(np.int32),
                    squared_norms(vectors - means[nearest]),
                ]
                yield pa.record_batch(columns, ["file_name", "theme_id", "dist2"])

    return bags.mapInArrow(
        assign_themes, "file_name string, theme_id int, dist2 double"
    )


def fit_topics(
    bags: DataFrame,
    vocabulary: np.ndarray,
    num_topics: int = 12,
    seed: int = 0,
    num_passes: int = 12,
) -> np.ndarray:
    """Fit pLSA by expectation-maximization (Hofmann, 1999), returning one row of word probabilities per topic.

    Per-image topic mixtures are recomputed on each pass, so tasks only return topic-word sums.
    """
    model = np.random.default_rng(seed).dirichlet(
        np.full(len(vocabulary), 4.0), num_topics
    )
    with Blocks(ensure_min_partitions(bags.select("words", "counts"))) as blocks:
        for _ in range(num_passes):

            def accumulate(
                sums: np.ndarray, batch: pa.RecordBatch, model: np.ndarray = model
            ) -> None:
                for images in _split_bag_batch(batch, num_topics):
                    word_indices = np.searchsorted(vocabulary, images.words)
                    np.add.at(
                        sums,
                        word_indices,
                        _expectation_step(images, model.T[word_indices])[1],
                    )

            counts = (
                aggregate_sums(blocks, (len(vocabulary), num_topics), accumulate).T
                + SMOOTHING
            )
            model = counts / counts.sum(axis=1, keepdims=True)
    return model


def infer_topic_mixtures(
    bags: DataFrame, vocabulary: np.ndarray, model: np.ndarray
) -> DataFrame:
    """Infer each image's topic ``weights``, which sum to 1, using a model from ``fit_topics``."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = _split_bag_batch(batch, len(model))
            mixtures = [
                _expectation_step(
                    images, model.T[np.searchsorted(vocabulary, images.words)]
                )[0]
                for images in chunks
            ]
            yield with_columns(
                batch, ["file_name"], weights=from_matrix(np.concatenate(mixtures))
            )

    return bags.mapInArrow(infer, "file_name string, weights array<double>")


def _split_bag_batch(batch: pa.RecordBatch, num_topics: int) -> Iterator[Bags]:
    words_per_image = 1 + len(batch["words"].flatten()) // len(batch)
    return (
        Bags.of(chunk)
        for _, chunk in split_batch_by_width(batch, num_topics * words_per_image)
    )


def _expectation_step(
    images: Bags, likelihoods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each image's topic mixture and the expected per-topic counts for each (image, word) entry."""
    mixtures = np.ones((len(images.starts), likelihoods.shape[1]))
    for _ in range(TOPIC_MIXTURE_ITERATIONS):
        expected_counts = mixtures[images.rows] * likelihoods
        expected_counts *= (images.counts / expected_counts.sum(axis=1))[:, None]
        mixtures = images.per_bag(expected_counts) + SMOOTHING
    return mixtures / mixtures.sum(axis=1, keepdims=True), expected_counts


def _make_unit_vector_splitter(vocabulary: np.ndarray) -> ModelSplitter:
    def split(batch: pa.RecordBatch):
        for rows, chunk in split_batch_by_width(batch, len(vocabulary)):
            images = Bags.of(chunk)
            word_indices = np.searchsorted(vocabulary, images.words)
            yield 0, rows, images.dense(
                word_indices, images.unit_counts(), len(vocabulary)
            )

    return split
