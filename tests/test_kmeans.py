"""Tests for k-means (Lloyd's algorithm) and the vocabularies, trees and quantizers trained with it."""

import numpy as np
import pytest

from pixlex.operators import blocks, centroids, vocabularies
from pixlex.operators.codebook import Codebook
from pixlex.operators.kmeans import fit_kmeans
from pixlex.operators.vocabularies import train_label_vocabularies
from pixlex.plans import encodings, training
from pixlex.plans.collection_sql import VECTOR_LINES
from pixlex.plans.steps import clustering
from tests import samples
from tests.brute_force import (
    pairwise_squared_distances,
    group_by_column,
    run_lloyd_iteration,
    total_sum_of_squares,
)
from tests.samples import make_df
from tests.support import assert_same_rows, run_sql, tuples

INITIAL_CODEBOOK = Codebook.numbered([(0, 0), (10, 0), (20, 20), (100, 100)])


def assert_valid_lloyd_iterations(
    history_df, points: np.ndarray, tol: float = 0.0
) -> None:
    """Assert that each iteration is one Lloyd update and that training stops at convergence or after 10 iterations."""
    iterations = group_by_column(history_df.collect(), "iteration")
    assert sorted(iterations) == list(range(len(iterations)))
    assert len(iterations[0]) == 3 and sum(
        row.cluster_size for row in iterations[0]
    ) == len(points)
    for iteration in range(1, len(iterations)):
        assert iterations[iteration - 1][0].loss > tol
        step = run_lloyd_iteration(
            points,
            {
                row.cluster_id: np.array(row.centroid)
                for row in iterations[iteration - 1]
            },
        )
        expected = [(iteration, *row)[: len(history_df.columns)] for row in step]
        assert_same_rows(history_df.filter(f"iteration = {iteration}"), expected)
    assert len(iterations) == 10 or iterations[len(iterations) - 1][0].loss <= tol


def verify_and_sum_errors(
    rows,
    points: np.ndarray,
    centroid_col: str = "centroid",
    size_col: str = "cluster_size",
) -> float:
    """Check cluster sizes and any reported SSE by brute force and return the total SSE. Rows must be sorted by ID."""
    squared_distances = pairwise_squared_distances(
        points, np.array([row[centroid_col] for row in rows])
    )
    assignments = squared_distances.argmin(axis=1)
    errors = squared_distances.min(axis=1)
    assert [row[size_col] for row in rows] == np.bincount(assignments).tolist()
    if "sse" in rows[0]:
        assert [row.sse for row in rows] == pytest.approx(
            np.bincount(assignments, errors).tolist()
        )
    return errors.sum()


def test_worked_example_with_snapshots(spark):
    snapshots = []

    def record_snapshot(snapshot_df, iteration):
        snapshots.extend((iteration, *row) for row in tuples(snapshot_df))

    model = fit_kmeans(
        samples.points(spark, samples.EXAMPLE_IMAGES).coalesce(1),
        init=INITIAL_CODEBOOK,
        on_snapshot=record_snapshot,
    )
    a, b, c = samples.EXAMPLE_IMAGES
    clusters = [
        (0, [1.0, 1.0], [a, a, b]),
        (1, [10.0, 1.0], [a, b]),
        (2, [21.0, 20.0], [c, c]),
    ]
    assert snapshots == [
        (iteration, *cluster, loss)
        for iteration, loss in enumerate([4.0, 0.0])
        for cluster in clusters
    ]
    assert model.codebook.ids.tolist() == [0, 1, 2]
    assert (
        sum(row.sse for row in model.history(spark).filter("iteration = 1").collect())
        == 12
    )


def test_cluster_ids_are_preserved_when_empty_cluster_is_dropped(spark):
    initial_codebook = Codebook(np.array([3, 8, 21]), np.array([[0.0], [50.0], [9.0]]))
    model = fit_kmeans(
        samples.points(spark, {"a": [(0,), (2,), (10,)]}), init=initial_codebook
    )
    assert model.codebook.ids.tolist() == [
        3,
        21,
    ] and model.codebook.centroids.tolist() == [[1.0], [10.0]]


def test_skewed_cluster_is_split_into_bounded_snapshot_rows(spark, monkeypatch):
    monkeypatch.setattr(centroids, "NAMES_PER_FLUSH", 15_000)
    ids_df = spark.range(50_000, numPartitions=1)
    points_df = ids_df.selectExpr(
        "id AS record_id", "0 AS pos", "'hot' AS file_name", "array(1D) AS vec"
    )
    lengths = []

    def record_lengths(snapshot_df, _):
        lengths.extend(len(row.images) for row in snapshot_df.collect())

    model = fit_kmeans(
        points_df, init=Codebook.numbered([(1,)]), on_snapshot=record_lengths
    )
    assert (
        sum(lengths) == 50_000 == model.steps[0].sizes.sum() and max(lengths) <= 20_000
    )


def test_shuffle_aggregation_matches_direct_aggregation(spark, monkeypatch):
    points_df = samples.points(
        spark, {"a": np.random.default_rng(1).integers(0, 256, (300, 5))}
    ).repartition(6)
    expected_df = fit_kmeans(points_df, 4, max_iter=3).history(spark)
    monkeypatch.setattr(blocks, "MAX_UNMERGED_VALUES", 0)
    assert_same_rows(fit_kmeans(points_df, 4, max_iter=3).history(spark), expected_df)


def test_clearing_cache_during_training_does_not_change_results(spark):
    points_df = samples.points(
        spark, {"a": np.random.default_rng(2).integers(0, 256, (200, 4))}
    )
    uncached_model = fit_kmeans(
        points_df, 3, max_iter=3, on_snapshot=lambda *_: spark.catalog.clearCache()
    )
    assert_same_rows(
        uncached_model.history(spark),
        fit_kmeans(points_df, 3, max_iter=3).history(spark),
    )


@pytest.mark.parametrize(
    "arguments", [{}, {"k": 0}, {"k": 2, "init": "random"}, {"k": 8}]
)
def test_invalid_arguments_raise_value_error(spark, arguments):
    with pytest.raises(ValueError):
        fit_kmeans(samples.points(spark, samples.EXAMPLE_IMAGES), **arguments)


@pytest.mark.parametrize("analysis", [training.train_codebook, clustering.fit_kmeans])
def test_training_on_archive_descriptors(spark, data_dir, archive, analysis):
    assert_valid_lloyd_iterations(analysis(spark, data_dir), archive.points)


def test_training_on_real_valued_text_vectors(spark, data_dir):
    vectors = run_sql(
        f"WITH {VECTOR_LINES} SELECT vec FROM parsed WHERE dimension = 8", data_dir
    )["vec"]
    assert_valid_lloyd_iterations(
        training.cluster_text_vectors(spark, data_dir),
        np.array(vectors.to_pylist()),
        1e-12,
    )


def test_retrained_vocabulary_has_lower_sse_than_stored_vocabulary(
    spark, data_dir, archive
):
    rows = sorted(training.train_search_vocabulary(spark, data_dir).collect())
    assert (
        len(rows) >= 95
        and verify_and_sum_errors(rows, archive.points) <= 0.9 * archive.errors.sum()
    )


def test_sse_decreases_with_vocabulary_size(spark, data_dir, archive):
    rows_by_k = group_by_column(
        sorted(training.sweep_codebook_sizes(spark, data_dir).collect()), "k"
    )
    errors = [
        verify_and_sum_errors(rows, archive.points) for rows in rows_by_k.values()
    ]
    assert list(rows_by_k) == [1, 3, 10, 30, 100]
    assert errors == pytest.approx([rows[0].total_sse for rows in rows_by_k.values()])
    assert errors[0] == pytest.approx(total_sum_of_squares(archive.points))
    assert errors == sorted(errors, reverse=True) and errors[-1] <= 0.6 * errors[0]


def test_vocabulary_tree(spark, data_dir, archive):
    branches = list(
        group_by_column(
            sorted(training.train_vocabulary_tree(spark, data_dir).collect()),
            "branch_id",
        ).values()
    )
    assignments = pairwise_squared_distances(
        archive.points, np.array([leaves[0].branch_centroid for leaves in branches])
    ).argmin(axis=1)
    errors = [
        verify_and_sum_errors(
            leaves, archive.points[assignments == branch], "leaf_centroid", "leaf_size"
        )
        for branch, leaves in enumerate(branches)
    ]
    assert len(branches) == 10 and sum(errors) <= 0.62 * total_sum_of_squares(
        archive.points
    )


def test_trains_one_vocabulary_per_label(spark, data_dir, archive):
    rows_by_label = group_by_column(
        sorted(training.train_codebook_per_label(spark, data_dir).collect()), "label"
    )
    assert set(rows_by_label) == set().union(*archive.labels.values())
    for label, rows in rows_by_label.items():
        points = archive.points[
            [label in archive.labels[name] for name in archive.names]
        ]
        assert len(rows) == min(3, len(np.unique(points, axis=0)))
        assert verify_and_sum_errors(rows, points) <= 0.95 * total_sum_of_squares(
            points
        )


@pytest.mark.parametrize("centres_per_pass", [1000, 4])
def test_label_vocabularies_handle_few_points_and_multiple_passes(
    spark, monkeypatch, centres_per_pass
):
    monkeypatch.setattr(vocabularies, "CENTRES_PER_PASS", centres_per_pass)
    rows = [
        (0, ["x", "y"], [1.0]),
        (1, ["x"], [1.0]),
        (2, ["y", "z"], [7.0]),
        (3, [], [9.0]),
    ]
    points_df = make_df(spark, rows, "id long, labels array<string>, vec array<double>")
    clusters_df = train_label_vocabularies(points_df, k=2, key=["id"]).drop(
        "cluster_id"
    )
    assert_same_rows(
        clusters_df,
        [
            ("x", [1.0], 2, 0.0),
            ("y", [1.0], 1, 0.0),
            ("y", [7.0], 1, 0.0),
            ("z", [7.0], 1, 0.0),
        ],
    )


def test_product_quantization(spark, data_dir, archive):
    rows = sorted(encodings.compress_descriptors(spark, data_dir).collect())
    assert [(row.record_id, row.pos) for row in rows] == list(archive.place)
    codes = np.array([row.codes for row in rows])
    reconstructed = np.array([row.restored for row in rows])
    errors = ((archive.points - reconstructed) ** 2).sum(axis=1)
    assert np.allclose(
        [row.error for row in rows], errors
    ) and errors.sum() <= 0.5 * total_sum_of_squares(archive.points)
    assert codes.shape[1] == 16 and set(codes.ravel()) == set(range(16))
    for subspace_codes, subvectors, codewords in zip(
        codes.T, np.hsplit(archive.points, 16), np.hsplit(reconstructed, 16)
    ):
        unique_codes, first_indices = np.unique(subspace_codes, return_index=True)
        nearest = pairwise_squared_distances(
            subvectors, codewords[first_indices]
        ).argmin(axis=1)
        assert np.array_equal(unique_codes[nearest], subspace_codes) and np.array_equal(
            codewords[first_indices][nearest], codewords
        )
