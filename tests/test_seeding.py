"""Tests that random sampling follows the expected distribution and is deterministic for a given seed."""

from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from pixlex.functions.arrays import to_matrix
from pixlex.operators.descriptors import POINT_KEY
from pixlex.operators.seeding import (
    init_kmeans_pp,
    init_uniform,
    sample_weighted,
    seed_models,
    cache_training_blocks,
)
from pixlex.plans import training
from pixlex.plans.steps import clustering
from tests import samples
from tests.brute_force import pairwise_squared_distances
from tests.support import tuples


@pytest.fixture(scope="module")
def points(spark):
    return samples.points(
        spark, {"a": np.random.default_rng(0).integers(0, 50, (200, 3))}
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda points, seed: init_uniform(points, 9, seed),
        lambda points, seed: init_kmeans_pp(points, 9, seed),
        lambda points, seed: sample_weighted(points, "pos", 9, seed),
    ],
    ids=["uniform", "k-means++", "weighted"],
)
def test_sampling_depends_on_seed_not_partitioning(points, draw):
    baseline = tuples(draw(points, 1))
    assert len(baseline) == 9
    assert tuples(draw(points.repartition(7), 1)) == baseline
    assert tuples(draw(points, 2)) != baseline


def test_weighted_sampling_is_proportional_to_weights(spark):
    weights = [0.0, 1.0, 3.0, 16.0, None, -2.0]
    df = spark.createDataFrame(pa.table({"id": range(len(weights)), "weight": weights}))
    counts = Counter(
        row.id for row in sample_weighted(df, "weight", 20_000, key=["id"]).collect()
    )
    assert set(counts) == {1, 2, 3}
    for row_id, count in counts.items():
        assert abs(count - 1000 * weights[row_id]) < 4 * np.sqrt(1000 * weights[row_id])
    assert sample_weighted(df.filter("weight <= 0"), "weight", 5, key=["id"]).isEmpty()


def test_seeding_from_proposal_pool_matches_kmeans_pp_distribution(spark):
    values = np.array([[0.0], [1.0], [4.0], [9.0], [10.0]])
    trials = 3000

    def assign_to_all_models(batch):
        return [
            (model, np.arange(len(batch)), to_matrix(batch["vec"]))
            for model in range(trials)
        ]

    with cache_training_blocks(
        samples.points(spark, {"a": values}), ["vec"], POINT_KEY, 0
    ) as blocks:
        observed = Counter(
            tuple(seeds.centres.ravel())
            for seeds in seed_models(blocks, [3] * trials, 0, assign_to_all_models)
        )
    for indices in map(list, permutations(range(len(values)), 3)):
        probability = 1 / len(values)
        for step in (1, 2):
            weights = pairwise_squared_distances(values, values[indices[:step]]).min(
                axis=1
            )
            probability *= weights[indices[step]] / weights.sum()
        expected = trials * probability
        assert (
            abs(observed.pop(tuple(values[indices].ravel()), 0) - expected)
            <= 4 * np.sqrt(expected) + 1
        )
    assert not observed


def test_kmeans_pp_selects_distinct_points_among_duplicates(spark):
    points = samples.points(spark, {"hot": [(1, 1)] * 500, "rare": [(1, 2), (900, 0)]})
    assert tuples(init_kmeans_pp(points, 3), "centroid") == [
        ([1.0, 1.0],),
        ([1.0, 2.0],),
        ([900.0, 0.0],),
    ]
    with pytest.raises(ValueError, match="from 3 distinct points"):
        init_kmeans_pp(points, 4)


def test_uniform_seeding_returns_all_points_when_fewer_than_k(spark):
    assert tuples(
        init_uniform(samples.points(spark, {"a": [(1,), (1,)]}), 5), "cluster_id"
    ) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("analysis", "k"), [(training.seed_uniform, 100), (clustering.init_uniform, 3)]
)
def test_uniform_seeding_on_archive(spark, data_dir, archive, analysis, k):
    rows = analysis(spark, data_dir).collect()
    indices = [archive.place[row.record_id, row.pos] for row in rows]
    assert (
        sorted(row.cluster_id for row in rows) == list(range(k))
        and len(set(indices)) == k
    )
    assert np.array_equal([row.centroid for row in rows], archive.points[indices])
    assert abs(np.mean(indices) / len(archive.points) - 0.5) < 4 / np.sqrt(12 * k)


@pytest.mark.parametrize(
    ("analysis", "k"),
    [(training.seed_kmeans_plus_plus, 100), (clustering.init_kmeans_pp, 3)],
)
def test_kmeans_pp_seeding_on_archive(spark, data_dir, archive, analysis, k):
    first, *rest = sorted(analysis(spark, data_dir).collect())
    assert [row.cluster_id for row in rest] == list(
        range(1, k)
    ) and first.weight is None
    weights = pairwise_squared_distances(archive.points, [first.centroid])[:, 0]
    deviation = 0.0
    variance = 0.0
    for row in rest:
        idx = archive.place[row.record_id, row.pos]
        assert (
            row.centroid == archive.points[idx].tolist()
            and row.weight == weights[idx] > 0
        )
        mean = np.average(weights, weights=weights)
        deviation += row.weight - mean
        variance += np.average((weights - mean) ** 2, weights=weights)
        weights = np.minimum(
            weights, pairwise_squared_distances(archive.points, [row.centroid])[:, 0]
        )
    assert abs(deviation) < 4 * np.sqrt(variance)


def test_sample_by_distance_weights_by_quantization_error(spark, data_dir, archive):
    rows = training.sample_by_distance(spark, data_dir).collect()
    assert sorted(row.draw for row in rows) == list(range(1, 1001))
    assert all(
        row.weight == archive.errors[archive.place[row.record_id, row.pos]]
        for row in rows
    )
    mean = np.average(archive.errors, weights=archive.errors)
    standard_error = np.sqrt(
        np.average((archive.errors - mean) ** 2, weights=archive.errors) / len(rows)
    )
    assert abs(np.mean([row.weight for row in rows]) - mean) < 4 * standard_error
    assert tuples(clustering.sample_weighted(spark, data_dir)) == [tuple(min(rows))[1:]]
