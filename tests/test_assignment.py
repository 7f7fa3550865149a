"""Tests for descriptor validation, nearest-cluster assignment and the resulting physical plans."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pixlex.functions.distances import nearest
from pixlex.operators import assignment
from pixlex.operators.assignment import assign_clusters, quantize, two_nearest_clusters
from pixlex.operators.descriptors import explode_descriptors, validate_descriptors
from pixlex.operators.histograms import count_words, rank_clusters
from pixlex.plans.collection import Collection
from tests import samples
from tests.brute_force import pairwise_squared_distances
from tests.samples import descriptor
from tests.support import get_physical_plan, tuples


def small_matrices(max_rows: int):
    return arrays(
        np.float64,
        st.tuples(st.integers(1, max_rows), st.just(3)),
        elements=st.integers(-3, 3).map(float),
    )


@settings(deadline=None)
@given(small_matrices(20), small_matrices(6), st.sampled_from([0.0, 1e9]))
def test_nearest_matches_brute_force_with_ties_and_large_offsets(
    vectors, centroids, offset
):
    indices, squared_distances = nearest(vectors + offset, centroids + offset)
    assert (
        indices.tolist()
        == pairwise_squared_distances(vectors, centroids).argmin(axis=1).tolist()
    )
    assert (
        squared_distances.tolist()
        == pairwise_squared_distances(vectors, centroids).min(axis=1).tolist()
    )


def test_single_precision_preserves_nearest_centroid_for_uint8_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 256, (5000, 128), dtype=np.uint8)
    base_centroid = rng.uniform(0, 255, 128)
    centroids = np.array(
        [
            base_centroid + rng.normal(0, noise, 128)
            for noise in (0, 1e-6, 1e-4, 0, 1e-2, 1.0)
        ]
    )
    assert (
        nearest(vectors, centroids)[0].tolist()
        == pairwise_squared_distances(vectors, centroids).argmin(axis=1).tolist()
    )


def test_every_descriptor_is_valid_or_has_a_rejection_reason(spark):
    nan, inf = float("nan"), float("inf")
    features = [None, [], descriptor(), descriptor()[1:], [None, *descriptor(nan)[:-1]]]
    features += [
        descriptor(nan),
        descriptor(-inf),
        descriptor(3),
        descriptor(inf),
        [*descriptor()[1:], None],
    ]
    descriptors_df = samples.make_descriptors_df(
        spark,
        [
            (1, "a", None, features),
            (2, None, None, None),
            (3, "", None, []),
            (4, "b", None, None),
        ],
    )
    assert tuples(explode_descriptors(descriptors_df), "record_id", "pos") == [
        (1, 2),
        (1, 7),
    ]
    assert tuples(
        validate_descriptors(descriptors_df), "record_id", "pos", "reason"
    ) == [
        (1, 0, "null_vector"),
        (1, 1, "wrong_length"),
        (1, 2, None),
        (1, 3, "wrong_length"),
        (1, 4, "null_value"),
        (1, 5, "not_finite"),
        (1, 6, "not_finite"),
        (1, 7, None),
        (1, 8, "not_finite"),
        (1, 9, "null_value"),
        (2, -1, "no_name"),
        (3, -1, "no_features"),
        (4, -1, "no_features"),
    ]


def test_ties_are_broken_by_lowest_cluster_id(spark):
    codebook_df = samples.codebook(spark, {40: (1, 1), 7: (10, 1), 99: (10, 1)})
    assigned_df = assign_clusters(samples.points(spark, {"a": [(5.5, 1)]}), codebook_df)
    assert tuples(assigned_df, "vec", "cluster_id", "dist2") == [([5.5, 1.0], 7, 20.25)]


def test_clusters_are_ranked_by_count_then_id(spark):
    codebook_df = samples.codebook(spark, {0: (1, 1), 1: (10, 1), 2: (21, 20)})
    assert tuples(
        rank_clusters(
            count_words(samples.points(spark, samples.EXAMPLE_IMAGES), codebook_df)
        )
    ) == [
        ("img/a.jpg", 0, 2, 1),
        ("img/a.jpg", 1, 1, 2),
        ("img/b.jpg", 0, 1, 1),
        ("img/b.jpg", 1, 1, 2),
        ("img/c.jpg", 2, 2, 1),
    ]


@pytest.mark.parametrize("operator", [assign_clusters, quantize, two_nearest_clusters])
def test_multi_pass_assignment_matches_single_pass(spark, monkeypatch, operator):
    rng = np.random.default_rng(0)
    points_df = samples.points(spark, {"a": rng.integers(0, 4, (60, 2))})
    codebook_df = samples.codebook(
        spark, dict(zip(range(0, 21, 3), rng.integers(0, 4, (7, 2))))
    )
    expected = tuples(operator(points_df, codebook_df))
    monkeypatch.setattr(assignment, "CENTRES_PER_PASS", 3)
    assert tuples(operator(points_df, codebook_df)) == expected


def test_handles_single_word_and_empty_codebooks(spark):
    points_df = samples.points(spark, {"a": [(3, 4)]})
    assigned_df = two_nearest_clusters(points_df, samples.codebook(spark, {5: (0, 0)}))
    assert tuples(assigned_df) == [(0, 0, "a", 5, 25.0, None, None)]
    assert quantize(points_df, samples.codebook(spark, {})).isEmpty()


def test_plans_avoid_shuffling_vectors_and_prune_unused_columns(spark, data_dir):
    collection = Collection(spark, data_dir)
    assert "Exchange" not in get_physical_plan(
        assign_clusters(collection.points(), collection.codebook())
    )
    after_udf, before_udf = get_physical_plan(collection.histogram()).split(
        "ArrowEvalPython"
    )
    assert (
        after_udf.count("Exchange") == 1
        and "partial_count" in after_udf
        and "Exchange" not in before_udf
    )
    assert (
        "ReadSchema: struct<file_name:string,features:" in before_udf
        and "IsNotNull(file_name)" in before_udf
    )
