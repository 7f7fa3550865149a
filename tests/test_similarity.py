"""Tests for similar pairs, scenes and the nearest-neighbour graph against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from pixlex.functions.word_sets import build_bucketing_plan
from pixlex.operators import similarity
from pixlex.operators.histograms import build_bags_of_words
from pixlex.operators.lookalikes import build_neighbour_graph
from pixlex.plans import grouping
from pixlex.plans.collection import Collection
from tests import samples
from tests.brute_force import group_by_column
from tests.support import assert_same_rows


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 90),
    st.sampled_from([Fraction(4, 5), Fraction(1, 2), Fraction(1)]),
    st.data(),
)
def test_similar_sets_share_a_host_bucket_of_the_smaller_set(n_shared, threshold, data):
    n_unshared = data.draw(st.integers(0, int(n_shared / threshold) - n_shared))
    n_smaller_only = data.draw(st.integers(0, n_unshared // 2))
    words = data.draw(st.permutations(range(n_shared + n_unshared)))
    smaller = np.sort(words[:n_smaller_only] + words[n_unshared:])
    larger = np.sort(words[n_smaller_only:])
    assume(len(smaller) <= len(larger))

    def get_buckets(words, hosts_only):
        plan = build_bucketing_plan(len(words), threshold)
        return {
            tuple(row)
            for indices, hosts in plan
            for row in words[indices[hosts] if hosts_only else indices]
        }

    assert get_buckets(smaller, True) & get_buckets(larger, False)


@pytest.fixture(scope="module")
def images() -> dict[str, set[int]]:
    """Word sets covering near-duplicates of varied sizes, exact duplicates, a long chain and undersized sets."""
    rng, images = np.random.default_rng(0), {}
    for group, size in enumerate([10, 11, 14, 19, 26, 40, 70]):
        base = set(rng.choice(100, size, replace=False).tolist())
        for copy in range(10):
            dropped = set(
                rng.choice(
                    sorted(base), rng.integers(0, size // 6 + 1), replace=False
                ).tolist()
            )
            images[f"family {group}/{copy}"] = (base - dropped) | set(
                rng.choice(100, rng.integers(0, 3)).tolist()
            )
    images |= {f"copy {copy}": images["family 2/0"] for copy in range(30)}
    images |= {
        f"chain {99 - offset}": set(range(200 + offset, 212 + offset))
        for offset in range(25)
    }
    return images | {"small 1": set(range(9)), "small 2": set(range(9))}


@pytest.mark.parametrize("part_size", [512, 3])
def test_pairs_and_scenes_match_brute_force(spark, monkeypatch, images, part_size):
    monkeypatch.setattr(similarity, "PART_SIZE", part_size)
    eligible = sorted(name for name, words in images.items() if len(words) >= 10)
    counts = [
        (a, b, len(images[a] & images[b]), len(images[a] | images[b]))
        for a, b in combinations(eligible, 2)
    ]
    pairs = [
        (a, b, intersection / union)
        for a, b, intersection, union in counts
        if 5 * intersection >= 4 * union
    ]
    scenes = {name: {name} for name in images}
    for a, b, _ in pairs:
        scenes |= dict.fromkeys(scenes[a] | scenes[b], scenes[a] | scenes[b])

    histogram = samples.histogram(spark, images)
    assert_same_rows(similarity.similar_pairs(histogram), pairs)
    assert_same_rows(
        similarity.group_into_scenes(histogram),
        [(name, min(scene), len(scene)) for name, scene in scenes.items()],
    )


def test_dissimilar_images_yield_no_pairs_and_singleton_scenes(spark):
    histogram = samples.histogram(spark, {"a": range(10), "b": range(20, 30), "c": [1]})
    assert similarity.similar_pairs(histogram).isEmpty()
    assert_same_rows(
        similarity.group_into_scenes(histogram), [(name, name, 1) for name in "abc"]
    )


@pytest.mark.parametrize("block_size", [None, 16])
def test_neighbour_graph_similarity_is_near_optimal(
    spark, data_dir, archive, block_size
):
    if block_size:
        graph = build_neighbour_graph(
            build_bags_of_words(Collection(spark, data_dir).histogram()),
            block_size=block_size,
        )
    else:
        graph = grouping.image_neighbour_graph(spark, data_dir)
    vectors = {
        name: counts / np.linalg.norm(counts) for name, counts in archive.counts.items()
    }
    rows_by_image = group_by_column(sorted(graph.collect()), "file_name")
    actual_total = 0.0
    optimal_total = 0.0
    for name, vector in vectors.items():
        rows, exact_scores = rows_by_image[name], {
            other: vector @ vectors[other] for other in vectors if other != name
        }
        similarities = [row.similarity for row in rows]
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5] and len(
            {row.neighbour for row in rows}
        ) == 5
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            [exact_scores[row.neighbour] for row in rows]
        )
        actual_total = actual_total + sum(similarities)
        optimal_total = optimal_total + sum(sorted(exact_scores.values())[-5:])
    assert actual_total >= 0.9 * optimal_total


def test_neighbour_graph_with_only_two_images(spark):
    graph = build_neighbour_graph(
        build_bags_of_words(samples.histogram(spark, {"a": {1: 2}, "b": {2: 1}}))
    )
    assert_same_rows(graph, [("a", 1, "b", 0.0), ("b", 1, "a", 0.0)])
