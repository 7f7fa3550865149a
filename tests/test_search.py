"""Tests for visual-word and descriptor search, covering edge cases and brute-force comparisons."""

import numpy as np
import pytest

from pixlex.operators import histograms, matching, neighbours, search, tree
from pixlex.operators.histograms import QUERY_KEY, build_bags_of_words
from pixlex.plans import encodings, vocabulary
from pixlex.plans.search import approximate_nearest_descriptors
from pixlex.sources import indexes
from tests import samples
from tests.brute_force import pairwise_squared_distances
from tests.samples import make_df
from tests.support import assert_same_rows, get_physical_plan, tuples

QUERY_POINTS_SCHEMA = "query_id long, query_pos int, vec array<double>"


def query_points(spark, queries: dict):
    rows = [
        (query, pos, samples.to_floats(vec))
        for query, vectors in queries.items()
        for pos, vec in enumerate(vectors)
    ]
    return make_df(spark, rows, QUERY_POINTS_SCHEMA)


def test_search_ignores_words_in_all_or_no_images(spark):
    archive = samples.histogram(
        spark, {"b": {1: 1, 2: 4}, "a": {1: 5, 2: 1}, "only common": {1: 3}}
    )
    queries = samples.histogram(
        spark, {1: {1: 9}, 2: {77: 1}, 3: {2: 1, 77: 5}}, "query_id long"
    )
    for expansion in (0, 2):
        result = search.find_similar_images(archive, queries, expansion=expansion)
        assert_same_rows(result, [(3, 1, "a", 1.0), (3, 2, "b", 1.0)])


@pytest.mark.parametrize("queries_per_pass", [100, 1])
def test_overlap_threshold_is_inclusive(spark, monkeypatch, queries_per_pass):
    monkeypatch.setattr(search, "QUERIES_PER_PASS", queries_per_pass)
    images = build_bags_of_words(
        samples.histogram(
            spark, {"quarter": {1: 1, 9: 2}, "fifth": {1: 1, 9: 3}, "apart": {5: 1}}
        )
    )
    queries = build_bags_of_words(
        samples.histogram(spark, {7: {1: 2}, 8: {5: 1}}, "query_id long"), QUERY_KEY
    )
    assert tuples(search.overlaps(images, queries, 0.25)) == [
        ("apart", 8, 1.0),
        ("quarter", 7, 0.25),
    ]


@pytest.mark.parametrize("points_per_pass", [100, 3])
def test_exact_neighbours_break_ties_by_position(spark, monkeypatch, points_per_pass):
    monkeypatch.setattr(neighbours, "QUERY_POINTS_PER_PASS", points_per_pass)
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 3, (25_000, 2))
    queries = {query: rng.integers(0, 5, (2, 2)) for query in range(3)}
    points = (
        samples.points(spark, {"hot": vectors})
        .orderBy("vec", "pos", ascending=False)
        .coalesce(1)
    )
    expected = [
        (query, pos, rank, 0, int(idx), "hot", float(sq_dists[idx]))
        for query, query_vectors in queries.items()
        for pos, sq_dists in enumerate(
            pairwise_squared_distances(vectors, query_vectors).T
        )
        for rank, idx in enumerate(np.argsort(sq_dists, kind="stable")[:5], start=1)
    ]
    assert_same_rows(
        neighbours.find_exact_neighbours(points, query_points(spark, queries)), expected
    )


@pytest.mark.parametrize("points_per_pass", [100, 2])
def test_search_uses_latest_snapshot_per_run(spark, monkeypatch, points_per_pass):
    monkeypatch.setattr(search, "QUERY_POINTS_PER_PASS", points_per_pass)
    rows = [
        (1, 0, 0, [0.0], ["stale"], 1.0),
        (1, 4, 3, [0.0], ["a", "a", "b"], 0.0),
        (1, 4, 8, [10.0], ["a", "c"], 0.0),
        (2, 0, 0, [99.0], ["d"], 0.0),
    ]
    result = search.search_runs(
        make_df(spark, rows, samples.HISTORY_SCHEMA),
        query_points(spark, {7: [(1,), (5,), (9,)]}),
        2,
    )
    assert_same_rows(
        result, [(1, 7, 1, "a", 1.0), (1, 7, 2, "b", 1 / 3), (2, 7, 1, "d", 1 / 3)]
    )


def test_neighbour_search_with_fewer_than_k_points(spark, tmp_path):
    points = samples.points(spark, {"a": [(0, 0), (3, 4)]})
    queries = query_points(spark, {1: [(3, 4)]})
    expected = [(1, 0, 1, 0, 1, "a", 0.0), (1, 0, 2, 0, 0, "a", 25.0)]
    indexes.write_neighbour_index(points, tmp_path)
    assert tuples(neighbours.find_exact_neighbours(points, queries)) == expected
    assert tuples(indexes.search_neighbour_index(queries, tmp_path)) == expected
    assert indexes.search_neighbour_index(queries.limit(0), tmp_path).isEmpty()


def test_neighbour_index_meets_recall_threshold(spark, data_dir, archive):
    rows = sorted(approximate_nearest_descriptors(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (*query, rank) for query in sorted(archive.queries) for rank in range(1, 6)
    ]
    hits = 0
    for start in range(0, len(rows), 5):
        matches = [
            (row.dist2, row.record_id, row.pos) for row in rows[start : start + 5]
        ]
        sq_dists = pairwise_squared_distances(
            archive.points, [archive.queries[rows[start][:2]]]
        )[:, 0]
        assert matches == sorted(set(matches))
        assert all(
            dist2 == sq_dists[archive.place[record_id, pos]]
            for dist2, record_id, pos in matches
        )
        hits += sum(dist2 <= np.partition(sq_dists, 4)[4] for dist2, _, _ in matches)
    assert hits >= 0.9 * len(rows)


@pytest.mark.parametrize("extractions_per_shard", [100, 2])
def test_ratio_test_deduplicates_descriptors_across_extractions(
    spark, monkeypatch, extractions_per_shard
):
    monkeypatch.setattr(matching, "EXTRACTIONS_PER_SHARD", extractions_per_shard)
    rng = np.random.default_rng(1)
    extractions = [("hot", rng.integers(0, 9, (3, 2))) for _ in range(12)] * 2
    extractions += [
        ("cold", rng.integers(0, 9, (6, 2))),
        *[("one vector", np.array([[4, 0.0], [4, -0.0]]))] * 5,
    ]
    rows = [
        (record, name, None, vectors.astype(float).tolist())
        for record, (name, vectors) in enumerate(extractions)
    ]
    query_vectors = rng.integers(0, 9, (40, 2))

    expected = []
    for name in ("hot", "cold"):
        distinct = np.unique(
            np.concatenate(
                [vectors for image, vectors in extractions if image == name]
            ),
            axis=0,
        )
        sq_dists = np.sort(pairwise_squared_distances(query_vectors, distinct))
        expected.append((name, int((25 * sq_dists[:, 0] < 16 * sq_dists[:, 1]).sum())))
    archive = samples.make_descriptors_df(spark, rows)
    queries = query_points(spark, {1: query_vectors})
    matches = matching.match_by_ratio_test(archive, queries, width=2)
    assert_same_rows(matches.select("file_name", "n_matches"), expected)


def test_inverted_index_read_prunes_partitions_by_cluster(spark, tmp_path):
    indexes.write_inverted_index(
        samples.histogram(spark, {"stale": {3: 1, 4: 1}}), tmp_path
    )
    indexes.write_inverted_index(
        samples.histogram(spark, {"é": {3: 2}, "z": {3: 2, 5: 1}, "a": {3: 1}}),
        tmp_path,
    )
    postings = indexes.read_cluster_postings(spark, tmp_path, 3)
    expected = [(1, "z", 2, 5), (2, "é", 2, 5), (3, "a", 1, 5)]
    assert tuples(postings, "rank", "file_name", "n", "cluster_size") == expected
    assert "PartitionFilters: [isnotnull(cluster_id" in get_physical_plan(postings)
    assert indexes.read_cluster_postings(spark, tmp_path, 4).isEmpty()


def test_approximate_image_counts_are_within_tolerance(spark, data_dir, archive):
    rows = vocabulary.approximate_images_per_cluster(spark, data_dir).collect()
    words = archive.word_ids[archive.words]
    assert len(rows) == len(set(zip(words, archive.days))) + len(set(words))
    for row in rows:
        names = archive.names[
            (words == row.cluster_id)
            & ((archive.days == row.period) | (row.period == "all"))
        ]
        assert row.n_descriptors == len(names)
        assert abs(row.n_images - len(set(names))) <= max(2, 0.05 * len(set(names)))


def test_approximate_quantiles_are_within_tolerance(spark, data_dir, archive):
    rows = vocabulary.approximate_distance_quantiles(spark, data_dir).collect()
    assert sum(row.n_descriptors for row in rows) == len(archive.points)
    for row in rows:
        errors = np.sort(
            archive.errors[archive.word_ids[archive.words] == row.cluster_id]
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = 1 + np.flatnonzero(errors == value)
            assert (
                np.abs(ranks - quantile * len(errors)).min() <= 0.005 * len(errors) + 1
            )


@pytest.mark.parametrize("centres_per_pass", [100, 1])
def test_rank_row_clusters_with_and_without_codebook_broadcast(
    spark, monkeypatch, centres_per_pass
):
    monkeypatch.setattr(histograms, "CENTRES_PER_PASS", centres_per_pass)
    vectors = [samples.descriptor(value) for value in (8, 1, 9, 20)]
    df = make_df(
        spark,
        [(1, [None, *vectors]), (2, None), (3, vectors[3:])],
        "id long, features array<array<double>>",
    )
    codebook = samples.codebook(
        spark,
        {7: samples.descriptor(9), 5: samples.descriptor(20), 6: samples.descriptor()},
    )
    expected = [
        (1, 5, 1, 2, vectors[3]),
        (1, 6, 1, 3, vectors[1]),
        (1, 7, 2, 1, vectors[0]),
        (3, 5, 1, 1, vectors[3]),
    ]
    assert tuples(histograms.rank_row_clusters(df, codebook, examples=True)) == expected


def test_search_images_uses_one_arrow_operator_and_no_shuffle(spark):
    images = make_df(
        spark,
        [("a", samples.png(samples.generate_image(1)))],
        "path string, content binary",
    )
    plan = get_physical_plan(
        search.search_images(images, samples.codebook(spark, {1: samples.descriptor()}))
    )
    assert "Exchange" not in plan and plan.count("Arrow") == 1


def test_index_exceeding_tree_capacity_is_partitioned_by_region(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tree, "MAX_FAN_OUT", 3)
    rng = np.random.default_rng(0)
    vectors = {
        "a": rng.integers(0, 20, (70, 2)),
        "b": rng.normal(500, 5, (70, 2)),
        "same": np.full((90, 2), -900),
    }
    points = samples.points(spark, vectors)
    queries = query_points(spark, {1: [(3, 4), (499, 501), (-800, -800)]})
    indexes.write_neighbour_index(points, tmp_path)
    assert len(list(tmp_path.glob("region=*"))) == 3
    result = indexes.search_neighbour_index(queries, tmp_path)
    assert_same_rows(result, neighbours.find_exact_neighbours(points, queries))


def test_compressed_search_ranks_by_quantized_distance_and_approximates_exact_search(
    spark, data_dir, archive
):
    compressed = sorted(encodings.compress_descriptors(spark, data_dir).collect())
    rows = sorted(encodings.search_compressed_descriptors(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (*query, rank) for query in sorted(archive.queries) for rank in range(1, 6)
    ]
    decoded = np.array([row.restored for row in compressed])
    actual_total = 0.0
    optimal_total = 0.0
    hits = []
    for start in range(0, len(rows), 5):
        matches, query = rows[start : start + 5], [archive.queries[rows[start][:2]]]
        approx_dists, exact_dists = (
            pairwise_squared_distances(decoded, query)[:, 0],
            pairwise_squared_distances(archive.points, query)[:, 0],
        )
        top_indices = np.argsort(approx_dists, kind="stable")[:5]
        assert [row[3:] for row in matches] == [
            (*compressed[idx][:4], approx_dists[idx]) for idx in top_indices
        ]
        actual_total = actual_total + exact_dists[top_indices].sum()
        optimal_total = optimal_total + np.sort(exact_dists)[:5].sum()
        hits += list(exact_dists[top_indices] <= np.sort(exact_dists)[4])
    assert actual_total <= 1.5 * optimal_total and np.mean(hits) > 0.2, (
        actual_total / optimal_total,
        np.mean(hits),
    )
