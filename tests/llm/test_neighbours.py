"""Test the block matrix join against a brute-force nearest-neighbour search."""

import numpy as np
import pytest

from pixlex.llm import neighbours, queries
from pixlex.llm.neighbours import distance_bounds, nearest_neighbours, quantise
from tests.llm import brute_force
from tests.llm.samples import stored, add_conflicting_columns
from tests.samples import make_df
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("dimension", [1, 64, 1500])
def test_true_distances_lie_within_tight_bounds(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(40, dimension)) * 10.0 ** rng.integers(-30, 30, (40, 1))
    lower, upper = distance_bounds(quantise(vectors), quantise(vectors))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    norms = np.linalg.norm(vectors, axis=1)
    assert (lower <= distances).all() and (distances <= upper).all()
    assert (upper - lower < 0.04 * (norms[:, None] + norms)).all()


@pytest.mark.parametrize("block_values", [1 << 20, 100])
def test_handles_ties_dense_clusters_and_edge_cases(spark, monkeypatch, block_values):
    monkeypatch.setattr(neighbours, "STRIP_ROWS", 16)
    rng = np.random.default_rng(0)
    vectors = [
        *np.ones((100, 8)),
        *(1 + rng.normal(size=(100, 8)) * 1e-5),
        *rng.normal(size=(200, 8)),
    ]
    valid_vectors = dict(enumerate(np.float32(rng.permutation(vectors)).tolist()))
    valid_vectors |= {-10: [1.0, 2.0], -9: [3.0, 4.0], 400: [5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        *(
            [1.0] * 7 + [invalid_value]
            for invalid_value in (None, np.nan, np.inf, -np.inf)
        ),
    ]
    rows = [
        *valid_vectors.items(),
        *list(valid_vectors.items())[:50],
        *zip(range(410, 500, 10), invalid_vectors),
        (None, [1.0] * 8),
    ]
    vectors_df = add_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    expected = brute_force.find_nearest_neighbours(
        valid_vectors, [vec_id for vec_id in valid_vectors if vec_id % 10 == 0], 5
    )
    assert_same_rows(
        nearest_neighbours(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, block_values
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
        and nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    )


def test_embedding_neighbours_has_full_recall_on_sample_data(spark, data_dir):
    vectors = dict(stored(data_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert_same_rows(queries.embedding_neighbours(spark, data_dir), expected)
