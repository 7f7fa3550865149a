"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa

from pixlex.llm import queries, shingles
from pixlex.llm.lsh_forest import ForestConfig, nearest_pairs, assign_regions
from pixlex.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text, stored
from tests.samples import make_df
from tests.support import assert_same_rows, tuples


def variants(count: int, num_words: int, max_edits: int) -> list[str]:
    """Generate near-duplicates of one text, each with 1 to ``max_edits`` words replaced."""
    rng = random.Random(count)
    base_words = generate_text(num_words, count).split()
    edit_positions = [
        set(rng.sample(range(num_words), rng.randint(1, max_edits)))
        for _ in range(count)
    ]
    return [
        " ".join(
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(base_words)
        )
        for positions in edit_positions
    ]


def test_sketches_estimate_jaccard_and_lower_bound_symmetric_difference():
    texts = [
        *variants(20, 130, 6),
        generate_text(120, 20),
        generate_text(600, 20),
        "a b",
    ]
    hashed_sets = list(shingles.hash_shingle_sets(pa.array(texts), 5))
    multipliers = shingles.permutation_multipliers(500)
    exact_sets = [shingles.shingle_set(text.encode(), 5) for text in texts]
    signatures = np.array(
        [
            np.frombuffer(shingles.signature(hashes, multipliers), np.uint16)
            for hashes in hashed_sets
        ]
    )
    left, right = np.triu_indices(len(texts))
    bounds = shingles.symmetric_difference_lower_bound(
        pa.array(map(shingles.parity, hashed_sets)), left, right
    )
    for i, j, bound in zip(left, right, bounds):
        assert bound <= len(exact_sets[i] ^ exact_sets[j])
        assert (
            abs(
                (signatures[i] == signatures[j]).mean()
                - len(exact_sets[i] & exact_sets[j])
                / len(exact_sets[i] | exact_sets[j])
            )
            < 0.1
        )


def test_dense_cluster_yields_at_most_two_candidate_pairs_per_document(spark):
    forest = ForestConfig()
    multipliers = shingles.permutation_multipliers(24 * 5)
    hashed_sets = shingles.hash_shingle_sets(pa.array(variants(400, 300, 1)), 5)
    rows = [
        (set_id, shingles.signature(hashes, multipliers))
        for set_id, hashes in enumerate(hashed_sets)
    ]
    members_df = assign_regions(
        make_df(spark, rows, "set_id long, signature binary"),
        forest,
        forest.trees(0.85),
    )
    assert 399 <= nearest_pairs(members_df).count() <= 800


def test_components_match_brute_force_for_borderline_cluster_chain_and_edge_cases(
    spark,
):
    chain_words = generate_text(400, 1).split()
    long_text = generate_text(30_000, 2)
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 8)]
    distinct_words = [f"w{i}" for i in range(24)]
    at_threshold = [
        " ".join(distinct_words),
        " ".join(distinct_words[:21]),
        " ".join(distinct_words[4:]),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One  two",
        "one\ttwo",
        "É x",
        "é x",
        "a b",
        "a b",
        long_text,
        f"{long_text} more",
    ]
    texts = [
        *variants(300, 140, 4),
        generate_text(140, 300),
        *chain,
        *at_threshold,
        *edge_cases,
        "a " * 5,
        "a " * 50,
        "a " * 4,
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 1000), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], f"{chain[0]} more"),
        (rows[2][0], generate_text(50, 3)),
        (rows[3][0], None),
    ]
    result_df = near_duplicate_components(
        documents(spark, [*rows, (None, "one two")]),
        0.85,
        forest=ForestConfig(tile_rows=32),
    )
    assert_same_rows(
        result_df,
        [*brute_force.find_near_duplicates(rows, "0.85"), (None, 1, None, True)],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, either_join
):
    text = generate_text(100, 1)
    docs_df = documents(
        spark,
        [(1, text), (1, text), (2, f"{text} more"), (3, None), (4, None), (None, text)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and tuples(
        deduplicated_df, "doc_id"
    ) == [(1,), (3,), (4,), (None,)]


def test_texts_with_same_id_are_deduplicated_independently(spark):
    text_a, text_b, text_c = (generate_text(100, seed) for seed in range(3))
    rows = [
        (3, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b),
        (8, text_c),
        (8, f"{text_c} more"),
        (9, "a"),
        (9, "b"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    actual = [
        (doc_id, text.removesuffix(" more"))
        for doc_id, text in tuples(deduplicated_df, "doc_id", "text")
    ]
    assert actual == [(3, text_a), (5, text_b), (8, text_c), (9, "a"), (9, "b")]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).isEmpty()


def test_near_duplicate_groups_on_sample_data(spark, data_dir):
    expected = brute_force.find_near_duplicates(
        stored(data_dir, "documents", "doc_id", "text"), "0.85"
    )
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)
