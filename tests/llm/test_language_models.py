"""Test PPM and the unigram baseline against symbol-by-symbol reference implementations."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from pixlex.llm import queries
from pixlex.llm.ppm import Level, byte_grams, log_probabilities, ppm_scores
from pixlex.llm.unigram import unigram_scores
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text, stored
from tests.support import assert_same_rows

EDGE_CASE_ROWS = [
    *enumerate(
        [
            generate_text(300, 1),
            f" The\tTHE É é\n{generate_text(20_000, 2)} ",
            None,
            "",
            "x" * 50,
        ]
    ),
    (0, generate_text(300, 1)),
    *enumerate(
        [generate_text(50, 3), "unseen 東京\x00 kalomi", None, " ", "x" * 50], start=10
    ),
    *[(None, "kalomi the")] * 2,
    (None, "other"),
]


def compute_expected_unigram_rows(rows: list[tuple], is_training_doc) -> list[tuple]:
    tokenised_docs = [
        (doc_id, [*brute_force.words(text), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenised_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (doc_id, len(tokens), sum(token in counts for token in tokens), total)
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenised_docs
    ]


def test_ppm_matches_published_example():
    """Check order-2 probabilities after "abracadabra" against the example in Cleary and Teahan (1997)."""
    ngrams = byte_grams(pa.array(["abracadabra"]), 2).values.to_numpy()
    levels = [Level(ngrams[:-1], np.ones(11), depth) for depth in range(3)]
    probabilities = 10 ** log_probabilities(ngrams[-1] - 256 + np.arange(257), levels)
    assert probabilities[list(b"cdt")] == pytest.approx(
        [1 / 2, 1 / 2 * 1 / 6, 1 / 2 * 3 / 6 * 5 / 12 * 1 / 252]
    )
    assert probabilities.sum() == pytest.approx(1)


@pytest.mark.parametrize(("order", "frequent"), [(2, 1 << 21), (4, 50), (5, 1)])
def test_ppm_matches_reference_regardless_of_broadcast_size(spark, order, frequent):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    model = brute_force.PPMModel(
        [text for doc_id, text in texts if doc_id in range(10)], order
    )
    result_df = ppm_scores(
        documents(spark, EDGE_CASE_ROWS).coalesce(2),
        col("doc_id") < 10,
        order,
        frequent=frequent,
    )
    assert_same_rows(
        result_df.select("doc_id", "score"),
        [(doc_id, model.score(text)) for doc_id, text in texts],
    )


def test_unigram_scores_handles_edge_cases(spark):
    result_df = unigram_scores(
        documents(spark, EDGE_CASE_ROWS).coalesce(2), col("doc_id") < 10, frequent=500
    )
    assert_same_rows(
        result_df.drop("row"),
        compute_expected_unigram_rows(
            EDGE_CASE_ROWS, lambda doc_id: doc_id in range(10)
        ),
    )


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = documents(spark, [(1, "ab")])
    assert ppm_scores(docs_df, lit(False)).first().score == pytest.approx(
        -3 * math.log10(257)
    )
    assert unigram_scores(docs_df, lit(False)).first().score == 0
    assert (
        ppm_scores(docs_df.limit(0), lit(True)).isEmpty()
        and unigram_scores(docs_df.limit(0), lit(True)).isEmpty()
    )


def test_language_model_scores_on_sample_data(spark, data_dir):
    def is_training_doc(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = stored(data_dir, "documents", "doc_id", "text")
    result_table = queries.language_model_scores(spark, data_dir).toArrow()
    baseline = result_table.select(
        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    )
    assert_same_rows(baseline, compute_expected_unigram_rows(rows, is_training_doc))
    texts = {
        doc_id: " ".join(brute_force.words(text)).encode() for doc_id, text in rows
    }
    model = brute_force.PPMModel(
        [text for doc_id, text in texts.items() if is_training_doc(doc_id)], 4
    )
    held_out = [row for row in result_table.to_pylist() if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in texts if not is_training_doc(doc_id)
    }
    assert all(
        row["score"] == pytest.approx(model.score(texts[row["doc_id"]]))
        for row in held_out
    )
    assert np.median([row["bits_per_byte"] for row in held_out]) < 2.6
