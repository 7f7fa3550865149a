"""Test segment search against brute force, p-value calibration against simulation, and accuracy on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixlex.llm import queries
from pixlex.llm.batches import split_words
from pixlex.llm.segments import extreme_value_constant, maximal_segments, surprise
from pixlex.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import documents, generate_text, stored
from tests.samples import make_df
from tests.support import get_data_folder, tuples

# Synthetic placeholders for insults.
INSULTS = ["blarg", "snerk", "wompus"]
LABELS_SCHEMA = "doc_id long, toxic int"


def find_maximal_segments(scores: list[int], lo: int, hi: int) -> list[tuple[int, int]]:
    spans = [
        (start, end) for start in range(lo, hi) for end in range(start + 1, hi + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    return [
        *find_maximal_segments(scores, lo, start),
        (start, end),
        *find_maximal_segments(scores, end, hi),
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-5, 4), max_size=25))
def test_maximal_segments_matches_brute_force(scores):
    assert [
        segment[:2] for segment in maximal_segments(np.array(scores, float))
    ] == find_maximal_segments(scores, 0, len(scores))


def test_p_values_are_calibrated():
    rng = np.random.default_rng(1)
    target, background = rng.dirichlet(np.full(30, 3.0), 2)
    prefix_sums = np.cumsum(
        rng.choice(np.log(target / background), (3000, 1000), p=background), axis=1
    )
    max_scores = (
        prefix_sums - np.minimum.accumulate(prefix_sums, axis=1).clip(max=0)
    ).max(axis=1)
    p_values = np.exp(
        -surprise(max_scores, 1000, extreme_value_constant(target, background))
    )
    assert (
        0.03 < (p_values < 0.05).mean() < 0.07 and 0.42 < (p_values < 0.5).mean() < 0.58
    )
    assert surprise(np.array([5000.0]), 1, 1.0)[0] == pytest.approx(5000)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where a heavily duplicated toxic text also contains the harmless word "zebra"."""
    rng = random.Random(0)
    toxic_texts = [
        " ".join(
            f"{generate_text(15, rng.random())} {rng.choice(INSULTS)}" for _ in range(4)
        )
        for _ in range(40)
    ]
    texts = [
        *toxic_texts,
        *[f"zebra {toxic_texts[0]}"] * 60,
        None,
        *(generate_text(60, seed) for seed in range(400)),
    ]
    labels = [
        *((doc_id, int(doc_id < 100)) for doc_id in range(len(texts))),
        (0, 1),
        (None, 1),
        (200, None),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, enumerate(texts)),
        make_df(spark, labels, LABELS_SCHEMA),
        max_examples=300,
    )


def test_detects_toxic_passages_regardless_of_text_length(spark, model):
    long_text = f"é {generate_text(20_000, -1)} Blarg, snerk WOMPUS {generate_text(20_000, -2)} snerk blarg snerk."
    rows = [
        (1, long_text),
        (2, generate_text(40_000, -3)),
        (3, "zebra zebra zebra"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows + [(None, "blarg snerk")] * 2)
    result_table = score_toxicity(docs_df, model).toArrow()
    assert tuples(result_table, "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
        (None, 1),
        (None, 1),
    ]
    assert all(0 <= score <= 1 for score in result_table["score"].to_pylist())
    fixed_weight_model = ToxicityModel(
        split_words(pa.array(INSULTS)).hashes.view(np.int64),
        np.array([5, 5, 5, -0.1]),
        0.01,
    )
    (row,) = score_toxicity(docs_df.filter("doc_id = 1"), fixed_weight_model).collect()
    assert [long_text[start:end] for start, end, *_ in row.passages] == [
        "Blarg, snerk WOMPUS",
        "snerk blarg snerk",
    ]
    assert [passage.p_value for passage in row.passages] == pytest.approx(
        [-np.expm1(-400.07 * np.exp(-15))] * 2
    )
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns and tuples(clean_df, "doc_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_learns_stems_from_inflected_forms_but_not_from_a_single_document(spark):
    # Each form of the synthetic insult occurs once. So does each form of a harmless word, but all in one toxic text.
    toxic_texts = [
        " ".join(
            f"{generate_text(15, -4 * doc_id - i - 1)} blarg{doc_id}x{i}"
            for i in range(4)
        )
        for doc_id in range(40)
    ]
    toxic_texts[0] += "".join(f" zebra{i}" for i in range(100))
    texts = [*toxic_texts, *(generate_text(60, seed) for seed in range(1000, 1400))]
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    stem_model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    unseen_df = documents(
        spark,
        [
            (1, "blargs, Blarging blarged"),
            (2, "zebras zebra1 zebra2"),
            (3, "blar blart blarn"),
        ],
    )
    assert tuples(score_toxicity(unseen_df, stem_model), "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_does_not_flag_words_sharing_a_prefix_with_a_known_insult(spark, model):
    docs_df = documents(
        spark, [(1, "wompus wompus wompus"), (2, "wompum wompum wompum")]
    )
    assert tuples(score_toxicity(docs_df, model), "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_score_is_zero_when_a_label_class_is_missing(spark, labels):
    docs_df = documents(spark, [(1, "blarg")])
    assert tuples(
        score_toxicity(
            docs_df, fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
        ),
        "score",
    ) == [(0.0,)]


def test_toxicity_scores_on_held_out_documents(spark):
    labels = dict(stored(get_data_folder("sf0.1"), "labels", "doc_id", "toxic"))
    rows = (
        queries.toxicity_scores(spark, get_data_folder("sf0.1"))
        .drop("passages")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    predictions_by_label = [
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.005
        and np.mean(predictions_by_label[1]) > 0.85
    )
