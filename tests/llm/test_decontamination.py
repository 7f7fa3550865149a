"""Test block-max WAND against exhaustive scoring, and detection of benchmark items injected into documents."""

import math
from collections import Counter

import numpy as np
import pytest

from pixlex.llm import bm25, queries
from pixlex.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    flag_contaminated,
    split_items,
)
from tests.llm.samples import documents, generate_text, stored
from tests.samples import make_df
from tests.support import tuples

BENCHMARK_ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 32])
@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_wand_retrieves_exactly_the_entries_above_the_threshold(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries = [
        (rng.zipf(1.3, rng.integers(1, 30)) % 200).astype(np.uint64) for _ in range(300)
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry.tolist()))
    avg_length = np.mean(list(map(len, entries)))
    impacts = [
        {
            term: math.log(1 + (300 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry.tolist()).items()
        }
        for entry in entries
    ]
    index = bm25.InvertedIndex(entries, block_size)
    for _ in range(15):
        query = np.unique(rng.zipf(1.3, 40) % 200).astype(np.uint64)
        scores = [
            sum(entry_impacts.get(term, 0) for term in query.tolist())
            / sum(entry_impacts.values())
            for entry_impacts in impacts
        ]
        actual = dict(
            index.search(
                [term for term in index.term_numbers(query) if term >= 0], threshold
            )
        )
        assert actual == pytest.approx(
            {entry: score for entry, score in enumerate(scores) if score >= threshold}
        )


def test_split_items_uses_last_sentence_as_answer(spark):
    rows = [
        (1, "Two legs. Who is it? A hen."),
        (2, "One sentence only. "),
        (3, "Line\nanswer"),
        (4, None),
    ]
    assert tuples(split_items(make_df(spark, rows, "item_id long, text string"))) == [
        (1, "Two legs. Who is it? ", "A hen."),
        (2, "One sentence only. ", ""),
        (3, "Line\n", "answer"),
        (4, "", ""),
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_flags_and_drops_only_contaminated_documents(spark, either_join, shard_bytes):
    question = generate_text(20, 1)
    answer = generate_text(50, 2)
    essay = generate_text(400, 3)
    edited_words = generate_text(40, 4).split()
    items = [
        (1, question, answer),
        (2, essay, None),
        (3, " ".join(edited_words), "7"),
        (4, None, None),
        (5, "kalomi", ""),
    ]
    edited_words[10] = edited_words[25] = "other"
    cases = {
        1: (f"{generate_text(63, 5)} {question}\n{answer} {generate_text(99, 6)}", [1]),
        2: (f"{generate_text(30, 7)} {question.upper().replace(' ', ',  ')}?", [1]),
        3: (f"{generate_text(50_000, 8)} {essay} {' '.join(edited_words)}", [2, 3]),
        4: (" ".join(reversed(f"{question} {answer}".split())), []),
        5: (f"{generate_text(100, 9)} {' '.join(question.split()[:6])} kalomi", []),
        6: (None, []),
        7: ("", []),
    }
    rows = [
        *((doc_id, text) for doc_id, (text, _) in cases.items()),
        (2, cases[2][0]),
        (None, essay),
        (None, "clean"),
    ]
    docs_df = documents(spark, rows).coalesce(2)
    rule = ContaminationRule(shard_bytes=shard_bytes)
    result_table = flag_contaminated(
        docs_df, make_df(spark, items + items[:1], BENCHMARK_ITEMS_SCHEMA), rule
    ).toArrow()
    expected = [
        *((doc_id, item_ids) for doc_id, (_, item_ids) in cases.items()),
        (2, [1]),
        (None, [2]),
        (None, []),
    ]
    assert Counter(map(repr, tuples(result_table, "doc_id", "item_ids"))) == Counter(
        map(repr, expected)
    )
    overlaps = {
        row["doc_id"]: (row["question_overlap"], row["answer_overlap"])
        for row in result_table.to_pylist()
    }
    assert [overlaps[1], overlaps[2], overlaps[4]] == [(1, 1), (1, 0), (0, 0)]

    clean_df = drop_contaminated(
        docs_df, make_df(spark, items, BENCHMARK_ITEMS_SCHEMA), rule
    )
    assert clean_df.columns == docs_df.columns and tuples(clean_df, "doc_id") == [
        (4,),
        (5,),
        (6,),
        (7,),
        (None,),
    ]


def test_flags_long_contiguous_overlap_or_complete_long_answer(spark):
    essay_words = generate_text(400, 1).split()
    answer_words = generate_text(13, 2).split()
    short_answer = generate_text(12, 3)
    items = [
        (1, " ".join(essay_words), ""),
        (2, generate_text(115, 4), " ".join(answer_words)),
        (3, generate_text(20, 5), short_answer),
    ]
    contaminated = [
        (essay_words[100:250], [1]),
        (essay_words[33:83], [1]),
        (answer_words, [2]),
    ]
    cases = [
        *contaminated,
        (essay_words[33:82], []),
        (essay_words[:30] + essay_words[200:230], []),
        (answer_words[:-1], []),
        ([short_answer], []),
    ]
    docs_df = documents(
        spark,
        enumerate(
            f"{generate_text(70, 6)} {' '.join(words)} {generate_text(70, 7)}"
            for words, _ in cases
        ),
    )
    result_df = flag_contaminated(
        docs_df, make_df(spark, items, BENCHMARK_ITEMS_SCHEMA)
    )
    assert tuples(result_df, "doc_id", "item_ids") == list(
        enumerate(item_ids for _, item_ids in cases)
    )


def test_scores_are_independent_of_sharding(spark):
    items = [
        (
            item_id,
            f"{generate_text(12, 0)} {generate_text(10 + 4 * item_id, item_id)}",
            "",
        )
        for item_id in range(1, 10)
    ]
    docs_df = documents(
        spark, [(item_id, " ".join(text.split()[:-6])) for item_id, text, _ in items]
    ).coalesce(1)
    unsharded_scores, sharded_scores = (
        dict(
            tuples(
                flag_contaminated(
                    docs_df,
                    make_df(spark, items, BENCHMARK_ITEMS_SCHEMA),
                    ContaminationRule(shard_bytes=size),
                ),
                "doc_id",
                "bm25",
            )
        )
        for size in (1 << 20, 1000)
    )
    assert all(
        0 < score < 1 for score in unsharded_scores.values()
    ) and sharded_scores == pytest.approx(unsharded_scores)


def test_handles_empty_benchmark_or_documents(spark):
    docs_df = documents(spark, [(1, generate_text(30, 1))])
    items_df = make_df(spark, [(1, generate_text(30, 1), "")], BENCHMARK_ITEMS_SCHEMA)
    for empty_items_df in (
        items_df.limit(0),
        make_df(spark, [(1, None, "")], BENCHMARK_ITEMS_SCHEMA),
    ):
        assert tuples(
            flag_contaminated(docs_df, empty_items_df), "doc_id", "contaminated"
        ) == [(1, False)]
    assert flag_contaminated(docs_df.limit(0), items_df).isEmpty()


def test_benchmark_contamination_on_sample_data(spark, data_dir):
    items = stored(data_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id: sorted(item_id for item_id, item_text in items if item_text in text)
        for doc_id, text in stored(data_dir, "documents", "doc_id", "text")
    }
    assert any(expected.values())
    assert (
        dict(
            tuples(
                queries.benchmark_contamination(spark, data_dir), "doc_id", "item_ids"
            )
        )
        == expected
    )
