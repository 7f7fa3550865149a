"""Test PII detection against Python regexes, and redaction of injected quasi-identifiers. All PII is synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from pixlex.llm import queries
from pixlex.llm.identifiers import KINDS, find_identifiers
from pixlex.llm.sanitisation import find_personal_data, sanitise
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text, stored
from tests.support import assert_same_rows, get_physical_plan

CARD_NUMBER = "4111111111111111"


def collect_pii_spans(spark, texts: list[str]) -> list[list[tuple]]:
    spans_df = documents(spark, enumerate(texts)).select(
        "doc_id", find_identifiers(col("text")).alias("spans")
    )
    return [
        [(span.kind, span.start, span.end) for span in spans]
        for _, spans in sorted(spans_df.collect())
    ]


def test_identifiers_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-+_ 😀x",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "007",
        CARD_NUMBER,
        "4111 ",
        "+1 (555) ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(2000)]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        assert sorted(span for span in spans if span[0] in KINDS) == sorted(
            brute_force.identifiers(text)
        ), text


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "1-" * 100_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 300_000,
        "a@b" + ".c" * 100_000,
    ]
    assert collect_pii_spans(spark, texts) == [[], [], [], [], [("email", 0, 200_003)]]


def test_detects_adjacent_numbers(spark):
    assert collect_pii_spans(
        spark, [f"+1 (555) 010-0000 {CARD_NUMBER}", CARD_NUMBER]
    ) == [
        [("number", 0, 17), ("number", 18, 34)],
        [("card", 0, 16)],
    ]


def test_quasi_identifiers_are_generalised_or_removed(spark, either_join):
    filler = [
        f"please write or call a doctor about gardens today {generate_text(3, seed)}"
        for seed in range(60)
    ]
    padding = "today " * 40
    cases = {
        f"Zyx Garbanzo, doctor: zg@example.org {padding}ZYX": f"[REMOVED] gar*, doctor: [EMAIL] {padding}[REMOVED]",
        "😀 call Garbanzo zyx or write ZG@example.org": "😀 call gar* [REMOVED] or write [EMAIL]",
        f"Quux once@example.org {CARD_NUMBER}, 10.0.0.1 {CARD_NUMBER}.": "[REMOVED] [EMAIL] [CARD], [IP] [NUMBER].",
        "+12345678@example.org ok": "[PHONE][EMAIL] [REMOVED]",
        "a@example.org today " * 5000: "[EMAIL] today " * 5000,
        "version 2.0 of 999.1.1.1": "version 2.0 of 999.1.1.1",
        "": "",
        None: None,
    }
    rows = list(enumerate([*cases, *filler]))
    rows += [rows[2], (None, rows[1][1])]
    docs_df = documents(spark, rows)
    sanitised_df = sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    assert_same_rows(
        sanitised_df.select("doc_id", "text"),
        [(doc_id, cases.get(text, text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("others", [2, 300])
def test_rare_name_near_single_occurrence_identifier_is_generalised_or_removed(
    spark, others
):
    # The names, email address and phone number are synthetic.
    cases = {
        "please write Zyx once@example.org": "please write [REMOVED] [EMAIL]",
        "please call Garbanzo +1 (555) 010-0000": "please call gar* [PHONE]",
    }
    filler = [
        f"please write or call about gardens {generate_text(3, seed)}"
        for seed in range(others)
    ]
    rows = list(enumerate([*cases, *filler]))
    sanitised_df = sanitise(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        sanitised_df, [(doc_id, cases.get(text, text)) for doc_id, text in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_personal_data_spans_on_sample_data(spark, data_dir):
    result_df = queries.personal_data_spans(spark, data_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        spans, row = brute_force.identifiers(text), rows_by_id.pop(doc_id)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
    assert (
        not rows_by_id
        and "Python" not in get_physical_plan(result_df)
        and "Arrow" not in get_physical_plan(result_df)
    )
