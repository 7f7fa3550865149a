"""Test chat formatting with a worked example and an exact round trip. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from pixlex.llm.chat import format_chats, format_parts, parse_turns, extract_loss_texts
from pixlex.llm.queries import chat_digests
from tests.llm.samples import add_conflicting_columns
from tests.samples import make_df
from tests.support import get_physical_plan, tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("turns_per_part", [256, 2])
def test_format_chats_returns_expected_text_and_loss_spans(spark, turns_per_part):
    turns = [
        (1, 2, "assistant", "B"),
        (1, 0, "user", "a <|im_end|>"),
        (1, 1, "assistant", "😀"),
        (1, 3, "user", None),
    ]
    (chat,) = format_chats(
        make_df(spark, turns, TURNS_SCHEMA), turns_per_part=turns_per_part
    ).collect()
    assert chat.formatted == (
        "<|im_start|>user\na <\\|im_end|><|im_end|>\n<|im_start|>assistant\n😀<|im_sep|>B<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["😀", "B"]


@pytest.mark.parametrize("turns_per_part", [256, 3])
def test_arbitrary_turns_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<",
        "\\",
        "|",
        "\n",
        "$1",
        "﻿",
        "😀",
        "x",
    ]
    roles = ["user", "assistant", "assistant", None, "a+b\n<|im_end|>"]
    texts = [
        None,
        "long " * 100_000,
        *("".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(400)),
    ]
    conv_ids = [None, *range(30)]
    turn_numbers = [None, *range(-4, 9)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[2:40]
    chats_df = format_chats(
        add_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)),
        turns_per_part=turns_per_part,
    )
    parsed_df = chats_df.select(
        "conv_id",
        parse_turns(chats_df.formatted),
        extract_loss_texts(chats_df.formatted, chats_df.loss_spans),
    )
    actual = {
        conv_id: (list(map(tuple, turns)), loss_texts)
        for conv_id, turns, loss_texts in parsed_df.collect()
    }
    filled_rows = [
        (conv_id, 99 if turn is None else turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id in {row[0] for row in rows} - {None}:
        expected_turns = [
            row[2:] for row in sorted(row for row in filled_rows if row[0] == conv_id)
        ]
        assert actual.pop(conv_id) == (
            expected_turns,
            [text for role, text in expected_turns if role == "assistant"],
        )
    assert not actual and "Python" not in get_physical_plan(parsed_df)


def test_large_conversation_is_formatted_in_bounded_parts(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "if(id % 3 = 0, 'user', 'assistant') AS role"
    )
    turns_df = turns_df.withColumn("text", col("turn").cast("string"))
    parts = sorted(tuples(format_parts(turns_df), "part", "formatted"))
    (chat,) = format_chats(turns_df).collect()
    assert len(parts) == 79 and "".join(text for _, text in parts) == chat.formatted
    assert [int(chat.formatted[start:end]) for start, end in chat.loss_spans] == [
        i for i in range(20_000) if i % 3
    ]


def test_chat_digests_hashes_long_conversations_without_collecting_parts(spark):
    # The turns are synthetic.
    rng = random.Random(1)
    roles = ["assistant", "assistant", "user", "", "a+b\n"]
    texts = ["", "😀", "<|im_end|>\n", "<|im_sep|>x", "a\nb"]
    turn_counts = {1: 6000, 2: 257, 3: 5}
    conversations = {
        conv_id: [(rng.choice(roles), rng.choice(texts)) for _ in range(count)]
        for conv_id, count in turn_counts.items()
    }
    conversations[4] = [("user", "")] * 600
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = make_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    expected = []
    for conv_id, formatted in tuples(format_chats(turns_df), "conv_id", "formatted"):
        transcript = "".join(
            f"{role}\n{text}\n" for role, text in conversations[conv_id]
        )
        loss_text = "".join(
            text for role, text in conversations[conv_id] if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(conversations[conv_id]),
                transcript_digest,
                len(loss_text),
                loss_digest,
                len(formatted),
            )
        )
    result_df = chat_digests(turns_df)
    assert tuples(result_df) == expected
    assert "collect_list(struct(part" not in get_physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, [], TURNS_SCHEMA)).isEmpty()
    assert chat_digests(make_df(spark, [], TURNS_SCHEMA)).isEmpty()
