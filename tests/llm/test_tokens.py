"""Test BPE against tiktoken, and sequence packing with an exact round trip."""

import hashlib
import random
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pixlex.llm import queries
from pixlex.llm.bpe import Codec, decode_ids, encode_texts, build_vocabulary_tables
from pixlex.llm.packing import (
    SEPARATOR,
    best_fit_decreasing,
    pack_sequences,
    to_matrices,
    unpack_segments,
)
from pixlex.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tests.llm.samples import documents, generate_text, stored
from tests.samples import make_df
from tests.support import assert_same_rows, tuples

END_OF_TEXT_ID = 50256
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "It's  2024,  we'll see:\n\n  naïve 東京 😀 <|endoftext|> \x00\x1c  x  "),
    (
        4,
        "a" * 30_001
        + " "
        + "".join(random.Random(0).choices("abcé東", k=5000))
        + " " * 700
        + "=" * 128,
    ),
    (5, generate_text(40_000, 1)),
    (6, f"{SEPARATOR} <|{SEPARATOR}"),
    (None, "twice"),
]


@pytest.fixture(scope="module")
def encode():
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec():
    with duckdb.connect(config={"threads": 1}) as connection:
        yield Codec(connection, *build_vocabulary_tables(read_ranks()))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text(" \n\t \u0085 　\x1faaes'l1.é¡—東😀")
        | st.text(st.characters(max_codepoint=0x500))
    )
)
def test_codec_matches_tiktoken_and_round_trips(codec, encode, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(encode, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_merges_leftmost_lowest_rank_pair_first():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
        b"abc": 259,
    }
    with duckdb.connect() as connection:
        token_ids = Codec(connection, *build_vocabulary_tables(ranks)).encode(
            pa.array(["aaa", "abc", "aabc", "aaabc"])
        )
    assert token_ids.to_pylist() == [[257, 97], [259], [257, 256], [257, 259]]


def test_encode_texts_handles_edge_cases(spark, encode):
    rows = [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[-1]]
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(
        encode_texts(documents(spark, rows).coalesce(2), decode=True), expected
    )
    assert encode_texts(documents(spark, [])).isEmpty()


def test_decode_ids_handles_edge_cases(spark, encode):
    rows = [
        (1, encode("naïve")),
        (2, []),
        (3, None),
        (4, [5, END_OF_TEXT_ID]),
        (5, [None]),
    ]
    result_df = decode_ids(
        make_df(spark, rows, "doc_id long, token_ids array<int>").coalesce(1)
    )
    assert tuples(result_df) == [
        (1, "naïve".encode()),
        (2, b""),
        (3, b""),
        (4, None),
        (5, None),
    ]


def test_bpe_round_trip_on_sample_data(spark, data_dir, encode):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, text, encode(text))
        for doc_id, text in stored(data_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(text))
        for doc_id, text, token_ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)


@settings(deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, sizes = case
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in bin_loads if load + size <= capacity]:
            bin_loads[bin_loads.index(max(candidate_loads))] += size
        else:
            bin_loads.append(size)
    sequences = best_fit_decreasing(sizes, capacity)
    assert sorted(i for indices in sequences for i in indices) == list(
        range(len(sizes))
    )
    assert sorted(sum(sizes[i] for i in indices) for indices in sequences) == sorted(
        bin_loads
    )


def unpack_sequences(packed_df) -> dict[int, list[int]]:
    tokens_by_doc = defaultdict(list)
    for row in sorted(
        unpack_segments(packed_df).toArrow().to_pylist(),
        key=lambda row: row["doc_offset"],
    ):
        tokens_by_doc[row["doc_id"]] += row["token_ids"]
    return tokens_by_doc


def test_packing_is_lossless_for_edge_cases(spark, encode):
    exact_length_row = (7, " a" * 64)
    packed_df = pack_sequences(
        documents(
            spark, [*EDGE_CASE_ROWS, exact_length_row, EDGE_CASE_ROWS[-1]]
        ).coalesce(2),
        length=64,
    ).cache()
    expected = {
        doc_id: [*encode(text or ""), END_OF_TEXT_ID]
        for doc_id, text in [*EDGE_CASE_ROWS, exact_length_row]
    }
    assert unpack_sequences(packed_df) == expected | {None: expected[None] * 2}

    (batch,) = packed_df.toArrow().combine_chunks().to_batches()
    assert len(set(tuples(packed_df, "shard", "sequence"))) == len(batch)
    for token_ids, positions, row in zip(*to_matrices(batch), batch.to_pylist()):
        lengths = np.diff(row["cu_seqlens"])
        assert positions.tolist() == [
            i for length in lengths for i in range(length)
        ] + [0] * (64 - row["n_tokens"])
        assert (token_ids[row["n_tokens"] :] == END_OF_TEXT_ID).all() and all(
            offset % 64 == 0 for offset in row["doc_offsets"]
        )
    packed_df.unpersist()
    assert pack_sequences(documents(spark, [])).isEmpty()


def test_packing_is_lossless_with_minimal_padding_on_sample_data(
    spark, data_dir, encode
):
    packed_df = queries.packed_sequences(spark, data_dir)
    expected = {
        doc_id: [*encode(text), END_OF_TEXT_ID]
        for doc_id, text in stored(data_dir, "documents", "doc_id", "text")
    }
    assert unpack_sequences(packed_df) == expected
    assert sum(map(len, expected.values())) > 0.995 * 2048 * packed_df.count()
