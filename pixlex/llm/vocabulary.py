"""Byte-level BPE rank file loading, and batch tokenization that deduplicates text chunks before encoding."""

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from pixlex.llm.batches import text_bytes

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern: splits text into words that are BPE-encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Larger batches have a higher share of repeated words, which are encoded only once.
TOKENIZE_BATCH_BYTES = 16 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a mapping from token bytes to rank, which is also the token id. Reads from ``TOKENIZER_DIR`` by default."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    return ranks


def encode_distinct(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct chunk in the batch only once.

    Texts are split before each space that is followed by non-whitespace. ``SPLIT_PATTERN`` always starts a word at
    that boundary and never looks across it, so the ids match those of the unsplit text.
    """
    data, offsets = text_bytes(texts)
    is_word_start = np.arange(256) > ord(" ")
    is_word_start[list(UNICODE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_word_start[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return encode_groups(chunks, np.searchsorted(boundaries, offsets), encode)


def encode_groups(
    chunks: pa.Array, offsets: np.ndarray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode the distinct ``chunks``, then concatenate the token ids of each group delimited by ``offsets``."""
    dict_encoded = chunks.dictionary_encode()
    token_ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(token_ids.offsets.take(offsets), token_ids.values)
