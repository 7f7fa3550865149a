"""Text helpers for Spark tasks: size-bounded Arrow batches and tokenization into NumPy arrays of word hashes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing needs tens of bytes per character. This batch size keeps the working set in CPU cache.
MAX_BATCH_TEXT_BYTES = 1 << 18
ROW_OVERHEAD_BYTES = 32
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The upper 40 bits of a signed hash.
STEM_MASK = -1 << 24


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    hashes: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def of_text(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to at most about ``max_bytes`` of ``text`` each. Longer texts stay intact."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], max_bytes)
    )


def text_slices(
    texts: pa.Array, max_bytes: int = MAX_BATCH_TEXT_BYTES
) -> Iterator[slice]:
    return balanced_slices(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, max_bytes
    )


def balanced_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive non-empty slices of similar weight, exceeding ``max_weight`` by at most their first element."""
    if len(weights):
        cum_weights = np.cumsum(weights, dtype=np.int64)
        targets = np.linspace(
            0, cum_weights[-1], -(-cum_weights[-1] // max_weight) + 1
        )[1:-1]
        boundaries = np.unique(
            [0, *np.searchsorted(cum_weights, targets, side="right"), len(weights)]
        )
        yield from (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def letter_or_digit(character: str) -> str:
    """Normalize a character for ``split_words``: lowercase Unicode letters and digits, and map all others to ""."""
    return character.lower()[0] if character.isalnum() else ""


def split_words(
    texts: pa.Array,
    normalize: Callable[[str], str] = letter_or_digit,
    stem_letters: int = 0,
) -> TokenizedTexts:
    """Tokenize texts and hash each word. ``normalize`` returns a character's normalized form, or "" for a separator.

    ``starts`` and ``ends`` are code point offsets within each word's source text. If ``stem_letters`` is set, the
    hash bits in ``STEM_MASK`` depend only on the word's first ``stem_letters`` characters.
    """
    code_points = np.frombuffer(
        " ".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(code_points, minlength=1))
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup[alphabet] = [
        ord(normalized) + 1 if (normalized := normalize(chr(cp))) else 0
        for cp in alphabet.tolist()
    ]
    char_codes = lookup.take(code_points)
    is_word_char = char_codes > 0
    starts, ends = (
        np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    lengths = ends - starts
    positions = positions_within_runs(lengths)
    word_offsets = np.cumsum(lengths) - lengths
    char_hashes = splitmix64(
        (positions << 32).view(np.uint64) | char_codes[is_word_char]
    )
    hashes = np.add.reduceat(char_hashes, word_offsets)
    if stem_letters:
        mask = np.int64(STEM_MASK).view(np.uint64)
        hashes = (
            np.add.reduceat(char_hashes * (positions < stem_letters), word_offsets)
            & mask
            | hashes & ~mask
        )

    text_starts = np.cumsum([0, *(pc.utf8_length(texts).to_numpy() + 1)])
    offsets = np.searchsorted(starts, text_starts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return TokenizedTexts(
        hashes, offsets, rows, starts - text_starts[rows], ends - text_starts[rows]
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``size`` words."""
    num_ngrams = max(0, len(hashes) - size + 1)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        ngram_hashes *= GOLDEN_RATIO
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return ngram_hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
