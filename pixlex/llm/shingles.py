"""Task-local helpers for word shingle sets, their MinHash signatures and their parity bitmaps.

Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer words than the shingle size
becomes a single shingle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pixlex.functions.arrays import row_chunks, group_indices_by_value
from pixlex.llm.batches import (
    GOLDEN_RATIO,
    hash_ngrams,
    splitmix64,
    split_words,
    text_bytes,
)

# With this many bits per shingle, a bitmap underestimates a symmetric difference near the threshold by a few percent.
PARITY_BITS = 4


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles as unhashed word tuples."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(size, len(words))))))


def hash_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts, _ascii_fold)
    for text_words in map(words.of_text, range(len(texts))):
        hashes = np.sort(
            splitmix64(hash_ngrams(text_words, max(1, min(size, len(text_words)))))
        )
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def permutation_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining a permutation of the 32-bit hash space."""
    return (
        splitmix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO) | 1
    ).astype(np.uint32)


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute a b-bit MinHash signature with 16 bits per permutation (Broder, 1997; Li and König, 2010)."""
    hashes = shingles.astype(np.uint32)
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for chunk in row_chunks(len(hashes), len(multipliers), 1 << 16):
        np.minimum(
            min_hashes,
            (multipliers[:, None] * hashes[chunk]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes.astype(np.uint16).tobytes()


def parity(shingles: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two width in which each shingle flips one bit (Sandes, Teodoro and Melo, 2020)."""
    width = 1 << max(6, (PARITY_BITS * len(shingles)).bit_length())
    return np.packbits(
        np.bincount((shingles % width).astype(np.int64), minlength=width) & 1
    ).tobytes()


def symmetric_difference_lower_bound(
    bitmaps: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the size of the symmetric difference between the shingle sets of each row pair.

    Shared shingles flip the same bits, so each differing bit implies an unshared shingle. The wider bitmap is
    XOR-folded to the width of the narrower one.
    """
    data, offsets = text_bytes(bitmaps)
    words, offsets = data.view(np.uint64), offsets // 8
    widths = np.diff(offsets)
    lower_bounds = np.zeros(len(left), np.int64)
    for width, pairs in group_indices_by_value(np.minimum(widths[left], widths[right])):
        row_mask = np.zeros(len(widths), bool)
        row_mask[left[pairs]] = row_mask[right[pairs]] = True
        row_blocks = (
            words[offsets[row] : offsets[row + 1]].reshape(-1, width)
            for row in np.flatnonzero(row_mask)
        )
        folded = np.stack([np.bitwise_xor.reduce(blocks) for blocks in row_blocks])
        folded_index = np.cumsum(row_mask) - 1
        for pair_batch in (
            pairs[chunk] for chunk in row_chunks(len(pairs), width, 1 << 17)
        ):
            differing_bits = (
                folded[folded_index[left[pair_batch]]]
                ^ folded[folded_index[right[pair_batch]]]
            )
            lower_bounds[pair_batch] = np.bitwise_count(differing_bits).sum(axis=1)
    return lower_bounds


def _ascii_fold(character: str) -> str:
    if character in " \t\n\v\f\r":
        return ""
    return character.lower() if character.isascii() else character
