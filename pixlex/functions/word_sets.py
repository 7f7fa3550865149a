"""Candidate bucketing and pair verification for Jaccard similarity joins on word sets.

Each set's words are sorted by ascending frequency. Two sets with a high Jaccard similarity differ in only a few
words, so their first few shared words fall within a short prefix of both lists (prefix filtering; Wang, Li
and Feng, 2012). A set is assigned a bucket for every combination that could be those first shared words.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from pixlex.functions.arrays import row_chunks, group_indices_by_value
from pixlex.functions.distances import sparse_dot_products
from pixlex.functions.draws import splitmix64

# Longer combinations are more selective, but produce more buckets per set.
MAX_COMBINATION_LENGTH = 8
MAX_COMBINATIONS = 128


def build_bucketing_plan(
    size: int, threshold: Fraction
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the combinations of word positions used to bucket a set of this size, as one matrix per length.

    Each matrix has a mask of the combinations for which the set can be the smaller of a pair (the bucket's *host*).
    """
    slack_by_length = {
        _combination_length(smaller_size, threshold): size
        - _min_overlap(size, smaller_size, threshold)
        for smaller_size in range(size, math.ceil(size * threshold) - 1, -1)
    }
    host_length = _combination_length(size, threshold)
    host_slack = size - _min_overlap(size, size, threshold)
    plan = []
    for length, slack in slack_by_length.items():
        positions = np.array(
            list(combinations(range(min(size, slack + length)), length))
        )
        plan.append(
            (
                positions,
                (positions[:, -1] < host_slack + length) & (length == host_length),
            )
        )
    return plan


def assign_buckets(
    word_sets: pa.ListArray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bucket assignments in chunks, as parallel arrays of (set index, bucket key, host flag)."""
    sizes = word_sets.value_lengths().to_numpy()
    hashes = splitmix64(word_sets.flatten().to_numpy())
    offsets = np.cumsum(sizes) - sizes
    for size, rows in group_indices_by_value(sizes):
        for positions, is_host in build_bucketing_plan(size, threshold):
            for chunk in row_chunks(len(rows), positions.size):
                buckets = hashes[offsets[rows[chunk], None, None] + positions].sum(
                    axis=2
                )
                yield np.repeat(rows[chunk], len(is_host)), buckets.ravel().view(
                    np.int64
                ), np.tile(is_host, len(buckets))


def find_similar_pairs(
    word_sets: pa.ListArray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices a < b and the Jaccard similarity of each pair in a small batch that meets the threshold."""
    sizes = word_sets.value_lengths().to_numpy()
    words = word_sets.flatten().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    overlaps = sparse_dot_products(
        rows, words, np.ones(len(rows), np.float32), len(sizes)
    ).astype(np.int64)
    union_sizes = sizes[:, None] + sizes - overlaps
    a, b = np.nonzero(
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    )
    a, b = a[a < b], b[a < b]
    return a, b, overlaps[a, b] / union_sizes[a, b]


def _min_overlap(size: int, other_size: int, threshold: Fraction) -> int:
    return math.ceil((size + other_size) * threshold / (1 + threshold))


def _combination_length(size: int, threshold: Fraction) -> int:
    """Return the number of words per bucket key for a pair whose smaller set has this size."""
    max_size = math.floor(size / threshold)
    slack = max_size - _min_overlap(size, max_size, threshold)
    max_length = min(MAX_COMBINATION_LENGTH, _min_overlap(size, size, threshold))
    return max(
        (
            n
            for n in range(2, max_length + 1)
            if math.comb(slack + n, n) <= MAX_COMBINATIONS
        ),
        default=1,
    )
