"""Maximal scoring segments of a score sequence and their statistical significance."""

from typing import NamedTuple

import numpy as np

WALKS, STEPS = 1000, 2000


class Segment(NamedTuple):
    """The range from ``start`` to ``stop`` (exclusive), where the cumulative score rises from ``low`` to ``high``."""

    start: int
    stop: int
    low: float
    high: float
    lower_before: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments in order, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those to its left and right. ``lower_before`` is the index
    of the nearest earlier segment with a smaller ``low``, which is the only one that a later segment could extend.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    segments = []
    positive_indices = np.flatnonzero(scores > 0)
    for i, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, prev_index = i, len(segments) - 1
        while prev_index >= 0 and (
            segments[prev_index].low >= low or segments[prev_index].high < high
        ):
            segment = segments[prev_index]
            if segment.low < low:
                start, low = segment.start, segment.low
                del segments[prev_index:]
            prev_index = segment.lower_before
        segments.append(Segment(start, i + 1, low, high, prev_index))
    return segments


def extreme_value_constant(target: np.ndarray, background: np.ndarray) -> float:
    """Estimate the extreme value constant K (Karlin and Altschul, 1990).

    In n background tokens, the expected number of segments scoring at least S is K n exp(-S). The scores are
    log(target / background), so the Gumbel distribution has scale 1. K is derived from how often random walks under
    either distribution have the opposite sign to their drift, simulated with a fixed seed.
    """
    scores = np.log(target / background)
    rng = np.random.default_rng(0)
    if (divergence := float(target @ scores)) <= 0:
        return 1.0
    target_walks, background_walks = (
        np.cumsum(rng.choice(scores, (WALKS, STEPS), p=probs), axis=1)
        for probs in (target, background)
    )
    wrong_sign_rates = (target_walks < 0).mean(axis=0) + (background_walks >= 0).mean(
        axis=0
    )
    return min(
        1.0,
        float(np.exp(-2 * np.sum(wrong_sign_rates / np.arange(1, STEPS + 1))))
        / divergence,
    )


def surprise(scores: np.ndarray, n_tokens: int, k: float) -> np.ndarray:
    """Return -log of the probability that ``n_tokens`` background tokens contain a segment scoring at least as high."""
    log_expected = np.log(k * n_tokens) - scores
    # Below this, the p-value equals the expected count to machine precision, and exponentiating could underflow.
    log_floor = -40.0
    return -np.log(-np.expm1(-np.exp(log_expected.clip(min=log_floor)))) - (
        log_expected - log_floor
    ).clip(max=0)
