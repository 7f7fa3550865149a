"""A BM25 inverted index of short entries, searched by block-max WAND (Ding and Suel, 2011)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
EXHAUSTED = 1 << 62
# Allows for floating-point error, since upper bounds and scores sum the same values in different orders.
SCORE_TOLERANCE = 1e-9


class CorpusStatistics(NamedTuple):
    """Corpus-wide number of ``entries``, their total ``length``, and document frequency per term (``holding``)."""

    entries: int
    length: int
    holding: pd.Series


class InvertedIndex:
    """Per-term posting lists, split into blocks that store their maximum weight.

    A posting's weight is its BM25 impact normalized by the entry's self-score, so that one threshold works for
    entries of any length. If the entries are a subset of a larger corpus, they are weighted using its ``statistics``.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        block_size: int = 32,
        statistics: CorpusStatistics | None = None,
    ):
        lengths = np.array([len(terms) for terms in entries], np.int64)
        terms, term_ids = np.unique(
            np.concatenate([np.empty(0, np.uint64), *entries]), return_inverse=True
        )
        n_entries = max(1, len(entries))
        postings, tf = np.unique(
            term_ids * n_entries + np.repeat(np.arange(len(entries)), lengths),
            return_counts=True,
        )
        term_ids, self.entries = np.divmod(postings, n_entries)
        self.offsets = np.searchsorted(term_ids, np.arange(len(terms) + 1))
        statistics = statistics or CorpusStatistics(
            n_entries, lengths.sum(), pd.Series(np.diff(self.offsets), terms)
        )
        doc_freq = statistics.holding.loc[terms].to_numpy()

        idf = np.log1p((statistics.entries - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = (
            lengths[self.entries] * statistics.entries / max(1, statistics.length)
        )
        impacts = (
            idf[term_ids] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
        )
        self.weights = impacts / np.bincount(self.entries, impacts)[self.entries]

        is_block_start = (
            np.arange(len(postings)) - self.offsets[term_ids]
        ) % block_size == 0
        block_starts = np.flatnonzero(is_block_start)
        self.block_offsets = np.searchsorted(block_starts, self.offsets)
        self.block_last = np.maximum.reduceat(self.entries, block_starts)
        self.block_max = np.maximum.reduceat(self.weights, block_starts)
        self.term_max = np.maximum.reduceat(self.weights, self.offsets[:-1])
        self._terms = pd.Index(terms)

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 if the term is not in the index."""
        return self._terms.get_indexer(hashes)

    def search(
        self, term_ids: Sequence[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(entry, score)`` for every entry scoring at least ``threshold``. ``term_ids`` must be distinct."""
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        while leading := _select_pivot_cursors(cursors, threshold - SCORE_TOLERANCE):
            pivot = leading[-1].entry
            upper_bounds, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in leading)
            )
            if sum(upper_bounds) < threshold - SCORE_TOLERANCE:
                next_entry = (
                    cursors[len(leading)].entry
                    if len(leading) < len(cursors)
                    else EXHAUSTED
                )
                target = min(min(block_ends) + 1, next_entry)
            elif leading[0].entry == pivot:
                if (
                    score := sum(self.weights[cursor.place] for cursor in leading)
                ) >= threshold - SCORE_TOLERANCE:
                    yield pivot, float(score)
                target = pivot + 1
            else:
                target = pivot
            for cursor in leading:
                cursor.advance(target)


class _PostingCursor:
    """A cursor over one term's posting list."""

    def __init__(self, index: InvertedIndex, term: int):
        self._index = index
        self.place, self._stop = index.offsets[term : term + 2].tolist()
        self._blocks = index.block_offsets[term : term + 2].tolist()
        self.bound = float(index.term_max[term])
        self.entry = int(index.entries[self.place])

    def advance(self, target: int) -> None:
        self.place = bisect_left(self._index.entries, target, self.place, self._stop)
        self.entry = (
            int(self._index.entries[self.place])
            if self.place < self._stop
            else EXHAUSTED
        )

    def block_at(self, entry: int) -> tuple[float, int]:
        """Return the max weight and last entry of the block that would contain ``entry``, without reading postings."""
        block = bisect_left(self._index.block_last, entry, *self._blocks)
        if block == self._blocks[1]:
            return 0.0, EXHAUSTED
        return float(self._index.block_max[block]), int(self._index.block_last[block])


def _select_pivot_cursors(
    cursors: list[_PostingCursor], threshold: float
) -> list[_PostingCursor]:
    """Sort the cursors in place and return those at or before the first entry that could reach the threshold, if any."""
    cursors.sort(key=lambda cursor: cursor.entry)
    upper_bound = 0.0
    for pivot in cursors:
        upper_bound += pivot.bound
        if upper_bound >= threshold and pivot.entry != EXHAUSTED:
            return [cursor for cursor in cursors if cursor.entry <= pivot.entry]
    return []
