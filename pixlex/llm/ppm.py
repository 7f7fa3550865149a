"""Score texts with a prediction by partial matching (PPM) model (Cleary and Witten, 1984) pretrained on the corpus.

The model is a trie of byte contexts, with the most recent byte nearest the root. A byte is predicted by the longest
context in which it was observed. Each longer context contributes an escape probability, estimated by method C
(Moffat, 1990), and its symbols are excluded from the shorter contexts.

The trie is unpruned and distributed. Its last two levels are partitioned into branches of at most 257 ** 3 edges, each
built by one task. Only the upper levels (the trunk), also bounded by the alphabet size, are sent to every task.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from pixlex.functions.arrays import to_list_array
from pixlex.llm.batches import text_bytes
from pixlex.llm.corpus_counts import MAX_FREQUENT, count_events, sum_weights
from pixlex.llm.unigram import words_and_end
from pixlex.operators.bounds import collect_model
from pixlex.workspace import materialize, materialize_with_metrics

# The alphabet is the 256 byte values plus a boundary symbol that ends a text and left-pads its initial context.
SYMBOLS, EDGE, SYMBOL_BITS = 257, 256, 9


def ppm_scores(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    normalise: bool = False,
    frequent: int = MAX_FREQUENT,
) -> DataFrame:
    """Return ``row``, ``doc_id``, ``score`` (log10 probability of the text and its end symbol) and ``bits_per_byte``.

    The model uses contexts of up to ``order`` bytes and is trained on the rows where ``is_training`` is true. With no
    training rows, all symbols are equally likely. ``normalise`` lowercases ASCII letters and collapses whitespace.
    A null or empty text is scored as just the end symbol. Each input row produces one output row, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    if not 2 <= order <= 5:
        raise ValueError("the order lies between 2 and 5")
    extract_ngrams = partial(byte_grams, order=order, normalise=normalise)
    trunk_depth = order - 2
    counts, (n_events,) = materialize_with_metrics(
        count_events(docs, is_training, extract_ngrams, "long"), F.sum("seen")
    )
    suffix_counts = (
        counts.filter("trained > 0")
        .groupBy(col("event").bitwiseAND(_mask(trunk_depth)))
        .agg(F.sum("trained"))
    )
    suffix_counts = collect_model(
        suffix_counts, SYMBOLS**trunk_depth, "the trunk of a context trie"
    )
    trunk_levels = [
        Level(*(column.to_numpy() for column in suffix_counts.columns), depth)
        for depth in range(trunk_depth)
    ]

    def score_branch(branch: pa.Table) -> pa.Table:
        ngrams = branch["event"].to_numpy()
        train_counts = branch["trained"].to_numpy()
        branch_levels = [
            Level(ngrams[train_counts > 0], train_counts[train_counts > 0], depth)
            for depth in range(trunk_depth, order + 1)
        ]
        return pa.table(
            {
                "event": ngrams,
                "seen": branch["seen"],
                "score": log_probabilities(ngrams, trunk_levels + branch_levels),
            }
        )

    branches = counts.withColumn(
        "branch", shiftright("event", SYMBOL_BITS).bitwiseAND(_mask(trunk_depth))
    )
    ngram_scores = materialize(
        branches.groupBy("branch").applyInArrow(
            score_branch, "event long, seen long, score double"
        )
    )
    bits_per_byte = -col("score") * math.log2(10) / col("n_events")
    scored = sum_weights(docs, extract_ngrams, ngram_scores, n_events or 0, frequent)
    return scored.select("row", "doc_id", "score", bits_per_byte.alias("bits_per_byte"))


def byte_grams(texts: pa.Array, order: int, normalise: bool = False) -> pa.ListArray:
    """Return each text's n-grams as integers: one per symbol, with the preceding ``order`` symbols in the high bits."""
    data, offsets = text_bytes(
        pc.ascii_rtrim(pc.binary_join(words_and_end(texts), " "), " ")
        if normalise
        else texts
    )
    symbols = np.insert(data.astype(np.int16), np.repeat(offsets, order), EDGE)
    ngrams = symbols[:-order].astype(np.int64)
    for step in range(1, order + 1):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[step : step + len(ngrams)]
    # Only the first boundary symbol between two texts is predicted, as it ends the earlier text. The rest are padding.
    padding_indices = (offsets[1:] + order * np.arange(len(texts)))[
        :, None
    ] + np.arange(1, order)
    return to_list_array(
        pa.array(np.delete(ngrams, padding_indices.ravel())), np.diff(offsets) + 1
    )


class Level:
    """The trie's context nodes at one depth, with edges counting the symbols that followed each context."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, depth: int):
        self._mask = _mask(depth + 1)
        self._edges, edge_indices = np.unique(ngrams & self._mask, return_inverse=True)
        self._counts = np.bincount(edge_indices, counts)
        self._nodes, self._node_of_edge = np.unique(
            self._edges >> SYMBOL_BITS, return_inverse=True
        )

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's last symbol followed its context."""
        return _lookup_or_zero(self._edges, self._counts, ngrams & self._mask)

    def kinds(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the number of distinct symbols that followed each n-gram's context."""
        return self._per_node(ngrams, None)

    def mass(self, ngrams: np.ndarray, level: "Level") -> np.ndarray:
        """Sum the counts at ``level`` (this or a shallower one) of the symbols that followed each n-gram's context."""
        return self._per_node(ngrams, level.count(self._edges))

    def _per_node(self, ngrams: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
        return _lookup_or_zero(
            self._nodes,
            np.bincount(self._node_of_edge, weights),
            (ngrams & self._mask) >> SYMBOL_BITS,
        )


def log_probabilities(ngrams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Return the log10 probability of each n-gram's last symbol, backing off from the longest context to the root."""
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded = 0.0
    for depth, level in reversed(list(enumerate(levels))):
        if not len(pending):
            return log_probs
        count = level.count(ngrams[pending])
        n_distinct = level.kinds(ngrams[pending])
        # An unseen context predicts no symbols, so its escape probability is 1.
        total = level.mass(ngrams[pending], level) - excluded + n_distinct.clip(min=1)
        log_probs[pending] += np.log10(
            np.where(count > 0, count, n_distinct.clip(min=1)) / total
        )
        pending = pending[count == 0]
        excluded = (
            level.mass(ngrams[pending], levels[depth - 1])
            if depth
            else level.kinds(ngrams[pending])
        )
    log_probs[pending] -= np.log10(SYMBOLS - excluded)
    return log_probs


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(keys, query_keys)
    return np.where(
        np.append(keys, -1)[indices] == query_keys, np.append(values, 0)[indices], 0
    )


def _mask(n_symbols: int) -> int:
    return (1 << SYMBOL_BITS * n_symbols) - 1
