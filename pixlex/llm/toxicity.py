"""Toxic passage detection using maximal-scoring segments of token log-odds.

Each token is scored by its log-odds between toxic and clean examples under a Dirichlet prior (Monroe, Colaresi and
Quinn, 2008). Each maximal segment gets an extreme-value p-value that accounts for text length, so a short insult is not
diluted by a long document and a long clean document does not become a false positive. Scoring requires no shuffle.

Whole words are used as tokens when the training data provides enough evidence. Rare and unseen words back off to their
prefix (truncation stemming; McNamee, Nicholas and Mayfield, 2009), so inflected forms share their counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log,
    log1p,
    xxhash64,
)

from pixlex.llm.batches import (
    STEM_MASK,
    hash_ngrams,
    split_words,
    text_batches,
    text_slices,
)
from pixlex.llm.segments import extreme_value_constant, maximal_segments, surprise
from pixlex.llm.tables import select_id_and_text, text_or_empty
from pixlex.operators.bounds import collect_model, join_lookup
from pixlex.operators.ranking import top_rows
from pixlex.workspace import materialize, materialize_with_metrics

THRESHOLD = 0.7
MAX_P_VALUE = 0.01
# Number of words on each side of a token in its context window.
CONTEXT_RADIUS = 2
# The prior adds 0.5 to each token count, plus this many pseudocounts distributed by pooled frequency.
PRIOR_TOKENS = 100.0
# Prior estimate of the number of discriminative tokens.
EXPECTED_DISCRIMINATIVE_TOKENS = 30
# At or below these log-odds of being discriminative, a word backs off to its stem and a stem to the catch-all bucket.
MIN_WORD_BELIEF, MIN_STEM_BELIEF = 3.0, -1.0
MAX_MODEL_TOKENS = 1 << 21
TOKEN_AGGREGATES = {
    "clean_words": "sum(if(toxic, 0, n))",
    "toxic_words": "sum(if(toxic, n, 0))",
    "clean_docs": "count_if(NOT toxic)",
    "toxic_docs": "count_if(toxic)",
}
CONTEXTS_SCHEMA = "token long, context int, doc_id long, toxic boolean"
FINDINGS_TYPE = "struct<surprise: double, passages: array<struct<start: long, end: long, score: double, p_value: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds and calibration parameters for toxicity scoring.

    ``log_odds`` has one entry per hash in ``tokens``, plus a final entry for out-of-vocabulary tokens. ``constant``
    is the K of the extreme-value distribution; ``slope`` and ``intercept`` map a text's surprisal to a probability.
    Unknown words are looked up by their first ``stem_letters`` letters. The default model is untrained and scores
    every text 0.
    """

    tokens: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    log_odds: np.ndarray = field(default_factory=lambda: np.zeros(1))
    constant: float = 1.0
    slope: float = 0.0
    intercept: float = -math.inf
    stem_letters: int = 0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    stem_letters: int = 5,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` documents per class, sampled by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    Returns the default model if either class has no words. Setting ``stem_letters`` to 0 disables stemming, so only
    whole words are learned.
    """
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    valid_labels, class_counts = materialize_with_metrics(
        valid_labels, count_if(~col("toxic")), count_if("toxic")
    )
    order = [xxhash64("doc_id"), "doc_id"]
    toxic_sample, clean_sample = (
        top_rows(valid_labels.where(condition), order, max_examples)
        for condition in ("toxic", "NOT toxic")
    )
    examples = materialize(
        select_id_and_text(docs).join(
            broadcast(toxic_sample.union(clean_sample)), "doc_id"
        )
    )

    tokens, counts = _select_discriminative_tokens(examples, stem_letters)
    if not counts.sum(axis=1).all():
        return ToxicityModel()
    smoothed = counts + 0.5 + PRIOR_TOKENS * counts.sum(axis=0) / counts.sum()
    clean_probs, toxic_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    constant = extreme_value_constant(toxic_probs, clean_probs)
    model = ToxicityModel(
        tokens, np.log(toxic_probs / clean_probs), constant, stem_letters=stem_letters
    )

    scored = (
        examples.groupBy(
            "toxic", log1p(_detect_toxic_passages(model)["surprise"]).alias("evidence")
        )
        .count()
        .toArrow()
    )
    is_toxic, raw_scores, frequencies = (
        column.to_numpy()
        for column in scored.sort_by("evidence").sort_by("toxic").columns
    )
    slope, intercept = _calibrate(
        raw_scores, is_toxic, frequencies, np.array(class_counts)
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted``, ``surprise`` and the significant ``passages`` per row.

    ``surprise`` is the sum of -log p over those passages, or the best segment's value if none is significant. The
    score depends only on the full ``text``; null or empty text gets no passages and the minimum score. Each input row
    produces one output row, including duplicates and rows with a null id. Scores at or above ``threshold`` are
    predicted toxic. Other columns are ignored.
    """
    score = _probability(col("findings.surprise"), model)
    return docs.select(
        "doc_id", _detect_toxic_passages(model).alias("findings")
    ).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
        "findings.*",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return docs.where(
        _probability(_detect_toxic_passages(model)["surprise"], model) < threshold
    )


def _select_discriminative_tokens(
    examples: DataFrame, stem_letters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative tokens and their clean and toxic counts, with a final column for all other tokens.

    Within each class, tokens are deduplicated by context and attributed to the lowest ``doc_id``, so duplicates and
    shared passages do not inflate the counts. Most tokens differ between classes only by chance. A likelihood ratio on
    document frequencies gives ``belief``, the log-odds that a difference is real; the lower it is, the more the counts
    shrink toward the overall class proportions. Stem counts exclude words that are discriminative on their own, so a
    known insult does not bias other words with the same prefix.
    """
    contexts = examples.mapInArrow(
        lambda batches: _extract_contexts(batches, stem_letters), CONTEXTS_SCHEMA
    )
    unique_contexts = contexts.groupBy("token", "context", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    doc_token_counts = materialize(
        unique_contexts.groupBy("token", "toxic", "doc_id").agg(count("*").alias("n"))
    )
    counts, (num_tests, *totals) = materialize_with_metrics(
        _aggregate_by_token(doc_token_counts), count("*"), *map(F.sum, TOKEN_AGGREGATES)
    )
    if not all(totals):
        return np.empty(0, np.int64), np.zeros((2, 1))

    def log_likelihood_term(observed_col: str, class_total: int) -> Column:
        expected = (col("clean_docs") + col("toxic_docs")) * (
            class_total / sum(totals[2:])
        )
        return col(observed_col) * log(greatest(observed_col, lit(1)) / expected)

    log_likelihood_ratio = log_likelihood_term(
        "clean_docs", totals[2]
    ) + log_likelihood_term("toxic_docs", totals[3])
    posterior_log_odds = log_likelihood_ratio - math.log1p(
        num_tests / EXPECTED_DISCRIMINATIVE_TOKENS
    )
    selected_words = counts.where(posterior_log_odds > MIN_WORD_BELIEF).select(
        "token", col("token").alias("word")
    )
    token = coalesce("word", col("token").bitwiseAND(STEM_MASK)).alias("token")
    grouped = join_lookup(doc_token_counts, selected_words, "token", "left").groupBy(
        token, "toxic", "doc_id"
    )
    scored_tokens = _aggregate_by_token(grouped.agg(F.sum("n").alias("n"))).withColumn(
        "belief", posterior_log_odds
    )
    table = collect_model(
        scored_tokens.where(col("belief") > MIN_STEM_BELIEF),
        MAX_MODEL_TOKENS,
        "a model",
    ).sort_by("token")
    token_counts = np.stack(
        [table["clean_words"].to_numpy(), table["toxic_words"].to_numpy()]
    )
    class_totals = np.array(totals[:2])
    posterior = 1 / (1 + np.exp(-table["belief"].to_numpy()))
    token_counts = posterior * token_counts + (1 - posterior) * np.outer(
        class_totals / class_totals.sum(), token_counts.sum(axis=0)
    )
    return table["token"].to_numpy(), np.column_stack(
        [token_counts, (class_totals - token_counts.sum(axis=1)).clip(min=0)]
    )


def _aggregate_by_token(doc_token_counts: DataFrame) -> DataFrame:
    return doc_token_counts.groupBy("token").agg(
        *[expr(sql).alias(name) for name, sql in TOKEN_AGGREGATES.items()]
    )


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], stem_letters: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = split_words(batch["text"], stem_letters=stem_letters)
        padded = np.insert(words.hashes, np.repeat(words.offsets, CONTEXT_RADIUS), 0)
        contexts = hash_ngrams(padded, 2 * CONTEXT_RADIUS + 1)[
            np.arange(len(words.rows)) + CONTEXT_RADIUS * words.rows
        ]
        columns = {
            "token": words.hashes.view(np.int64),
            "context": (contexts >> 32).astype(np.int32),
        }
        yield pa.record_batch(
            {
                **columns,
                **{name: batch[name].take(words.rows) for name in ("doc_id", "toxic")},
            }
        )


def _detect_toxic_passages(model: ToxicityModel) -> Column:
    passage_type = pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
            "p_value": pa.float64(),
        }
    )
    result_type = pa.struct(
        {"surprise": pa.float64(), "passages": pa.list_(passage_type)}
    )

    @arrow_udf(FINDINGS_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_index = pd.Index(model.tokens)
        for texts in batches:
            yield pa.array(
                [
                    result
                    for chunk in text_slices(texts)
                    for result in _scan_texts(texts[chunk], token_index, model)
                ],
                result_type,
            )

    return scan(text_or_empty())


def _scan_texts(
    texts: pa.Array, token_index: pd.Index, model: ToxicityModel
) -> Iterator[tuple[float, list[tuple]]]:
    words = split_words(texts, stem_letters=model.stem_letters)
    hashes = words.hashes.view(np.int64)
    word_indices = token_index.get_indexer(hashes)
    stem_indices = token_index.get_indexer(hashes & STEM_MASK)
    token_scores = model.log_odds[
        np.where(word_indices >= 0, word_indices, stem_indices)
    ]
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if not (segments := maximal_segments(token_scores[start:stop])):
            yield 0.0, []
            continue
        segment_scores = np.array([segment.high - segment.low for segment in segments])
        surprisals = surprise(segment_scores, stop - start, model.constant)
        significant = np.flatnonzero(surprisals >= -math.log(MAX_P_VALUE))
        starts, ends = words.starts[start:stop], words.ends[start:stop]
        passages = [
            (
                starts[segments[i].start],
                ends[segments[i].stop - 1],
                segment_scores[i],
                math.exp(-surprisals[i]),
            )
            for i in significant
        ]
        yield max(surprisals.max(), surprisals[significant].sum()), passages


def _calibrate(
    raw_scores: np.ndarray,
    is_toxic: np.ndarray,
    frequencies: np.ndarray,
    class_counts: np.ndarray,
) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) with damped Newton steps, reweighting each class to its share of all labels."""
    classes = is_toxic.astype(int)
    sample_counts = np.bincount(classes, frequencies)
    weights = frequencies * (class_counts / sample_counts)[classes]
    targets = np.where(
        is_toxic,
        (sample_counts[1] + 1) / (sample_counts[1] + 2),
        1 / (sample_counts[0] + 2),
    )
    features = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        coefficients += step / max(1.0, np.abs(step).max())
    return max(0.0, float(coefficients[0])), float(coefficients[1])


def _probability(surprisal: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + exp(-(log1p(surprisal) * model.slope + model.intercept)))
