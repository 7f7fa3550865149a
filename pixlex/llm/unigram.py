"""Word-level unigram model with add-one smoothing, used as a baseline for language model scores."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10

from pixlex.llm.corpus_counts import MAX_FREQUENT, count_events, sum_weights
from pixlex.workspace import materialize_with_metrics


def unigram_scores(
    docs: DataFrame, is_training: Column, frequent: int = MAX_FREQUENT
) -> DataFrame:
    """Return ``row``, ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``score`` per row.

    The model is trained on rows where ``is_training`` is true. Null or empty text has only the end-of-text token. Each
    input row produces one output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    counts = count_events(docs, is_training, words_and_end, "string")
    metrics = F.sum("seen"), F.sum("trained"), count_if(col("trained") > 0)
    counts, (total_tokens, train_tokens, vocab_size) = materialize_with_metrics(
        counts, *metrics
    )
    weights = counts.select(
        "event",
        "seen",
        (
            log10(col("trained") + 1) - math.log10((train_tokens or 0) + vocab_size + 1)
        ).alias("score"),
        (col("trained") > 0).cast("double").alias("known"),
    )
    return sum_weights(
        docs, words_and_end, weights, total_tokens or 0, frequent
    ).select(
        "row",
        "doc_id",
        col("n_events").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(train_tokens or 0).cast("long").alias("train_tokens"),
        "score",
    )


def words_and_end(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace, and append an empty string as the end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(padded)
    offsets = tokens.offsets.to_numpy()
    keep_mask = pc.binary_length(tokens.values).to_numpy() > 0
    keep_mask[offsets[1:] - 1] = True
    return pa.ListArray.from_arrays(
        np.searchsorted(np.flatnonzero(keep_mask), offsets),
        tokens.values.filter(keep_mask),
    )
