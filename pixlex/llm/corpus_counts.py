"""The two passes of a count-based language model: counting events over a corpus, and summing their weights per text.

An event is the unit the model counts, such as a word or a byte in its context. The event table grows with the corpus
and is never pruned, so it is not broadcast in full. Frequent events are broadcast, and rare events, which cannot be
hot keys, are looked up with a join.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
)

from pixlex.functions.arrays import with_columns
from pixlex.llm.batches import text_batches
from pixlex.llm.tables import row_key, text_or_empty
from pixlex.operators.bounds import collect_model
from pixlex.workspace import materialize

# Maps each text in an array to a non-empty list of events.
EventExtractor = Callable[[pa.Array], pa.ListArray]

COUNT_BATCH_BYTES = 2 << 20
MAX_BUFFERED_COUNTS = 1 << 20
# A frequent event accounts for at least 1 / MAX_FREQUENT of all occurrences, so at most MAX_FREQUENT events qualify.
MAX_FREQUENT = 1 << 21
MAX_FREQUENT_BYTES = 32


def count_events(
    docs: DataFrame,
    training_filter: Column,
    extract_events: EventExtractor,
    event_type: str,
) -> DataFrame:
    """Count each distinct ``event`` of SQL type ``event_type`` in all texts (``seen``) and training texts (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in text_batches(batches, COUNT_BATCH_BYTES):
            for is_training in (False, True):
                if len(
                    texts := batch["text"].filter(
                        pc.equal(batch["training"], is_training)
                    )
                ):
                    events, counts = (
                        extract_events(texts).flatten().value_counts().flatten()
                    )
                    buffer.append(
                        pa.table(
                            {
                                "event": events,
                                "seen": counts,
                                "trained": counts.to_numpy() * is_training,
                            }
                        )
                    )
            if sum(map(len, buffer[1:])) > MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > MAX_BUFFERED_COUNTS:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    texts = docs.select(
        text_or_empty(), coalesce(training_filter, lit(False)).alias("training")
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"event {event_type}, seen long, trained long"
    )
    return partial_counts.groupBy("event").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def sum_weights(
    docs: DataFrame,
    extract_events: EventExtractor,
    model: DataFrame,
    total: int,
    max_frequent: int,
) -> DataFrame:
    """Sum event weights per row of ``docs``, returning the ``row`` key, ``doc_id``, ``n_events`` and each weight's sum.

    ``model`` must contain every ``event`` in the texts, with ``seen`` counts that sum to ``total``. Its other columns
    are the weights. At most ``max_frequent`` events are broadcast; this limit does not affect the sums.
    """
    weight_cols = [name for name in model.columns if name not in ("event", "seen")]
    is_short = octet_length(col("event").cast("string")) <= MAX_FREQUENT_BYTES
    is_frequent = (col("seen") >= -(-total // max_frequent)) & is_short
    frequent_table = collect_model(
        model.filter(is_frequent).drop("seen"),
        max_frequent,
        "the list of frequent events",
    )
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        frequent_table.combine_chunks()
    )

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = frequent_broadcast.value["event"].combine_chunks()
        weights = {
            name: np.append(frequent_broadcast.value[name].to_numpy(), 0.0)
            for name in weight_cols
        }
        for batch in text_batches(batches, COUNT_BATCH_BYTES):
            events = extract_events(batch["text"])
            offsets, indices = (
                events.offsets.to_numpy(),
                pc.index_in(events.values, frequent).fill_null(-1).to_numpy(),
            )
            unmatched = np.flatnonzero(indices < 0)
            rare_events = pa.ListArray.from_arrays(
                np.searchsorted(unmatched, offsets), events.values.take(unmatched)
            )
            sums = {
                name: np.add.reduceat(weights[name].take(indices), offsets[:-1])
                for name in weight_cols
            }
            yield with_columns(
                batch,
                ["row"],
                n_events=np.diff(offsets).astype(np.int64),
                rare=rare_events,
                **sums,
            )

    texts = docs.select(row_key().alias("row"), text_or_empty())
    event_type = model.schema["event"].dataType.simpleString()
    fields = [
        f"row {texts.schema['row'].dataType.simpleString()}",
        "n_events long",
        f"rare array<{event_type}>",
    ]
    partial_sums = materialize(
        texts.mapInArrow(
            sum_frequent,
            ", ".join([*fields, *[f"{name} double" for name in weight_cols]]),
        )
    )

    rare_weights = partial_sums.select("row.*", explode("rare").alias("event")).join(
        model.filter(~is_frequent), "event"
    )
    combined = partial_sums.select("row.*", "n_events", *weight_cols).unionByName(
        rare_weights.drop("event", "seen"), True
    )
    row_count = count("n_events")
    totals = combined.groupBy("doc_id", "text_hash").agg(
        row_count.alias("copies"),
        F.max("n_events").alias("n_events"),
        *[(F.sum(name) / row_count).alias(name) for name in weight_cols],
    )
    exploded = totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded.select(
        struct("doc_id", "text_hash").alias("row"), "doc_id", "n_events", *weight_cols
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    by_event = pa.concat_tables(counts).group_by("event", use_threads=False)
    sums = by_event.aggregate([("seen", "sum"), ("trained", "sum")])
    return sums.select(["event", "seen_sum", "trained_sum"]).rename_columns(
        ["event", "seen", "trained"]
    )
