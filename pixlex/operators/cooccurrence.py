"""Co-occurrence statistics for pairs of visual words or pairs of labels within images."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, collect_list

from pixlex.functions.arrays import row_chunks
from pixlex.workspace import materialize

# Batches with more distinct items than this are recursively split in half before counting.
ITEMS_PER_PRODUCT = 1024


def pair_counts(itemsets: DataFrame, column: str) -> DataFrame:
    """Count the pairs ``a`` < ``b`` within the arrays of distinct items in ``column``.

    Returns the itemset counts ``n_both``, ``n_a`` and ``n_b``, and the total ``n_sets``. Instead of exploding pairs
    per itemset, each task multiplies a batch's incidence matrix by its transpose, so only counts are shuffled.
    """
    item_type = itemsets.schema[column].dataType.elementType.simpleString()

    def count_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            null_item = pa.nulls(1, batch[column].type.value_type)
            yield pa.record_batch({"a": null_item, "b": null_item, "n": [len(batch)]})
            yield from _count_pairs(batch[column])

    # Self-pairs hold the per-item counts, and the (null, null) pair holds the total number of itemsets.
    partial_counts = itemsets.select(column).mapInArrow(
        count_batch_pairs, f"a {item_type}, b {item_type}, n long"
    )
    counts = materialize(partial_counts.groupBy("a", "b").agg(F.sum("n").alias("n")))
    item_counts = counts.filter("a = b")
    return (
        counts.filter("a < b")
        .withColumnRenamed("n", "n_both")
        .join(item_counts.select("a", col("n").alias("n_a")), "a")
        .join(item_counts.select("b", col("n").alias("n_b")), "b")
        .withColumn("n_sets", counts.filter("a IS NULL").select("n").scalar())
    )


def word_pairs(histogram: DataFrame) -> DataFrame:
    """Return cluster pairs with their co-occurrence count (``n_images``) and ``lift``."""
    word_sets = histogram.groupBy("file_name").agg(
        collect_list("cluster_id").alias("words")
    )
    return pair_counts(word_sets, "words").select(
        col("a").alias("cluster_a"),
        col("b").alias("cluster_b"),
        col("n_both").alias("n_images"),
        (col("n_both") / col("n_a") * col("n_sets") / col("n_b")).alias("lift"),
    )


def label_pairs(labels: DataFrame) -> DataFrame:
    """Return label pairs with their co-occurrence count (``n_images``) and ``jaccard`` similarity."""
    return pair_counts(
        labels.select(array_distinct("labels").alias("labels")), "labels"
    ).select(
        col("a").alias("label_a"),
        col("b").alias("label_b"),
        col("n_both").alias("n_images"),
        (col("n_both") / (col("n_a") + col("n_b") - col("n_both"))).alias("jaccard"),
    )


def _count_pairs(itemsets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    entries = itemsets.flatten()
    items = entries.unique().sort()
    if len(items) > ITEMS_PER_PRODUCT and len(itemsets) > 1:
        yield from _count_pairs(itemsets[: len(itemsets) // 2])
        yield from _count_pairs(itemsets[len(itemsets) // 2 :])
        return
    incidence = np.zeros((len(items), len(itemsets)), np.float32)
    itemset_indices = np.repeat(
        np.arange(len(itemsets)), itemsets.value_lengths().to_numpy()
    )
    incidence[pc.index_in(entries, items).to_numpy(), itemset_indices] = 1
    for rows in row_chunks(len(items), len(items)):
        cooccurrence = np.triu(incidence[rows] @ incidence.T, rows.start)
        a, b = np.nonzero(cooccurrence)
        counts = cooccurrence[a, b].astype(np.int64)
        yield pa.record_batch(
            {"a": items.take(a + rows.start), "b": items.take(b), "n": counts}
        )
