"""DataFrame operators for the steps of a k-means iteration, supporting codebooks of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, transform

from pixlex.functions.arrays import group_indices_by_value, sort_rows, to_list_array
from pixlex.functions.vectors import squared_distance, vector_sum
from pixlex.operators.bounds import MAX_BROADCAST_BYTES, join_lookup
from pixlex.operators.codebook import Codebook
from pixlex.schemas import DESCRIPTOR_DIM

# A task flushes its member lists once it has buffered this many file names.
NAMES_PER_FLUSH = 250_000
# Approximate number of file names per output batch. A longer list is not split.
NAMES_PER_BATCH = 20_000


def update_centroids(assignments: DataFrame, width: int = DESCRIPTOR_DIM) -> DataFrame:
    """Average ``vec`` per cluster, returning ``cluster_id``, ``centroid`` and ``cluster_size``."""
    sums = assignments.groupBy("cluster_id").agg(
        vector_sum("vec", width).alias("sums"), count("*").alias("cluster_size")
    )
    mean = transform("sums", lambda total: total / col("cluster_size"))
    return sums.select("cluster_id", mean.alias("centroid"), "cluster_size")


def centroid_shift(old_centroids: DataFrame, new_centroids: DataFrame) -> DataFrame:
    """Return one row with ``loss``: the sum of squared distances between old and new centroids with matching ids."""
    pairs = new_centroids.join(
        old_centroids.select("cluster_id", col("centroid").alias("previous")),
        "cluster_id",
    )
    return pairs.agg(
        coalesce(F.sum(squared_distance("previous", "centroid")), lit(0.0)).alias(
            "loss"
        )
    )


def cluster_members(assignments: DataFrame) -> DataFrame:
    """Return ``cluster_id`` and ``images``, a sorted list with one file name per descriptor, including duplicates.

    A cluster may contain a large share of all descriptors, so its list is split across rows of bounded length.
    The lists are built within each partition, without a shuffle.
    """

    def build_member_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffer in group_batches_for_flush(
            compact_members(batch["cluster_id"], batch["file_name"])
            for batch in batches
        ):
            yield from member_lists(buffer)

    members = assignments.select("cluster_id", "file_name")
    return members.mapInArrow(
        build_member_lists, "cluster_id long, images array<string>"
    )


def iteration_summary(
    centroids: DataFrame | Codebook, members: DataFrame, loss: Column | float
) -> DataFrame:
    """Build an iteration snapshot by adding the updated ``centroid`` and the ``loss`` to each row of ``members``."""
    in_memory = isinstance(centroids, Codebook)
    centroids_df = (
        centroids.to_frame(members.sparkSession)
        if in_memory
        else centroids.select("cluster_id", "centroid")
    )
    if in_memory and centroids.centroids.nbytes <= MAX_BROADCAST_BYTES:
        joined = members.join(broadcast(centroids_df), "cluster_id")
    else:
        joined = join_lookup(members, centroids_df, "cluster_id")
    return joined.select("cluster_id", "centroid", "images", lit(loss).alias("loss"))


def group_batches_for_flush(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer batches, yielding the buffer whenever it reaches ``NAMES_PER_FLUSH`` rows and any remainder at the end."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= NAMES_PER_FLUSH:
            yield buffer
            buffer, num_rows = [], 0
    if buffer:
        yield buffer


def compact_members(
    cluster_ids: pa.Array | np.ndarray, file_names: pa.Array
) -> pa.RecordBatch:
    """Build a (``cluster_id``, ``file_name``) batch, dictionary-encoding the names so each is stored only once."""
    # Copy the ids: a batch's columns share one buffer, so a zero-copy view would keep the other columns in memory.
    return pa.record_batch(
        {
            "cluster_id": np.array(cluster_ids),
            "file_name": file_names.dictionary_encode(),
        }
    )


def member_lists(members: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group ``compact_members`` batches into sorted ``images`` lists, ordered by ascending cluster id.

    Members are sorted by integer rank, and file names are decoded one output batch at a time.
    """
    table = pa.Table.from_batches(members)
    names = table["file_name"].combine_chunks()
    ranks = pc.rank(names.dictionary).take(names.indices)
    ordered = sort_rows(
        pa.table({"id": table["cluster_id"], "rank": ranks, "name": names.indices}),
        "id",
        "rank",
    )
    ids, counts = np.unique(ordered["id"].to_numpy(), return_counts=True)
    offsets = np.cumsum(counts) - counts
    for _, indices in group_indices_by_value(offsets // NAMES_PER_BATCH):
        images = names.dictionary.take(
            ordered["name"]
            .slice(offsets[indices[0]], counts[indices].sum())
            .combine_chunks()
        )
        yield pa.record_batch(
            {
                "cluster_id": ids[indices],
                "images": to_list_array(images, counts[indices]),
            }
        )
