"""Find images that show the same subject as a query by counting descriptor matches that pass the ratio test.

A query descriptor matches an image if its distance to the image's nearest distinct descriptor is well below that
to the second nearest (Lowe, 2004).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, desc, pmod, xxhash64

from pixlex.functions.arrays import row_chunks, to_matrix
from pixlex.functions.distances import squared_norms, pop_k_smallest
from pixlex.operators.bounds import collect_in_slices, join_lookup, map_over_slices
from pixlex.operators.descriptors import (
    QUERY_POINT_KEY,
    QUERY_POINTS_PER_PASS,
    explode_descriptors,
)
from pixlex.operators.ranking import top_per_group
from pixlex.schemas import DESCRIPTOR_DIM

DISTANCE_SCHEMA = "query_id long, query_pos int, file_name string, dist2 double"
# An image with more extractions than this is split into several shards for comparison.
EXTRACTIONS_PER_SHARD = 32
DISTANCES_PER_BATCH = 1 << 18


def match_by_ratio_test(
    descriptors: DataFrame,
    query_points: DataFrame,
    count: int = 10,
    ratio: Fraction = Fraction(4, 5),
    width: int = DESCRIPTOR_DIM,
) -> DataFrame:
    """Return each query's top ``count`` images by matches below ``ratio``: ``rank``, ``file_name``, ``n_matches``."""

    def passes_ratio_test(nearest_dist2, second_dist2):
        return nearest_dist2 * ratio.denominator**2 < second_dist2 * ratio.numerator**2

    def match_partition(
        batches: Iterator[pa.RecordBatch], queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        query_vectors = to_matrix(queries["vec"])
        for batch in batches:
            for rows in row_chunks(
                len(batch), 2 * len(query_vectors), DISTANCES_PER_BATCH
            ):
                shards = batch[rows]
                top_two = _two_smallest_distances(query_vectors, shards["vectors"])
                # Filter unsharded images here. Always emit for sharded ones, as any shard may hold the second nearest.
                should_emit = (
                    passes_ratio_test(top_two[..., 0], top_two[..., 1])
                    | (shards["shards"].to_numpy() > 1)[:, None]
                )
                shard_idx, query_idx, rank_idx = np.nonzero(
                    should_emit[..., None] & np.isfinite(top_two)
                )
                candidates = queries.select(QUERY_POINT_KEY).take(query_idx)
                candidates = candidates.append_column(
                    "file_name", shards["file_name"].take(shard_idx)
                )
                yield from candidates.append_column(
                    "dist2", [top_two[shard_idx, query_idx, rank_idx]]
                ).to_batches()

    query_slices = collect_in_slices(query_points, QUERY_POINTS_PER_PASS)
    distances = map_over_slices(
        _deduplicate_vectors(descriptors, width),
        query_slices,
        match_partition,
        DISTANCE_SCHEMA,
    )
    match_counts = (
        top_per_group(distances, ["file_name", *QUERY_POINT_KEY], ["dist2"], 2)
        .groupBy("file_name", *QUERY_POINT_KEY)
        .agg(passes_ratio_test(F.min("dist2"), F.max("dist2")).alias("matched"))
        .filter("matched")
        .groupBy("query_id", "file_name")
        .agg(F.count("*").alias("n_matches"))
    )
    top_images = top_per_group(
        match_counts, ["query_id"], [desc("n_matches"), "file_name"], count
    )
    return top_images.select("query_id", "rank", "file_name", "n_matches")


def _deduplicate_vectors(descriptors: DataFrame, width: int) -> DataFrame:
    """Return each image's distinct ``vectors``. Skewed images are sharded by vector hash to co-locate duplicates."""
    skewed_images = (
        descriptors.groupBy("file_name")
        .count()
        .filter(col("count") > EXTRACTIONS_PER_SHARD)
    )
    shard_counts = skewed_images.select(
        "file_name", ceil(col("count") / EXTRACTIONS_PER_SHARD).alias("shards")
    )
    points = join_lookup(
        explode_descriptors(descriptors, width=width), shard_counts, "file_name", "left"
    )
    return (
        points.fillna(1, ["shards"])
        .groupBy("file_name", "shards", pmod(xxhash64("vec"), "shards").alias("shard"))
        .agg(collect_set("vec").alias("vectors"))
    )


def _two_smallest_distances(queries: np.ndarray, groups: pa.ListArray) -> np.ndarray:
    """Return the two smallest squared distances per group and query; the second is infinite for a one-vector group."""
    scaled_queries = -2.0 * queries
    top_two = np.full((len(groups), len(queries), 2), np.inf)
    for group_idx, group in enumerate(groups):
        vectors = to_matrix(group.values)
        if np.signbit(vectors).any():
            # Spark's collect_set treats 0.0 and -0.0 as distinct, so normalize zeros and deduplicate again.
            vectors = np.unique(vectors + 0.0, axis=0)
        count = min(2, len(vectors))
        norms = squared_norms(vectors)
        for rows in row_chunks(len(queries), len(vectors)):
            top_two[group_idx, rows, :count] = pop_k_smallest(
                scaled_queries[rows] @ vectors.T + norms, count
            )[2].reshape(-1, count)
    return np.maximum(top_two + squared_norms(queries)[:, None], 0.0)
