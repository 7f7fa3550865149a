"""Jaccard similarity join over images' visual words: similar pairs and their connected components (scenes).

Both results are exact. Word sets are deduplicated first, then assigned to blocking buckets such that similar
sets always share a bucket. Sets are only compared within a bucket. Skewed buckets are salted into parts, and a
*tile* (one part or a pair of parts) is the largest unit that a task compares at a time.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pixlex.functions.word_sets import assign_buckets, find_similar_pairs
from pixlex.operators.bounds import broadcast_if_small, join_lookup
from pixlex.operators.components import component_labels, connected_components
from pixlex.workspace import materialize, get_shuffle_partitions

JACCARD_THRESHOLD = Fraction(4, 5)
MIN_WORDS = 10
PART_SIZE = 512


def similar_pairs(
    histogram: DataFrame,
    threshold: Fraction = JACCARD_THRESHOLD,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return all image pairs ``file_a`` < ``file_b`` whose ``jaccard`` similarity is at least ``threshold``.

    Images with fewer than ``min_words`` words are excluded. The output grows quadratically with the number of
    duplicates of an image; the output of ``group_into_scenes`` does not.
    """
    images, word_sets = _build_word_sets(histogram, min_words)
    bucketed, _ = _file(word_sets, threshold)
    salted = bucketed.withColumns(
        {"own": _assign_part("parts"), "other": _explode_parts("parts")}
    )
    pairs = _compare_sets_in_tiles(
        salted.filter("parts = 1 OR own != other"), word_sets, threshold, spanning=False
    ).distinct()
    pairs = pairs.unionByName(
        word_sets.filter("copies > 1").selectExpr(
            "set_id AS a", "set_id AS b", "1D AS jaccard"
        )
    )

    # Also salt the images of heavily duplicated sets, to spread pair generation across tasks.
    part_counts = word_sets.select(
        "set_id", "words", _parts(col("copies")).alias("parts")
    )
    members = join_lookup(images, part_counts, "words").select(
        "set_id", _assign_part("parts", ["file_name"]), "file_name"
    )
    members = materialize(members)
    for side in "ab":
        pairs = pairs.join(
            part_counts.select("set_id", _explode_parts("parts")).toDF(
                side, f"part_{side}"
            ),
            side,
        )
    pairs = pairs.repartition(get_shuffle_partitions(pairs.sparkSession))
    for side in "ab":
        pairs = pairs.join(
            members.toDF(side, f"part_{side}", f"file_{side}"), [side, f"part_{side}"]
        )
    return pairs.filter("a != b OR file_a < file_b").select(
        least("file_a", "file_b").alias("file_a"),
        greatest("file_a", "file_b").alias("file_b"),
        "jaccard",
    )


def group_into_scenes(
    histogram: DataFrame,
    threshold: Fraction = JACCARD_THRESHOLD,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return each image with its ``scene`` and ``scene_size``.

    A scene is a connected component of the similarity graph, identified by its smallest ``file_name``.
    """
    images, word_sets = _build_word_sets(histogram, min_words)
    bucketed, has_skew = _file(word_sets, threshold)
    within_parts = bucketed.withColumns(
        {"own": _assign_part("parts"), "other": _assign_part("parts")}
    )
    components = connected_components(
        _compare_sets_in_tiles(within_parts, word_sets, threshold, spanning=True)
    )
    if has_skew:
        components = materialize(components)
        across_parts = _build_unresolved_tiles(
            _with_component(bucketed.filter("parts > 1"), components)
        )
        cross_part_edges = _compare_sets_in_tiles(
            across_parts, word_sets, threshold, spanning=True
        )
        components = connected_components(
            components.toDF("a", "b").union(cross_part_edges)
        )

    set_components = materialize(_with_component(word_sets, components))
    scenes = set_components.groupBy("component").agg(
        F.min("first").alias("scene"), F.sum("copies").alias("scene_size")
    )
    scene_lookup = join_lookup(
        set_components.select("words", "component"),
        scenes.filter("scene_size > 1"),
        "component",
    )
    return join_lookup(images, scene_lookup, "words", "left").select(
        "file_name",
        coalesce("scene", "file_name").alias("scene"),
        coalesce("scene_size", lit(1)).alias("scene_size"),
    )


def _build_word_sets(
    histogram: DataFrame, min_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each image's ``words``, rarest first, and the distinct word sets with at least ``min_words`` words."""
    histogram = materialize(histogram.select("file_name", "cluster_id"))
    words_by_frequency = sort_array(collect_list(struct("count", "cluster_id")))[
        "cluster_id"
    ]
    with_frequency = join_lookup(
        histogram, histogram.groupBy("cluster_id").count(), "cluster_id"
    )
    images = materialize(
        with_frequency.groupBy("file_name").agg(words_by_frequency.alias("words"))
    )
    word_sets = (
        images.filter(size("words") >= min_words)
        .groupBy("words")
        .agg(F.count("*").alias("copies"), F.min("file_name").alias("first"))
    )
    return images, materialize(
        word_sets.withColumn("set_id", monotonically_increasing_id())
    )


def _file(word_sets: DataFrame, threshold: Fraction) -> tuple[DataFrame, bool]:
    """Assign word sets to blocking buckets.

    Return a row per set and bucket with the bucket's number of ``parts``, and whether any bucket has several.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )

    def emit_bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, buckets, is_host in assign_buckets(batch["words"], threshold):
                yield pa.record_batch(
                    {
                        "bucket": buckets,
                        "set_id": batch["set_id"].take(rows),
                        "host": is_host,
                    }
                )

    # Each set explodes into about 100 rows, so use more partitions than the input size suggests.
    repartitioned = word_sets.select("set_id", "words").repartition(
        get_shuffle_partitions(word_sets.sparkSession), "set_id"
    )
    bucketed = materialize(
        repartitioned.mapInArrow(
            emit_bucket_rows, "bucket long, set_id long, host boolean"
        )
    )
    skewed_buckets = broadcast_if_small(
        bucketed.groupBy("bucket")
        .agg(_parts(F.count("*")).alias("parts"))
        .filter("parts > 1")
    )
    return (
        bucketed.join(skewed_buckets, "bucket", "left").fillna(1, ["parts"]),
        not skewed_buckets.isEmpty(),
    )


def _build_unresolved_tiles(bucketed: DataFrame) -> DataFrame:
    """Build tiles for the pairs in skewed buckets, skipping pairs within a bucket's largest known component.

    Within-part comparisons already connect a large group of near-duplicates, so it only needs to be compared
    with the few sets outside that component.
    """
    bucketed = materialize(bucketed)
    largest = F.max(struct("count", "component"))
    buckets = bucketed.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = buckets.agg(
        largest["component"].alias("main"),
        _parts(largest["count"]).alias("main_parts"),
        _parts(F.sum("count") - largest["count"]).alias("outside_parts"),
    )
    in_main = col("component") == col("main")
    outside_parts = col("outside_parts")
    own_part = when(in_main, outside_parts + _assign_part("main_parts")).otherwise(
        _assign_part("outside_parts")
    )
    num_paired_parts = when(in_main, outside_parts).otherwise(
        outside_parts + col("main_parts")
    )
    salted = join_lookup(bucketed, buckets.filter(outside_parts > 0), "bucket")
    salted = salted.withColumns({"own": own_part, "partners": num_paired_parts})
    return salted.withColumn("other", _explode_parts("partners")).filter("own != other")


def _compare_sets_in_tiles(
    salted: DataFrame, word_sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Return the similar set pairs ``a`` < ``b`` in each tile with their ``jaccard`` similarity.

    If ``spanning`` is true, return only enough edges to connect each component, without ``jaccard``.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch["sets"]):
            ids, words = tile.values.flatten()
            a, b, jaccard = find_similar_pairs(words, threshold)
            if len(a) and spanning:
                labels = component_labels(len(ids), a, b)
                non_roots = np.flatnonzero(labels != np.arange(len(ids)))
                yield pa.record_batch(
                    {"a": ids.take(labels[non_roots]), "b": ids.take(non_roots)}
                )
            elif len(a):
                yield pa.record_batch(
                    {"a": ids.take(a), "b": ids.take(b), "jaccard": jaccard}
                )

    tiles = (
        salted.groupBy("bucket", least("own", "other"), greatest("own", "other"))
        .agg(
            sort_array(collect_set("set_id")).alias("members"),
            bool_or("host").alias("hosted"),
        )
        .filter("hosted AND size(members) > 1")
    )
    # Similar sets share many buckets, so deduplicate tiles with identical members before comparing.
    members = tiles.select(
        xxhash64("members").alias("tile"), explode("members").alias("set_id")
    ).distinct()
    sorted_sets = sort_array(collect_list(struct("set_id", "words")))
    tile_sets = (
        members.join(word_sets.select("set_id", "words"), "set_id")
        .groupBy("tile")
        .agg(sorted_sets.alias("sets"))
    )
    return tile_sets.mapInArrow(
        compare_tiles,
        "a long, b long" if spanning else "a long, b long, jaccard double",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", coalesce("component", "set_id"))


def _parts(count: Column) -> Column:
    return ceil(count / PART_SIZE)


def _assign_part(
    num_parts_col: str, key: Sequence[str] = ("bucket", "set_id")
) -> Column:
    """Hash a row to a part. The default key includes the bucket, so parts overlap across buckets."""
    return pmod(xxhash64(*key), num_parts_col).alias("part")


def _explode_parts(num_parts_col: str) -> Column:
    return explode(sequence(lit(0), col(num_parts_col) - 1))
