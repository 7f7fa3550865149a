"""Near-duplicate candidates from an LSH forest (Bawa, Condie and Ganesan, 2005), with each tree stored as a sort order.

Each tree labels a document with its MinHash signature, read from a different offset. The first ``min_depth`` digits
identify a region (an LSH bucket) and the rest give the path within it. Range partitioning spreads skewed regions across
tasks. Documents with identical shingle sets are represented once, by that set's ``set_id``.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from pixlex.functions.arrays import to_list_array
from pixlex.llm.batches import balanced_slices, positions_within_runs, text_bytes
from pixlex.llm.shingles import symmetric_difference_lower_bound
from pixlex.operators.bounds import join_lookup

DIGIT_BYTES = 2
PAIRS_PER_BATCH = 1 << 19
TILE_KEY = ["region", "tile_row", "tile_column"]


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. The tree count targets a false negative rate of ``miss`` at the similarity threshold."""

    min_depth: int = 5
    max_depth: int = 11
    neighbours: int = 2
    miss: float = 1e-6
    tile_rows: int = 2048

    def trees(self, similarity: float) -> int:
        return max(
            3,
            math.ceil(
                math.log(self.miss)
                / math.log(max(self.miss, 1 - similarity**self.min_depth))
            ),
        )


def assign_regions(
    signatures: DataFrame, forest: ForestConfig, num_trees: int
) -> DataFrame:
    """Return a row per ``set_id`` and ``region`` it may share with other sets, with its candidate ``partners`` there.

    Depth is adaptive: each document uses the deepest node that still contains ``forest.neighbours`` other documents.
    Its partners are its neighbours in the sort order that share a prefix of at least that length.
    """
    start = col("tree") * (DIGIT_BYTES * forest.min_depth) + 1
    prefix_bytes = DIGIT_BYTES * forest.min_depth
    path_bytes = DIGIT_BYTES * (forest.max_depth - forest.min_depth)
    labels = signatures.withColumn(
        "tree", explode(sequence(lit(0), lit(num_trees - 1)))
    ).select(
        xxhash64("tree", substr("signature", start, lit(prefix_bytes))).alias("region"),
        substr(
            concat("signature", "signature"), start + prefix_bytes, lit(path_bytes)
        ).alias("path"),
        "set_id",
    )
    return (
        labels.repartitionByRange(*labels.columns)
        .sortWithinPartitions(*labels.columns)
        .mapInArrow(
            lambda batches: (
                _find_partners(batch, forest) for batch in batches if len(batch)
            ),
            "region long, set_id long, partners array<struct<b: long, depth: long>>",
        )
    )


def nearest_pairs(members: DataFrame) -> DataFrame:
    """Return pairs (``a``, ``b``) of each document and its longest-prefix lower-id and higher-id partners in any tree.

    One edge in each direction connects a cluster of any size with a linear number of pairs.
    """
    candidates = members.select(col("set_id").alias("a"), inline("partners"))
    best_partner = F.max(
        struct("depth", xxhash64(least("a", "b"), greatest("a", "b")), "b")
    )["b"]
    return _deduplicate_pairs(
        candidates.groupBy("a", col("a") < col("b")).agg(best_partner.alias("b"))
    )


def unresolved_candidate_pairs(
    members: DataFrame,
    sketches: DataFrame,
    forest: ForestConfig,
    similarity: float,
    closest_only: bool,
) -> DataFrame:
    """Return pairs in the same region but different components whose bitmaps do not rule out reaching ``similarity``.

    This is the exhaustive fallback for pairs the neighbour search missed. ``sketches`` has each document's ``component``,
    ``n_shingles`` and ``parity``. Only documents outside their region's largest component are compared with the rest,
    in tiles of bounded size. With ``closest_only``, each keeps only the candidate with the highest similarity bound.
    """
    member_components = members.select("region", "set_id").join(
        sketches.select("set_id", "component"), "set_id"
    )
    regions = member_components.groupBy("region", "component").count().groupBy("region")
    regions = regions.agg(
        F.sum("count").alias("size"),
        F.max(struct("count", "component")).alias("largest"),
    )
    grids = regions.filter("size > largest.count").select(
        "region",
        col("largest.component").alias("largest"),
        ceil((col("size") - col("largest.count")) / forest.tile_rows).alias("height"),
        ceil(col("size") / forest.tile_rows).alias("width"),
    )
    member_sketches = join_lookup(
        members.select("region", "set_id"), grids, "region"
    ).join(sketches, "set_id")
    outside_largest = col("component") != col("largest")
    tile_row = pmod(xxhash64("set_id"), "height")
    tile_column = pmod(xxhash64("set_id"), "width")
    column_tiles = transform(
        sequence(lit(0), col("height") - 1), lambda row: _tile(row, tile_column)
    )
    row_tiles = transform(
        sequence(lit(0), col("width") - 1), lambda column: _tile(tile_row, column)
    )
    tiled = member_sketches.select(
        "*",
        inline(
            when(outside_largest, array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    ).select(
        *TILE_KEY,
        *sketches.columns,
        outside_largest.alias("outside"),
        (outside_largest & (col("tile_row") == tile_row)).alias("asks"),
        (col("tile_column") == tile_column).alias("answers"),
    )

    def compare_within_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, tile_offsets in _align_batches_to_tiles(batches):
            yield from _generate_candidate_pairs(
                tiles, tile_offsets, similarity, closest_only
            )

    pairs = (
        tiled.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(compare_within_tiles, "a long, b long, bound double")
    )
    return _deduplicate_pairs(
        pairs.groupBy("a").agg(F.max(struct("bound", "b"))["b"].alias("b"))
        if closest_only
        else pairs
    )


def _find_partners(labels: pa.RecordBatch, forest: ForestConfig) -> pa.RecordBatch:
    regions = labels["region"].to_numpy()
    ids = labels["set_id"].to_numpy()
    digits = text_bytes(labels["path"])[0].view(np.uint16).reshape(len(labels), -1)
    # A region may extend past either batch boundary.
    same_region = np.concatenate([[True], regions[1:] == regions[:-1], [True]])
    rows = np.flatnonzero(same_region[:-1] | same_region[1:])
    offsets = np.arange(1, forest.neighbours + 1)
    unclipped_rows = rows[:, None] + np.concatenate([-offsets, offsets])
    neighbour_rows = unclipped_rows.clip(0, len(labels) - 1)
    prefix_lengths = forest.min_depth + np.cumprod(
        digits[neighbour_rows] == digits[rows, None], axis=2
    ).sum(axis=2)
    prefix_lengths[
        (neighbour_rows != unclipped_rows)
        | (regions[neighbour_rows] != regions[rows, None])
    ] = 0
    depths = np.sort(prefix_lengths, axis=1)[:, -forest.neighbours].clip(
        min=forest.min_depth
    )
    is_partner = prefix_lengths >= depths[:, None]
    partners = pa.StructArray.from_arrays(
        [ids[neighbour_rows[is_partner]], prefix_lengths[is_partner]], ["b", "depth"]
    )
    return pa.record_batch(
        {
            "region": regions[rows],
            "set_id": ids[rows],
            "partners": to_list_array(partners, is_partner.sum(1)),
        }
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its tile offsets."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.any(
            [np.diff(batch[name].to_numpy()) != 0 for name in TILE_KEY], axis=0
        )
        tile_offsets = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        yield batch[: tile_offsets[-1]], tile_offsets
        remainder = batch[tile_offsets[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def _generate_candidate_pairs(
    tiles: pa.RecordBatch,
    tile_offsets: np.ndarray,
    similarity: float,
    closest_only: bool,
) -> Iterator[pa.RecordBatch]:
    ids, components, sizes, outside_largest, is_query, is_candidate = (
        tiles[name].to_numpy(zero_copy_only=False)
        for name in ("set_id", "component", "n_shingles", "outside", "asks", "answers")
    )
    query_rows = np.flatnonzero(is_query)
    tile_indices = np.searchsorted(tile_offsets, query_rows, side="right") - 1
    starts = tile_offsets[tile_indices]
    counts = np.diff(tile_offsets)[tile_indices]
    for chunk in balanced_slices(counts, PAIRS_PER_BATCH):
        a = np.repeat(query_rows[chunk], counts[chunk])
        b = np.repeat(starts[chunk], counts[chunk]) + positions_within_runs(
            counts[chunk]
        )
        is_eligible = (
            is_candidate[b]
            & (components[a] != components[b])
            & (closest_only | ~outside_largest[b] | (ids[a] < ids[b]))
        )
        a, b = a[is_eligible], b[is_eligible]
        min_difference = np.maximum(
            symmetric_difference_lower_bound(tiles["parity"], a, b),
            np.abs(sizes[a] - sizes[b]),
        )
        max_jaccard = (sizes[a] + sizes[b] - min_difference) / (
            sizes[a] + sizes[b] + min_difference
        )
        selected = np.flatnonzero(max_jaccard >= similarity - 1e-9)
        if closest_only:
            selected = selected[np.lexsort((-ids[b[selected]], -max_jaccard[selected]))]
            selected = selected[np.unique(a[selected], return_index=True)[1]]
        yield pa.record_batch(
            {
                "a": ids[a[selected]],
                "b": ids[b[selected]],
                "bound": max_jaccard[selected],
            }
        )


def _tile(row: Column, column: Column) -> Column:
    return struct(row.alias("tile_row"), column.alias("tile_column"))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and deduplicate unordered pairs, keeping an orientation present in the input."""
    grouped_pairs = pairs.filter("a != b").groupBy(least("a", "b"), greatest("a", "b"))
    return grouped_pairs.agg(F.min("a").alias("a"), F.max("b").alias("b")).select(
        "a", "b"
    )
