"""Build an approximate nearest-neighbour graph over all images, at a cost linear in the archive size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, posexplode

from pixlex.functions.arrays import to_list_array
from pixlex.functions.distances import sparse_dot_products, pop_k_smallest
from pixlex.functions.draws import exponential_variates
from pixlex.operators.histograms import Bags
from pixlex.operators.ranking import assign_ordered_blocks, top_per_group
from pixlex.workspace import materialize

EDGE_SCHEMA = "file_name string, neighbour string, similarity double"
SORT_KEY_WORDS = 8


def build_neighbour_graph(
    bags: DataFrame,
    count: int = 5,
    n_orderings: int = 6,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find ``count`` similar images for each image, with ``rank``, ``neighbour`` and the exact cosine ``similarity``.

    The images are sorted several times by weighted MinHash keys of their words, which puts similar images close
    together. Each ordering is split into equal-sized blocks regardless of skew, and each image keeps the top
    candidates from its blocks. Increasing ``n_orderings`` or ``block_size`` improves recall.
    """
    if block_size < 2 * (count + 1):
        raise ValueError(
            f"{count} neighbours need a block_size of at least {2 * (count + 1)}"
        )

    @arrow_udf("array<array<long>>")
    def compute_sort_keys(words: pa.Array, counts: pa.Array) -> pa.Array:
        batch_bags = Bags.of(pa.record_batch({"words": words, "counts": counts}))
        keys = pa.concat_arrays(
            [
                _minhash_sort_keys(batch_bags, seed * n_orderings + ordering)
                for ordering in range(n_orderings)
            ]
        )
        image_major_order = np.arange(len(keys)).reshape(n_orderings, -1).T.ravel()
        return to_list_array(
            keys.take(image_major_order), np.full(len(words), n_orderings)
        )

    bags = materialize(bags.select("file_name", "words", "counts"))
    keyed_bags = bags.select(
        "*", posexplode(compute_sort_keys("words", "counts")).alias("ordering", "key")
    )
    candidates = (
        assign_ordered_blocks(
            keyed_bags, ["ordering"], ["key", "file_name"], block_size
        )
        .drop("key")
        .groupBy("ordering", "block")
        .applyInArrow(lambda block: _top_neighbours_in_block(block, count), EDGE_SCHEMA)
    )
    deduplicated = candidates.repartition("file_name").dropDuplicates(
        ["file_name", "neighbour"]
    )
    top_neighbours = top_per_group(
        deduplicated, ["file_name"], [desc("similarity"), "neighbour"], count
    )
    return top_neighbours.select("file_name", "rank", "neighbour", "similarity")


def _minhash_sort_keys(bags: Bags, salt: int) -> pa.Array:
    """Return each bag's first words in a random order weighted by squared count (their contribution to the cosine)."""
    order = np.lexsort(
        (exponential_variates(bags.words, salt) / bags.counts**2, bags.rows)
    )
    in_prefix = np.arange(len(order)) - bags.starts[bags.rows] < SORT_KEY_WORDS
    return to_list_array(
        pa.array(bags.words[order][in_prefix]), np.bincount(bags.rows[in_prefix])
    )


def _top_neighbours_in_block(block: pa.Table, count: int) -> pa.Table:
    (images,) = block.sort_by("file_name").combine_chunks().to_batches()
    bags = Bags.of(images)
    file_names = images["file_name"]
    dot_products = sparse_dot_products(bags.rows, bags.words, bags.counts, len(images))
    similarities = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    np.fill_diagonal(similarities, -np.inf)
    src_idx, dst_idx, _ = pop_k_smallest(-similarities, count)
    return pa.table(
        {
            "file_name": file_names.take(src_idx),
            "neighbour": file_names.take(dst_idx),
            "similarity": similarities[src_idx, dst_idx],
        }
    )
