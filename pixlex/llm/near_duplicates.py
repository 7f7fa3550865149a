"""Near-duplicate document clustering with MinHash and an LSH forest.

Documents with identical shingle sets are deduplicated before any comparison. LSH forest neighbours then connect most of
each cluster with two pairs per document, and two more passes resolve pairs that share a region but not a component.
Every edge is verified on the full shingle sets, using a table of only the texts that have a candidate.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
)

from pixlex.functions.arrays import with_columns
from pixlex.llm import shingles
from pixlex.llm.batches import text_batches
from pixlex.llm.lsh_forest import (
    ForestConfig,
    nearest_pairs,
    assign_regions,
    unresolved_candidate_pairs,
)
from pixlex.llm.tables import ROW_KEY_TYPE, row_key, text_or_empty
from pixlex.operators.bounds import broadcast_if_small, join_lookup, join_skewed
from pixlex.operators.components import connected_components
from pixlex.workspace import materialize, materialize_with_count


def near_duplicate_components(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Documents are clustered transitively when the Jaccard similarity of their shingle sets is at least ``similarity``.
    Null texts and texts without words match nothing. Rows with a null id also match nothing; they are kept and have no
    component. Duplicate rows get the same result, while rows that share only an id are evaluated by their own text.
    Texts are never truncated, empty input yields no rows, and other columns are ignored.
    """
    assignments = _assign_canonical_keys(docs, similarity, shingle_words, forest)
    return assignments.selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_components`` cluster, preserving all columns.

    Duplicate rows are kept once. If that id has several texts in the cluster, the text hash breaks the tie.
    """
    keep_flags = _assign_canonical_keys(
        docs, similarity, shingle_words, forest
    ).selectExpr("key.*", "key = first AS kept")
    keep_flags = (
        keep_flags.groupBy(*keep_flags.columns).count().filter("NOT kept OR count > 1")
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    flagged_docs = join_lookup(
        keyed_docs,
        keep_flags.selectExpr("struct(doc_id, text_hash) AS key", "kept"),
        "key",
        "left",
    )
    deduplicated = flagged_docs.filter("kept").dropDuplicates(["key"])
    return flagged_docs.filter("kept IS NULL").unionByName(deduplicated).select("row.*")


def _assign_canonical_keys(
    docs: DataFrame, similarity: float, shingle_words: int, forest: ForestConfig
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``first``, the smallest key in its cluster."""
    if not 0 < similarity <= 1:
        raise ValueError("a similarity lies above 0 and up to 1")
    texts = docs.select(row_key().alias("key"), text_or_empty())
    num_trees = forest.trees(similarity)
    sketches = materialize(
        _compute_sketches(texts, shingle_words, num_trees * forest.min_depth)
    )
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0 AND key.doc_id IS NOT NULL")
        .groupBy("digest", "signature")
        .agg(F.min("key").alias("key"), count("*").alias("copies"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    members = materialize(assign_regions(distinct_sets, forest, num_trees))
    candidate_keys = broadcast_if_small(
        distinct_sets.join(members.select("set_id").distinct(), "set_id").select(
            "key", "set_id"
        )
    )
    components = _find_components(
        members,
        texts.join(candidate_keys, "key").drop("key").distinct(),
        similarity,
        shingle_words,
        forest,
    )

    clustered_sets = distinct_sets.join(components, "set_id", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    clustered_sets = materialize(
        clustered_sets.selectExpr(
            "digest", "key", "coalesce(component, set_id) AS component"
        )
    )
    canonical_keys = clustered_sets.groupBy("component").agg(
        F.min("key").alias("first")
    )
    canonical_by_digest = join_lookup(
        clustered_sets, canonical_keys, "component"
    ).select("digest", "first")
    assignments = join_lookup(
        sketches.drop("signature"), canonical_by_digest, "digest", "left"
    )
    return assignments.selectExpr(
        "key",
        "n_shingles",
        "if(key.doc_id IS NULL, key, coalesce(first, key)) AS first",
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_permutations: int
) -> DataFrame:
    multipliers = shingles.permutation_multipliers(num_permutations)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            shingle_sets = list(
                shingles.hash_shingle_sets(batch["text"], shingle_words)
            )
            yield with_columns(
                batch,
                ["key"],
                n_shingles=[len(hashes) for hashes in shingle_sets],
                digest=[
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    for hashes in shingle_sets
                ],
                signature=[
                    shingles.signature(hashes, multipliers) for hashes in shingle_sets
                ],
            )

    return texts.mapInArrow(
        sketch_partition,
        f"key {ROW_KEY_TYPE}, n_shingles long, digest binary, signature binary",
    )


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: float,
    shingle_words: int,
    forest: ForestConfig,
) -> DataFrame:
    """Return the ``component`` of each ``set_id`` with at least one edge. ``texts`` has one text per member."""

    def add_parity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            shingle_sets = list(
                shingles.hash_shingle_sets(batch["text"], shingle_words)
            )
            sizes = [len(hashes) for hashes in shingle_sets]
            parities = [shingles.parity(hashes) for hashes in shingle_sets]
            yield with_columns(
                batch, ["set_id", "text"], n_shingles=sizes, parity=parities
            )

    candidate_docs = materialize(
        texts.mapInArrow(
            add_parity, "set_id long, text string, n_shingles long, parity binary"
        )
    )
    edges = materialize(
        _verify_pairs(
            materialize(nearest_pairs(members)),
            candidate_docs,
            similarity,
            shingle_words,
        )
    )
    components = materialize(connected_components(edges).toDF("set_id", "component"))
    for closest_only in (True, False):
        sketches = candidate_docs.drop("text").join(components, "set_id", "left")
        sketches = sketches.withColumn("component", coalesce("component", "set_id"))
        pairs, num_pairs = materialize_with_count(
            unresolved_candidate_pairs(
                members, sketches, forest, similarity, closest_only
            )
        )
        if not num_pairs:
            break
        edges, num_edges = materialize_with_count(
            _verify_pairs(pairs, candidate_docs, similarity, shingle_words)
        )
        if num_edges:
            components = materialize(
                connected_components(edges.union(components)).toDF(
                    "set_id", "component"
                )
            )
    return components


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity, computed on unhashed shingles, is at least ``similarity``."""
    threshold = Fraction(str(similarity))

    def is_near_duplicate(left: pa.Scalar, right: pa.Scalar) -> bool:
        left_set, right_set = (
            shingles.shingle_set(text.as_py(), shingle_words) for text in (left, right)
        )
        num_shared = len(left_set & right_set)
        return (
            num_shared > 0
            and num_shared * threshold.denominator
            >= (len(left_set) + len(right_set) - num_shared) * threshold.numerator
        )

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(
                pa.array(
                    map(is_near_duplicate, batch["left"], batch["right"]), pa.bool_()
                )
            )

    # Join key b can be skewed: each document selects few partners, but many documents may select the same one.
    texts = candidate_docs.select("set_id", col("text").cast("binary"))
    text_pairs = join_skewed(pairs, texts.toDF("b", "right"), ["b"]).join(
        texts.toDF("a", "left"), "a"
    )
    return text_pairs.mapInArrow(filter_pairs, "a long, b long")
