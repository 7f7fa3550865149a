"""Visual word search: rank an image's clusters and find the archive images most similar to a query."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    least,
    posexplode,
    size,
)

from pixlex.functions.arrays import (
    coalesce_batches,
    sort_rows,
    to_list_array,
    to_matrix,
    with_columns,
)
from pixlex.functions.distances import nearest_centre_indices, pop_k_smallest
from pixlex.operators.bounds import (
    collect_in_slices,
    collect_model,
    join_lookup,
    map_over_slices,
)
from pixlex.operators.codebook import MAX_WORDS
from pixlex.operators.descriptors import QUERY_POINTS_PER_PASS
from pixlex.operators.extraction import (
    extract_raster_descriptors,
    extract_descriptors,
    extract_and_map,
)
from pixlex.operators.histograms import (
    QUERY_KEY,
    Bags,
    split_batch_by_width,
    rank_row_clusters,
    build_row_ranking_task,
    build_bags_of_words,
)
from pixlex.operators.history import (
    codebook_to_arrays,
    get_latest_snapshots,
    postings,
    build_snapshot_codebooks,
)
from pixlex.operators.ranking import top_per_group
from pixlex.workspace import materialize, materialize_with_count

QUERIES_PER_PASS = 2_000
QUERIES_PER_BATCH = 64
IMAGES_PER_BATCH = 20_000
# Round scores to this many decimals for comparison, so floating-point summation order cannot break ties.
SCORE_DECIMALS = 9


def search_images(
    images: DataFrame, codebook: DataFrame, examples: bool = False
) -> DataFrame:
    """Rank the clusters assigned to each image's descriptors, returning ``path``, ``cluster_id``, ``n`` and ``rank``.

    Images may be encoded (``content``) or decoded (``pixels``); unusable images produce no rows. If ``examples``
    is set, each row includes one of its counted descriptors as ``example``.
    """
    if (
        ranking_task := build_row_ranking_task(
            images.select("path"), codebook, examples
        )
    ) is not None:
        return extract_and_map(images, *ranking_task)
    descriptors = (
        extract_raster_descriptors(images)
        if "pixels" in images.columns
        else extract_descriptors(images)
    )
    return rank_row_clusters(descriptors.select("path", "features"), codebook, examples)


def find_similar_images(
    archive: DataFrame, queries: DataFrame, count: int = 10, expansion: int = 0
) -> DataFrame:
    """Return the top ``count`` archive images per query by TF-IDF cosine similarity of their histograms.

    Query expansion adds the weights of the top ``expansion`` initial results to the query before the final
    search, which retrieves additional views of the same scene (Chum et al., 2007).
    """
    bags, n_images = materialize_with_count(build_bags_of_words(archive))
    doc_freqs = bags.select(explode("words").alias("word")).groupBy("word").count()
    doc_freqs = collect_model(doc_freqs, MAX_WORDS, "a vocabulary").sort_by("word")
    # Append a sentinel entry for out-of-vocabulary words.
    vocabulary = np.append(doc_freqs["word"].to_numpy(), np.iinfo(np.int64).max)
    idf = np.append(np.log(n_images / doc_freqs["count"].to_numpy()), 0.0)

    def compute_normalized_tfidf(batch_bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(vocabulary, batch_bags.words)
        weights = (
            batch_bags.counts * idf[indices] * (vocabulary[indices] == batch_bags.words)
        )
        norms = np.sqrt(batch_bags.per_bag(weights**2))
        return weights / np.where(norms > 0, norms, 1)[batch_bags.rows], norms

    if expansion:
        initial_matches = _top_k_by_cosine(
            bags,
            build_bags_of_words(queries, QUERY_KEY),
            compute_normalized_tfidf,
            expansion,
        )
        terms = initial_matches.selectExpr(
            "query_id", "scale", "inline(arrays_zip(words, counts))"
        )
        expanded = queries.select(*QUERY_KEY, "cluster_id", "n").union(
            terms.selectExpr(*QUERY_KEY, "words", "counts * scale")
        )
        queries = expanded.groupBy(*QUERY_KEY, "cluster_id").agg(F.sum("n").alias("n"))
    top_matches = _top_k_by_cosine(
        bags, build_bags_of_words(queries, QUERY_KEY), compute_normalized_tfidf, count
    )
    return top_matches.select("query_id", "rank", "file_name", "score")


def _top_k_by_cosine(
    bags: DataFrame, query_bags: DataFrame, weight_fn: Callable, count: int
) -> DataFrame:
    """Return each query's top bags with a positive ``score``, adding ``scale`` (query norm divided by bag norm).

    Each task computes dot products of its bags and the queries over shared words, and emits only each batch's top matches.
    """

    def score_batches(
        batches: Iterator[pa.RecordBatch], queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, IMAGES_PER_BATCH):
            batch = sort_rows(batch, "file_name")
            for query_batch in queries.to_batches(QUERIES_PER_BATCH):
                query_bow = Bags.of(query_batch)
                (words, columns), (weights, query_norms) = np.unique(
                    query_bow.words, return_inverse=True
                ), weight_fn(query_bow)
                query_matrix = query_bow.dense(columns, weights, len(words))
                scores = np.empty((len(query_batch), len(batch)))
                image_norms = np.empty(len(batch))
                for rows, chunk in split_batch_by_width(batch, len(words)):
                    image_bow = Bags.of(chunk)
                    weights, image_norms[rows] = weight_fn(image_bow)
                    columns = np.searchsorted(words, image_bow.words).clip(
                        max=len(words) - 1
                    )
                    weights[words[columns] != image_bow.words] = 0.0
                    scores[:, rows] = (
                        query_matrix @ image_bow.dense(columns, weights, len(words)).T
                    )
                query_idx, image_idx, sort_keys = pop_k_smallest(
                    np.where(scores > 0, -scores.round(SCORE_DECIMALS), np.inf), count
                )
                match_cols = {
                    "query_id": query_batch["query_id"].take(query_idx),
                    "score": scores[query_idx, image_idx],
                    "order": sort_keys,
                }
                yield with_columns(
                    batch.take(image_idx),
                    batch.schema.names,
                    **match_cols,
                    scale=query_norms[query_idx] / image_norms[image_idx],
                )

    query_slices = collect_in_slices(
        query_bags.select("query_id", "words", "counts"), QUERIES_PER_PASS
    )
    schema = f"{bags.schema.toDDL()}, query_id long, score double, order double, scale double"
    return top_per_group(
        map_over_slices(bags, query_slices, score_batches, schema),
        QUERY_KEY,
        ["order", "file_name"],
        count,
    )


def overlaps(
    bags: DataFrame, query_bags: DataFrame, min_overlap: float = 0.0
) -> DataFrame:
    """Return bag metadata, ``query_id`` and ``overlap`` for bag-query pairs with an overlap of at least ``min_overlap``.

    Overlap is the weighted Jaccard similarity: the sum of per-cluster minimum counts over the sum of maximum counts.
    """
    metadata = bags.drop("words", "counts")
    metadata_cols = metadata.columns

    def score_batches(
        batches: Iterator[pa.RecordBatch], queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        query_rows = queries.to_pylist()
        for batch in batches:
            for query, overlap in _compute_overlaps(batch, query_rows):
                if len(match_idx := np.flatnonzero(overlap >= min_overlap)):
                    match_cols = {
                        "query_id": np.full(len(match_idx), query["query_id"]),
                        "overlap": overlap[match_idx],
                    }
                    yield with_columns(
                        batch.select(metadata_cols).take(match_idx),
                        metadata_cols,
                        **match_cols,
                    )

    query_slices = collect_in_slices(
        query_bags.select("query_id", "words", "counts"), QUERIES_PER_PASS
    )
    return map_over_slices(
        bags,
        query_slices,
        score_batches,
        f"{metadata.schema.toDDL()}, query_id long, overlap double",
    )


def _compute_overlaps(
    batch: pa.RecordBatch, queries: list[dict]
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each query and its weighted Jaccard similarity to every bag in the batch."""
    bags = Bags.of(batch)
    bag_sizes, (unique_words, inverse_idx) = bags.per_bag(bags.counts), np.unique(
        bags.words, return_inverse=True
    )
    for query in queries:
        words = np.array(query["words"])
        counts = np.array(query["counts"])
        indices = np.searchsorted(words, unique_words).clip(max=len(words) - 1)
        aligned_counts = np.where(words[indices] == unique_words, counts[indices], 0)
        intersection = bags.per_bag(
            np.minimum(bags.counts, aligned_counts[inverse_idx])
        )
        yield query, intersection / (bag_sizes + counts.sum() - intersection)


def compute_retrieval_metrics(
    bags: DataFrame, query_bags: DataFrame, cutoff: int = 10
) -> DataFrame:
    """Evaluate the ranking of all images by overlap, treating those in a query's ``wanted_category`` as relevant.

    ``bags`` must include ``file_name`` and ``labels``. Returns ``n_relevant``, ``precision`` at ``cutoff``
    and ``average_precision`` for each query.

    Full rankings are never materialized. Each task processes a contiguous range of file names and emits, per query and
    overlap, the number of tied images and the positions of the relevant ones. Ranks are derived from cumulative sums.
    """

    def summarize_ties(
        batches: Iterator[pa.RecordBatch], queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        query_rows = queries.to_pylist()
        for batch in coalesce_batches(batches, IMAGES_PER_BATCH):
            labels = batch["labels"].flatten()
            parent_idx = batch["labels"].value_parent_indices()
            for query, overlap in _compute_overlaps(batch, query_rows):
                order = np.argsort(overlap, kind="stable")
                scores, tie_starts, tie_sizes = np.unique(
                    overlap[order], return_index=True, return_counts=True
                )
                relevant = np.flatnonzero(
                    np.isin(
                        order,
                        parent_idx.filter(pc.equal(labels, query["wanted_category"])),
                    )
                )
                tie_idx = np.searchsorted(tie_starts, relevant, side="right") - 1
                positions = to_list_array(
                    pa.array(1 + relevant - tie_starts[tie_idx]),
                    np.bincount(tie_idx, minlength=len(scores)),
                )
                key_cols = [
                    np.full(len(scores), query["query_id"]),
                    scores,
                    pa.repeat(batch["file_name"][0], len(scores)),
                ]
                yield pa.record_batch(
                    [*key_cols, tie_sizes, positions],
                    ["query_id", "overlap", "stretch", "images", "places"],
                )

    query_bags = materialize(query_bags.filter(col("wanted_category").isNotNull()))
    sorted_bags = materialize(
        bags.select("file_name", "labels", "words", "counts")
    ).orderBy("file_name")
    schema = (
        "query_id long, overlap double, stretch string, images long, places array<long>"
    )
    ties = map_over_slices(
        sorted_bags,
        collect_in_slices(query_bags, QUERIES_PER_PASS),
        summarize_ties,
        schema,
    )
    ties = materialize(ties.withColumn("hits", size("places")))

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window) - col(name)

    count_cols = ("images", "hits")
    by_overlap = Window.partitionBy("query_id").orderBy(desc("overlap"))
    tie_totals = ties.groupBy("query_id", "overlap").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = tie_totals.select(
        "query_id",
        "overlap",
        *[
            sum_preceding(name, by_overlap).alias(f"{name}_above")
            for name in count_cols
        ],
    )
    by_name = Window.partitionBy("query_id", "overlap").orderBy("stretch")
    preceding_counts = [
        (col(f"{name}_above") + sum_preceding(name, by_name)).alias(name)
        for name in count_cols
    ]
    hits = ties.join(offsets, ["query_id", "overlap"]).select(
        "query_id", "places", *preceding_counts
    )
    rank = col("images") + col("col")
    metrics = (
        hits.select("*", posexplode("places"))
        .groupBy("query_id")
        .agg(
            F.count("*").alias("n_relevant"),
            (count_if(rank <= cutoff) / cutoff).alias("precision"),
            avg((col("hits") + col("pos") + 1) / rank).alias("average_precision"),
        )
    )
    return (
        query_bags.select("query_id")
        .join(metrics, "query_id", "left")
        .fillna(0, ["n_relevant", "precision"])
    )


def search_runs(
    history: DataFrame, query_points: DataFrame, count: int = 3
) -> DataFrame:
    """Search each run's latest snapshot for the member images that overlap most with each query.

    The member lists serve as an inverted index, so the training descriptors are not needed.
    """
    snapshots = get_latest_snapshots(history)
    members = postings(snapshots).withColumn(
        "size", F.sum("n").over(Window.partitionBy("run_id", "file_name"))
    )
    intersection = F.sum(least("n", "query_n"))
    scores = (
        join_lookup(
            members,
            _query_histograms_by_run(snapshots, query_points),
            ["run_id", "cluster_id"],
        )
        .groupBy("run_id", "file_name", "query_id")
        .agg(
            (
                intersection / (F.max(col("size") + col("query_size")) - intersection)
            ).alias("overlap")
        )
    )
    top_matches = top_per_group(
        scores, ["run_id", "query_id"], [desc("overlap"), "file_name"], count
    )
    return top_matches.select("run_id", "query_id", "rank", "file_name", "overlap")


def _query_histograms_by_run(
    snapshots: DataFrame, query_points: DataFrame
) -> DataFrame:
    """Build query histograms with each run's codebook. Queries are broadcast because the number of runs is unbounded."""
    key_cols = ["run_id", "query_id", "cluster_id"]

    def quantize(
        batches: Iterator[pa.RecordBatch], queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        vectors = to_matrix(queries["vec"])
        query_ids = queries["query_id"].to_numpy()
        for batch in batches:
            for run_id, centres in zip(batch["run_id"].to_pylist(), batch["centres"]):
                cluster_ids, centroids = codebook_to_arrays(centres)
                assignments = cluster_ids[nearest_centre_indices(vectors, centroids)]
                yield pa.record_batch(
                    [np.full(len(query_ids), run_id), query_ids, assignments], key_cols
                )

    query_slices = collect_in_slices(
        query_points.select("query_id", "vec"), QUERY_POINTS_PER_PASS
    )
    words = map_over_slices(
        build_snapshot_codebooks(snapshots),
        query_slices,
        quantize,
        "run_id long, query_id long, cluster_id long",
    )
    counts = words.groupBy(*key_cols).agg(F.count("*").alias("query_n"))
    return counts.withColumn(
        "query_size", F.sum("query_n").over(Window.partitionBy("run_id", "query_id"))
    )
