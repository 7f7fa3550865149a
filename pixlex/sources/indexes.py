"""Storage for inverted indexes (visual word to images) and nearest-neighbour indexes over descriptors."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    count,
    desc,
    floor,
    pmod,
    struct,
    when,
    xxhash64,
)

from pixlex.functions.arrays import from_matrix, pack_rows, to_matrix
from pixlex.functions.distances import pairwise_squared_distances, pop_k_smallest
from pixlex.operators.assignment import assign_clusters
from pixlex.operators.bounds import broadcast_if_small, join_lookup, union_materialized
from pixlex.operators.codebook import Codebook, word_ids
from pixlex.operators.descriptors import POINT_KEY, explode_vectors
from pixlex.operators.histograms import count_words
from pixlex.operators.neighbours import (
    NEIGHBOUR_SCHEMA,
    PROBES_PER_ROOT,
    select_top_neighbours,
    find_approximate_neighbours,
)
from pixlex.operators.quantization import (
    QUANTIZER_SCHEMA,
    find_quantized_neighbours,
    encode_vectors,
    train_quantizer,
)
from pixlex.operators.ranking import rank_large_groups
from pixlex.operators.tree import (
    TREE_SCHEMA,
    TooManyPointsError,
    assign_leaves,
    train_tree,
)
from pixlex.operators.vocabularies import train_vocabularies
from pixlex.sources.current import EXTRACTION_ORDER
from pixlex.sources.files import Location
from pixlex.sources.generations import GenerationStore
from pixlex.sources.revisions import VersionedTable
from pixlex.sources.snapshots import read_codebook, write_codebook
from pixlex.sources.tables import write_table
from pixlex.workspace import create_scratch_folder

POSTINGS_SCHEMA = (
    "cluster_id long, file_name string, n long, rank long, cluster_size long"
)
LIVE_POSTINGS_SCHEMA = "file_name string, extracted_at timestamp_ntz, record_id long, cluster_id long, n long"
NEIGHBOUR_INDEX_SCHEMA = (
    "record_id long, pos int, file_name string, vec binary, leaf_id int, branch_id int"
)
PQ_CODES_SCHEMA = "record_id long, pos int, codes array<int>, error double"
PUBLISHED_POSTINGS_SCHEMA = "cluster_id long, file_name string, n long, sse double"
# Neighbour index cells only need to be compact, so training does not have to converge.
INDEX_ITERATIONS = 4
POINTS_PER_RANGE = 100_000


def write_inverted_index(histogram: DataFrame, path: str) -> DataFrame:
    """Write each cluster's images as ``POSTINGS_SCHEMA`` rows, ranked by count and partitioned by ``cluster_id``."""
    ranked = rank_large_groups(
        histogram, ["cluster_id"], [desc("n"), "file_name"], {"cluster_size": col("n")}
    )
    postings = ranked.select("cluster_id", "file_name", "n", "rank", "cluster_size")
    return write_table(
        postings.sortWithinPartitions("cluster_id", "rank"),
        path,
        partition_by=["cluster_id"],
    )


def read_cluster_postings(spark: SparkSession, path: str, cluster_id: int) -> DataFrame:
    """Read one cluster's postings from an inverted index. Partition pruning skips all other clusters."""
    return (
        spark.read.schema(POSTINGS_SCHEMA)
        .parquet(str(path))
        .filter(col("cluster_id") == cluster_id)
    )


def live_index(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table that ``update_live_index`` writes to."""
    return VersionedTable(
        spark, path, LIVE_POSTINGS_SCHEMA, "file_name", EXTRACTION_ORDER
    )


def update_live_index(batch: DataFrame, codebook: DataFrame, path: str) -> None:
    """Upsert descriptor rows into an index of each image's latest extraction, creating the index if needed.

    A newer extraction replaces all existing postings for its image. Updates are selected by file name and timestamp
    first, so stale extractions are never assigned to clusters and only the updates' word counts are shuffled.
    """
    extraction_key = struct("file_name", *EXTRACTION_ORDER).alias("extraction")

    def build_postings(updates: DataFrame) -> DataFrame:
        new_extractions = broadcast_if_small(
            updates.select(extraction_key, "replaces", "copies")
        )
        descriptors = batch.select(extraction_key, "features").join(
            new_extractions, "extraction"
        )
        word_counts = count_words(
            explode_vectors(descriptors, *new_extractions.columns),
            codebook,
            new_extractions.columns,
        )
        # A posting with a null cluster_id records the extraction itself, even if it has no descriptors.
        with_placeholders = word_counts.unionByName(
            new_extractions, allowMissingColumns=True
        )
        postings = with_placeholders.selectExpr(
            "extraction.*", "cluster_id", "n div copies AS n", "replaces"
        )
        return postings.sortWithinPartitions("cluster_id")

    extraction_counts = batch.groupBy("file_name", *EXTRACTION_ORDER).agg(
        count("*").alias("copies")
    )
    live_index(batch.sparkSession, path).merge(extraction_counts, build_postings)


def read_live_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the current postings of the live index as ``cluster_id``, ``file_name`` and ``n``."""
    postings = live_index(spark, path).read().filter(col("cluster_id").isNotNull())
    return postings.select("cluster_id", "file_name", "n")


def diff_indexes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of an index, returning every posting with both counts and its ``change`` type."""
    old, new = col("n_before"), col("n_after")
    joined = before.withColumnRenamed("n", "n_before").join(
        after.withColumnRenamed("n", "n_after"), ["cluster_id", "file_name"], "full"
    )
    change = (
        when(old == 0, "added")
        .when(new == 0, "removed")
        .when(old != new, "changed")
        .otherwise("same")
    )
    return joined.fillna(0, ["n_before", "n_after"]).withColumn("change", change)


def write_neighbour_index(points: DataFrame, path: str, seed: int = 0) -> None:
    """Write a vocabulary tree and the binary-packed points, sorted by leaf so that searches can skip most of them.

    If a single tree's leaves would be too large, the points are partitioned into regions, each indexed recursively.
    """
    try:
        tree = train_tree(points, seed=seed, max_iter=INDEX_ITERATIONS)
    except TooManyPointsError as exc:
        regions = train_vocabularies(points, [exc.trees], seed, INDEX_ITERATIONS)
        if len(region_ids := word_ids(regions).tolist()) > 1:
            write_table(
                points.sparkSession.createDataFrame([], TREE_SCHEMA).limit(0),
                f"{path}/tree",
            )
            assigned = assign_clusters(
                points, write_codebook(regions, f"{path}/regions")
            )
            assigned = write_table(
                assigned,
                create_scratch_folder(points.sparkSession, "regions"),
                "append",
                ["cluster_id"],
            )
            for region_id in region_ids:
                region_points = assigned.filter(col("cluster_id") == region_id).select(
                    points.columns
                )
                write_neighbour_index(region_points, f"{path}/region={region_id}", seed)
            return
        # All points are identical, so another level could not split them.
        tree = train_tree(points, fan_out=1)
    write_table(tree.coalesce(1), f"{path}/tree")
    # Leaf sizes are known, so balanced ranges need no sampling pass. A skewed leaf spans several ranges.
    leaf_key = ["branch_id", "leaf_id"]
    branch_window = Window.partitionBy("branch_id").orderBy("leaf_id")
    leaf_ranges = tree.select(
        *leaf_key, "leaf_size", F.sum("leaf_size").over(branch_window).alias("leaf_end")
    )
    point_offset = col("leaf_end") - pmod(xxhash64(*POINT_KEY), "leaf_size")

    @arrow_udf("binary")
    def pack_vectors(vectors: pa.Array) -> pa.Array:
        return pack_rows(to_matrix(vectors))

    entries = (
        join_lookup(
            assign_leaves(points, tree).withColumn("vec", pack_vectors("vec")),
            leaf_ranges,
            leaf_key,
        )
        .repartition("branch_id", floor(point_offset / POINTS_PER_RANGE))
        .drop("leaf_size", "leaf_end")
        .sortWithinPartitions(*leaf_key)
    )
    write_table(entries, f"{path}/entries", partition_by=["branch_id"])


def search_neighbour_index(
    query_points: DataFrame, path: str, k: int = 5, probes: int | None = None
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours in an index written by ``write_neighbour_index``."""
    spark = query_points.sparkSession
    tree = spark.read.schema(TREE_SCHEMA).parquet(f"{path}/tree")
    if not (Location(spark, f"{path}/regions").exists() and tree.isEmpty()):
        entries = spark.read.schema(NEIGHBOUR_INDEX_SCHEMA).parquet(f"{path}/entries")
        return find_approximate_neighbours(entries, tree, query_points, k, probes)

    regions = Codebook.collect(read_codebook(spark, f"{path}/regions"))
    region_probes = min(
        len(regions), max(k, math.ceil(PROBES_PER_ROOT * len(regions) ** 0.5))
    )

    @arrow_udf("array<long>")
    def find_nearest_regions(vectors: pa.Array) -> pa.Array:
        _, nearest, _ = pop_k_smallest(
            pairwise_squared_distances(to_matrix(vectors), regions.centroids),
            region_probes,
        )
        return from_matrix(regions.ids[nearest].reshape(-1, region_probes))

    def search_region(region_id: int) -> DataFrame:
        region_queries = query_points.filter(
            array_contains(find_nearest_regions("vec"), region_id)
        )
        return search_neighbour_index(
            region_queries, f"{path}/region={region_id}", k, probes
        ).drop("rank")

    return select_top_neighbours(
        union_materialized(
            spark, map(search_region, regions.ids.tolist()), NEIGHBOUR_SCHEMA
        ),
        k,
    )


def write_pq_index(points: DataFrame, path: str) -> None:
    """Train a product quantizer on the points, then write its centroids and the codes as ``PQ_CODES_SCHEMA`` rows."""
    points = points.select(*POINT_KEY, "vec")
    quantizer = write_table(train_quantizer(points).coalesce(1), f"{path}/centres")
    write_table(encode_vectors(points, quantizer), f"{path}/codes")


def read_pq_index(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the codes and the quantizer written by ``write_pq_index``."""
    return spark.read.schema(PQ_CODES_SCHEMA).parquet(
        f"{path}/codes"
    ), spark.read.schema(QUANTIZER_SCHEMA).parquet(f"{path}/centres")


def search_pq_index(query_points: DataFrame, path: str, k: int = 5) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours from stored PQ codes. The original descriptors are not needed."""
    return find_quantized_neighbours(
        *read_pq_index(query_points.sparkSession, path), query_points, k
    )


def publish_index(codebook: DataFrame, postings: DataFrame, path: str) -> None:
    """Publish a codebook and its index as one generation, which supersedes the previous one only once committed."""
    folder = GenerationStore(codebook.sparkSession, path).next_folder()
    write_codebook(codebook, folder / "codebook", "error")
    write_table(postings.sortWithinPartitions("cluster_id"), folder / "index", "error")
    folder.mark_complete()


def read_published_index(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the most recently published codebook and postings."""
    if (folder := GenerationStore(spark, path).latest()) is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return read_codebook(spark, folder / "codebook"), spark.read.schema(
        PUBLISHED_POSTINGS_SCHEMA
    ).parquet(f"{folder}/index")
