"""Analyses that initialize and train vocabularies with k-means."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from pixlex.functions.names import base_name
from pixlex.jobs.descriptors import load_text_vectors
from pixlex.jobs.training import train
from pixlex.operators.bounds import join_lookup
from pixlex.operators.codebook import Codebook
from pixlex.operators.descriptors import POINT_KEY, explode_descriptors
from pixlex.operators.kmeans import fit_kmeans, run_kmeans_iteration
from pixlex.operators.seeding import init_kmeans_pp, init_uniform, sample_weighted
from pixlex.operators.tree import train_tree
from pixlex.operators.vocabularies import train_label_vocabularies, train_vocabularies
from pixlex.plans.collection import Collection
from pixlex.plans.descriptors import export_vector_lines
from pixlex.sources.snapshots import write_codebook
from pixlex.sources.tables import write_table
from pixlex.workspace import create_scratch_folder

SEARCH_VOCABULARY_SIZE = 100
SWEEP_CODEBOOK_SIZES = (1, 3, 10, 30, 100)


def seed_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 initial centroids uniformly from all descriptors, without replacement."""
    return init_uniform(Collection(spark, data_dir).points(), SEARCH_VOCABULARY_SIZE)


def seed_kmeans_plus_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 100 initial centroids with k-means++."""
    return init_kmeans_pp(Collection(spark, data_dir).points(), SEARCH_VOCABULARY_SIZE)


def sample_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 descriptors as candidate centroids, weighted by squared distance to the nearest centroid."""
    weighted_df = (
        Collection(spark, data_dir)
        .quantized(*POINT_KEY)
        .select(*POINT_KEY, col("dist2").alias("weight"))
    )
    return sample_weighted(weighted_df, "weight", draws=1000)


def assign_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each descriptor to its nearest cluster, with the squared distance to that centroid."""
    return Collection(spark, data_dir).quantized(*POINT_KEY, "file_name")


def update_centroids_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means iteration from the stored vocabulary to measure each centroid's shift."""
    collection = Collection(spark, data_dir)
    return run_kmeans_iteration(
        collection.points(), Codebook.collect(collection.codebook())
    )


def train_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three visual words from k-means++ seeds with a snapshot per iteration, and report each iteration."""
    descriptors_path = Collection(spark, data_dir).path("image_descriptors")
    return train(
        spark, descriptors_path, f"{create_scratch_folder(spark, 'training')}/run", k=3
    )


def cluster_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on eight-dimensional, real-valued vectors read from text files."""
    text_path = export_vector_lines(spark, data_dir)
    points_df = load_text_vectors(
        spark, text_path, f"{text_path}-rejected", dimension=8
    )
    # Neither lines nor IDs are unique, so use a surrogate key based on row position.
    keyed_df = points_df.withColumn("place", monotonically_increasing_id())
    return fit_kmeans(keyed_df, 3, tol=1e-12, key=["place"]).history(spark).drop("sse")


def train_search_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 100-word vocabulary, stopping at convergence or after 100 iterations."""
    clusters_df = train_vocabularies(
        Collection(spark, data_dir).points(), [SEARCH_VOCABULARY_SIZE], max_iter=100
    ).drop("k")
    write_codebook(
        clusters_df.coalesce(1),
        f"{create_scratch_folder(spark, 'vocabulary')}/codebook",
    )
    return clusters_df


def sweep_codebook_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train vocabularies of five sizes in shared passes over the data, and report total SSE for choosing k."""
    clusters_df = train_vocabularies(
        Collection(spark, data_dir).points(), SWEEP_CODEBOOK_SIZES
    )
    return clusters_df.withColumn(
        "total_sse", F.sum("sse").over(Window.partitionBy("k"))
    ).drop("sse")


def train_vocabulary_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a vocabulary tree of ten branches with ten leaves each."""
    tree_df = train_tree(Collection(spark, data_dir).points(), fan_out=10)
    return write_table(
        tree_df.coalesce(1), f"{create_scratch_folder(spark, 'tree')}/tree"
    )


def train_codebook_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a three-word codebook for each super-category from the descriptors of its images."""
    collection = Collection(spark, data_dir)
    descriptors_df = collection.descriptors().withColumn(
        "image_path", base_name("file_name")
    )
    labelled_df = join_lookup(
        descriptors_df, collection.labels(distinct=True), "image_path"
    )
    return train_label_vocabularies(explode_descriptors(labelled_df, "labels"), k=3)
