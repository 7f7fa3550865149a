"""Pipeline stages for centroid initialization, a single k-means iteration and cluster search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, element_at, size

from pixlex.functions import vectors
from pixlex.operators import assignment, centroids, histograms, kmeans, seeding
from pixlex.operators.descriptors import POINT_KEY
from pixlex.plans.collection import Collection
from pixlex.schemas import DESCRIPTOR_DIM
from pixlex.workspace import materialize

NUM_WORDS = 3


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each descriptor's squared L2 norm to identify zero or unnormalized vectors."""
    dist2 = vectors.squared_distance(
        "vec", vectors.vector_literal([0] * DESCRIPTOR_DIM)
    )
    return Collection(spark, data_dir).points().select(*POINT_KEY, dist2.alias("dist2"))


def min_squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each descriptor's squared distance to its nearest codebook centroid."""
    collection = Collection(spark, data_dir)
    return assignment.min_squared_distance(
        collection.points().drop("file_name"), collection.codebook()
    )


def init_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three initial centroids uniformly at random."""
    return seeding.init_uniform(Collection(spark, data_dir).points(), NUM_WORDS)


def sample_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the next descriptor that k-means++ would add to the codebook, weighted by squared distance."""
    return seeding.sample_weighted(min_squared_distance(spark, data_dir), "dist2").drop(
        "draw"
    )


def init_kmeans_pp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three initial centroids with k-means++."""
    return seeding.init_kmeans_pp(Collection(spark, data_dir).points(), NUM_WORDS)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest cluster, keeping the vector column."""
    collection = Collection(spark, data_dir)
    return assignment.assign_clusters(collection.points(), collection.codebook())


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean vector and point count of each cluster."""
    collection = Collection(spark, data_dir)
    return centroids.update_centroids(
        assignment.assign_clusters(
            collection.points().select("vec"), collection.codebook()
        )
    )


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss as the total shift between the codebook centroids and their updated means."""
    return centroids.centroid_shift(
        Collection(spark, data_dir).codebook(), update_centroids(spark, data_dir)
    )


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's member count and its first and last image names."""
    members = centroids.cluster_members(
        Collection(spark, data_dir).quantized("file_name")
    )
    return members.groupBy("cluster_id").agg(
        F.sum(size("images")).alias("n_members"),
        F.min(element_at("images", 1)).alias("first_image"),
        F.max(element_at("images", -1)).alias("last_image"),
    )


def iteration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an iteration snapshot with the DataFrame operators, replacing each member list with its size."""
    collection = Collection(spark, data_dir)
    updated_centroids = materialize(update_centroids(spark, data_dir))
    members = centroids.cluster_members(collection.quantized("file_name"))
    snapshot = centroids.iteration_summary(
        updated_centroids,
        members,
        centroids.centroid_shift(collection.codebook(), updated_centroids).scalar(),
    )
    return snapshot.groupBy("cluster_id").agg(
        any_value("centroid").alias("centroid"),
        F.sum(size("images")).alias("cluster_size"),
        any_value("loss").alias("loss"),
    )


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means from three uniformly sampled centroids and return its history without writing snapshots."""
    return kmeans.fit_kmeans(
        Collection(spark, data_dir).points(), NUM_WORDS, init="uniform"
    ).history(spark)


def quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each descriptor to its visual word, returning only the point key and cluster ID."""
    return Collection(spark, data_dir).quantized(*POINT_KEY).drop("dist2")


def cluster_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count descriptors per image and cluster."""
    return histograms.cluster_histogram(
        Collection(spark, data_dir).quantized("file_name")
    )


def rank_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clusters of each extraction record that has a file name."""
    collection = Collection(spark, data_dir)
    named_extractions = collection.descriptors().filter("file_name IS NOT NULL")
    return histograms.rank_row_clusters(
        named_extractions.select("record_id", "features"), collection.codebook()
    )
