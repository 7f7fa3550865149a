"""Indexing and search analyses over the image archive."""

from pyspark.sql import DataFrame, SparkSession

from pixlex.jobs.search import search_queries
from pixlex.operators.histograms import (
    QUERY_KEY,
    compute_idf,
    rank_clusters,
    compute_tfidf_weights,
    with_shares,
    build_bags_of_words,
)
from pixlex.operators.labels import join_member_labels
from pixlex.operators.matching import match_by_ratio_test
from pixlex.operators.neighbours import find_exact_neighbours
from pixlex.operators.search import (
    compute_retrieval_metrics,
    search_runs,
    find_similar_images,
)
from pixlex.plans.collection import Collection, period_index
from pixlex.sources import indexes
from pixlex.workspace import materialize, create_scratch_folder

INDEX_UPDATED_ON = "2024-03-22"


def search_ranked_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each query image's clusters by descriptor count and write each ranking to a text file."""
    collection = Collection(spark, data_dir)
    output_path = f"{create_scratch_folder(spark, 'search')}/results"
    return search_queries(
        spark,
        collection.path("query_descriptors"),
        collection.path("codebook"),
        output_path,
    )


def rank_clusters_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each archive image's visual words by count and include their relative frequencies."""
    return rank_clusters(with_shares(Collection(spark, data_dir).histogram()))


def image_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each image's visual words."""
    histogram = materialize(Collection(spark, data_dir).histogram())
    return compute_tfidf_weights(histogram, compute_idf(histogram))


def build_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index from clusters to images, with counts and ranks, and read back its postings."""
    index_path = f"{create_scratch_folder(spark, 'index')}/postings"
    return indexes.write_inverted_index(
        Collection(spark, data_dir).histogram(), index_path
    )


def update_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index extractions before ``INDEX_UPDATED_ON``, apply the rest incrementally, and diff the two versions."""
    collection = Collection(spark, data_dir)
    index_path = create_scratch_folder(spark, "live-index")
    versions = []
    for period in range(2):
        batch = collection.descriptors().filter(
            period_index("extracted_at", INDEX_UPDATED_ON) == period
        )
        indexes.update_live_index(batch, collection.codebook(), index_path)
        versions.append(indexes.read_live_index(spark, index_path))
    return indexes.diff_indexes(*versions)


def search_similar_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 archive images per query image by TF-IDF cosine similarity."""
    collection = Collection(spark, data_dir)
    return find_similar_images(collection.histogram(), collection.query_histogram())


def search_with_query_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 archive images after expanding each query with its top 5 initial results."""
    collection = Collection(spark, data_dir)
    return find_similar_images(
        collection.histogram(), collection.query_histogram(), expansion=5
    )


def search_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 member images by cluster histogram overlap for each stored run and query image."""
    collection = Collection(spark, data_dir)
    return search_runs(collection.history(), collection.query_points())


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10 and average precision of visual word overlap search for each query's target category."""
    collection = Collection(spark, data_dir)
    images = join_member_labels(
        build_bags_of_words(collection.histogram()),
        collection.labels("category_name", distinct=True),
    )
    target_categories = collection.table("query_descriptors").select(
        "query_id", "wanted_category"
    )
    queries = build_bags_of_words(collection.query_histogram(), QUERY_KEY).join(
        target_categories, "query_id"
    )
    return compute_retrieval_metrics(images, queries, cutoff=10).withColumnRenamed(
        "precision", "precision_at_10"
    )


def nearest_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 exact nearest neighbours of each query descriptor in the archive."""
    collection = Collection(spark, data_dir)
    return find_exact_neighbours(collection.points(), collection.query_points())


def approximate_nearest_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archive's descriptors and look up 5 approximate nearest neighbours per query descriptor."""
    collection = Collection(spark, data_dir)
    index_path = create_scratch_folder(spark, "neighbour-index")
    indexes.write_neighbour_index(collection.points(), index_path)
    return indexes.search_neighbour_index(collection.query_points(), index_path).drop(
        "file_name"
    )


def match_images_by_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 archive images per query image by number of descriptor matches passing the ratio test."""
    collection = Collection(spark, data_dir)
    return match_by_ratio_test(collection.descriptors(), collection.query_points())
