"""Analyses that evaluate the stored vocabulary on the image archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from pixlex.operators import profiling
from pixlex.operators.assignment import two_nearest_clusters
from pixlex.operators.cooccurrence import word_pairs
from pixlex.operators.evaluation import label_agreement
from pixlex.operators.histograms import count_words
from pixlex.plans.collection import Collection
from pixlex.sources.snapshots import write_codebook
from pixlex.sources.tables import write_table
from pixlex.workspace import materialize, create_scratch_folder


def visual_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each visual word to find empty, dominant, bursty and high-variance clusters."""
    collection = Collection(spark, data_dir)
    return profiling.compute_word_usage(
        collection.quantized("file_name"), collection.codebook()
    )


def codebook_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's silhouette score and its most frequent second-nearest cluster."""
    collection = Collection(spark, data_dir)
    return profiling.compute_word_silhouettes(
        two_nearest_clusters(collection.points().select("vec"), collection.codebook())
    )


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most representative images for each visual word."""
    return profiling.find_word_exemplars(
        Collection(spark, data_dir).quantized("file_name")
    )


def poorly_described_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1% of images with the highest mean quantization error."""
    return profiling.find_highest_error_images(
        Collection(spark, data_dir).quantized("file_name")
    )


def codebook_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each word against the super-categories of the images that use it."""
    collection = Collection(spark, data_dir)
    return label_agreement(collection.histogram(), collection.labels())


def visual_word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the image count and lift for each pair of co-occurring visual words."""
    return word_pairs(Collection(spark, data_dir).histogram())


def prune_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the vocabulary without stop words and rare words, and report cluster sizes before and after reassignment."""
    collection = Collection(spark, data_dir)
    words_df = materialize(
        profiling.classify_words(
            materialize(collection.histogram()), collection.codebook()
        )
    )
    pruned_codebook_df = write_codebook(
        words_df.filter("status = 'kept'"),
        f"{create_scratch_folder(spark, 'pruned')}/codebook",
    )
    return words_df.join(
        count_words(collection.points(), pruned_codebook_df, by=[]),
        "cluster_id",
        "left",
    ).select(
        "cluster_id",
        "n_images",
        "status",
        col("n_descriptors").alias("size_before"),
        coalesce("n", lit(0)).alias("size_after"),
    )


def approximate_images_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's distinct image count, per day and overall, from stored daily sketches."""
    sketches_df = profiling.build_daily_image_sketches(
        Collection(spark, data_dir).quantized("file_name", "extracted_at")
    )
    return profiling.estimate_distinct_images(
        write_table(sketches_df, f"{create_scratch_folder(spark, 'sketches')}/daily")
    )


def approximate_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each cluster's squared distances, as thresholds for weak matches."""
    return profiling.compute_distance_quantiles(Collection(spark, data_dir).quantized())
