"""Profile how well a vocabulary fits an archive, using quantized points (``file_name``, ``cluster_id``, ``dist2``)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    percentile_approx,
    sqrt,
    struct,
    when,
    xxhash64,
)

from pixlex.operators.histograms import total_image_count, image_frequencies
from pixlex.operators.ranking import rank_large_groups, top_per_group

# The relative rank error of a cluster's approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def compute_word_usage(quantized: DataFrame, codebook: DataFrame) -> DataFrame:
    """Compute descriptor and image counts, max count per image, SSE and ``radius`` per word, including unused words."""
    per_image = quantized.groupBy("cluster_id", "file_name").agg(
        F.count("*").alias("n"),
        F.sum("dist2").alias("sse"),
        F.max("dist2").alias("farthest"),
    )
    usage = per_image.groupBy("cluster_id").agg(
        F.sum("n").alias("n_descriptors"),
        F.count("*").alias("n_images"),
        F.max("n").alias("max_in_image"),
        F.sum("sse").alias("sse"),
        sqrt(F.max("farthest")).alias("radius"),
    )
    word_stats = codebook.select("cluster_id").join(usage, "cluster_id", "left")
    return word_stats.fillna(0, ["n_descriptors", "n_images", "max_in_image", "sse"])


def compute_word_silhouettes(two_nearest: DataFrame) -> DataFrame:
    """Compute each cluster's mean centroid-based ``silhouette`` and its members' most common second-nearest cluster."""
    nearest_dist = sqrt("dist2")
    second_dist = sqrt("rival_dist2")
    silhouette = when(second_dist == 0, 0.0).otherwise(
        (second_dist - nearest_dist) / second_dist
    )
    pair_stats = two_nearest.groupBy("cluster_id", "rival_id").agg(
        F.count("*").alias("n"), F.sum(silhouette).alias("silhouettes")
    )
    return pair_stats.groupBy("cluster_id").agg(
        F.sum("n").alias("n_descriptors"),
        (F.sum("silhouettes") / F.sum("n")).alias("silhouette"),
        min_by("rival_id", struct(-col("n"), "rival_id")).alias("rival_id"),
        (F.max(when(col("rival_id").isNotNull(), col("n"))) / F.sum("n")).alias(
            "rival_share"
        ),
    )


def find_word_exemplars(quantized: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` images per cluster with the descriptors closest to its centroid."""
    min_distances = quantized.groupBy("cluster_id", "file_name").agg(
        F.min("dist2").alias("dist2")
    )
    exemplars = top_per_group(
        min_distances, ["cluster_id"], ["dist2", "file_name"], count
    )
    return exemplars.select("cluster_id", "rank", "file_name", "dist2")


def find_highest_error_images(
    quantized: DataFrame, fraction: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Rank images by descending ``mean_error`` and return the top ``fraction``, rounding the count up."""
    image_errors = quantized.groupBy("file_name").agg(
        F.count("*").alias("n_descriptors"), avg("dist2").alias("mean_error")
    )
    ranked = rank_large_groups(
        image_errors, [], [desc("mean_error"), "file_name"], {"all_images": lit(1)}
    )
    highest_errors = ranked.filter(
        (col("rank") - 1) * fraction.denominator
        < col("all_images") * fraction.numerator
    )
    return highest_errors.select("rank", "file_name", "n_descriptors", "mean_error")


def classify_words(
    histogram: DataFrame,
    codebook: DataFrame,
    stop_threshold: Fraction = Fraction(1, 2),
    rare_threshold: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Add ``n_images``, ``n_descriptors`` and ``status`` (``stop``, ``rare`` or ``kept``) to the codebook.

    The status depends on the word's document frequency: the fraction of all images that contain it.
    """
    n_images = col("n_images")
    total_images = total_image_count(histogram)
    status = (
        when(
            n_images * stop_threshold.denominator
            > total_images * stop_threshold.numerator,
            "stop",
        )
        .when(
            n_images * rare_threshold.denominator
            >= total_images * rare_threshold.numerator,
            "kept",
        )
        .otherwise("rare")
    )
    word_stats = codebook.join(image_frequencies(histogram), "cluster_id", "left")
    return word_stats.fillna(0, ["n_images", "n_descriptors"]).withColumn(
        "status", status
    )


def compute_distance_quantiles(
    quantized: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute ``n_descriptors`` and approximate ``dist2`` percentiles (``p50``, ``p90``, etc.) per cluster."""
    probabilities = [percentile / 100 for percentile in percentiles]
    cluster_stats = quantized.groupBy("cluster_id").agg(
        F.count("*").alias("n_descriptors"),
        percentile_approx("dist2", probabilities, QUANTILE_ACCURACY).alias("values"),
    )
    percentile_cols = [
        col("values")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return cluster_stats.select("cluster_id", "n_descriptors", *percentile_cols)


def build_daily_image_sketches(quantized: DataFrame) -> DataFrame:
    """Aggregate ``n_descriptors`` and a mergeable HLL sketch of ``images`` per cluster and ``day`` of ``extracted_at``."""
    # Hash the file names because HLL sketches ignore empty strings.
    image_sketch = hll_sketch_agg(xxhash64("file_name"), SKETCH_BITS)
    daily_groups = quantized.groupBy(
        "cluster_id", col("extracted_at").cast("date").alias("day")
    )
    return daily_groups.agg(
        F.count("*").alias("n_descriptors"), image_sketch.alias("images")
    )


def estimate_distinct_images(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate ``n_images`` per cluster and ``period`` (a date, ``undated`` or ``all``)."""
    periods = array(coalesce(col("day").cast("string"), lit("undated")), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("cluster_id", "period")
        .agg(
            F.sum("n_descriptors").alias("n_descriptors"),
            hll_sketch_estimate(hll_union_agg("images")).alias("n_images"),
        )
    )
