"""VLAD (Jégou et al., 2010): encode an image as the sum of its descriptor residuals per visual word."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, transform, when, zip_with

from pixlex.functions.vectors import squared_length, vector_sum
from pixlex.operators.assignment import assign_clusters
from pixlex.operators.bounds import join_lookup
from pixlex.schemas import DESCRIPTOR_DIM


def compute_image_residuals(
    points: DataFrame, codebook: DataFrame, width: int = DESCRIPTOR_DIM
) -> DataFrame:
    """Compute the descriptor count ``n`` and summed ``residual`` per image and assigned cluster.

    Each image's residuals are jointly L2-normalized, unless they are all zero.
    """
    descriptor_sums = (
        assign_clusters(points, codebook)
        .groupBy("file_name", "cluster_id")
        .agg(count("*").alias("n"), vector_sum("vec", width).alias("sums"))
    )
    residuals = zip_with(
        "sums", "centroid", lambda total, centre: total - col("n") * centre
    )
    norm = sqrt(F.sum(squared_length("offsets")).over(Window.partitionBy("file_name")))
    return (
        join_lookup(
            descriptor_sums, codebook.select("cluster_id", "centroid"), "cluster_id"
        )
        .withColumn("offsets", residuals)
        .withColumn("length", when(norm > 0, norm).otherwise(1.0))
        .withColumn("residual", transform("offsets", lambda x: x / col("length")))
        .select("file_name", "cluster_id", "n", "residual")
    )
