"""Analyses that group archive images by their visual words."""

from pyspark.sql import DataFrame, SparkSession

from pixlex.operators.codebook import Codebook, word_ids
from pixlex.operators.histograms import build_bags_of_words
from pixlex.operators.lookalikes import build_neighbour_graph
from pixlex.operators.similarity import group_into_scenes, similar_pairs
from pixlex.operators.themes import (
    fit_topics,
    cluster_image_themes,
    infer_topic_mixtures,
)
from pixlex.plans.collection import Collection
from pixlex.workspace import materialize


def similar_image_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all near-duplicate image pairs (Jaccard similarity >= 0.8), such as retakes of one scene."""
    return similar_pairs(Collection(spark, data_dir).histogram())


def scene_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group images into scenes: connected components of the pairs with Jaccard similarity >= 0.8."""
    return group_into_scenes(Collection(spark, data_dir).histogram())


def image_neighbour_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five neighbours for each image by the cosine similarity of their word counts."""
    return build_neighbour_graph(
        build_bags_of_words(Collection(spark, data_dir).histogram())
    )


def cluster_images_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the images into 12 themes with k-means."""
    collection = Collection(spark, data_dir)
    return cluster_image_themes(
        build_bags_of_words(collection.histogram()), word_ids(collection.codebook())
    )


def discover_visual_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 12 pLSA topics. Rows of ``kind`` "topic" hold word weights; rows of ``kind`` "image" hold topic weights."""
    collection = Collection(spark, data_dir)
    bags = materialize(build_bags_of_words(collection.histogram()))
    vocabulary = word_ids(collection.codebook())
    model = fit_topics(bags, vocabulary)
    topics = Codebook.numbered(model).to_frame(spark)
    return topics.selectExpr(
        "'topic' AS kind", "string(cluster_id) AS name", "centroid AS weights"
    ).union(
        infer_topic_mixtures(bags, vocabulary, model).selectExpr(
            "'image'", "file_name", "weights"
        )
    )
