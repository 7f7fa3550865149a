"""Pipeline stages that transform annotation documents into label lists."""

from pyspark.sql import DataFrame, SparkSession

from pixlex.operators import annotations, labels
from pixlex.plans.collection import Collection
from pixlex.plans.labels import image_label_facts
from pixlex.workspace import materialize


def image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (image ID, file name) pairs."""
    return annotations.image_catalog(Collection(spark, data_dir).annotations())


def category_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (category ID, name, super-category) combinations."""
    return annotations.category_catalog(Collection(spark, data_dir).annotations())


def annotation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (image, category) pair of each annotated object, without deduplication."""
    return annotations.annotation_pairs(Collection(spark, data_dir).annotations())


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated (image, category) annotation pairs."""
    return annotations.distinct_pairs(annotation_pairs(spark, data_dir))


def join_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the distinct (image, category) pairs to the category catalog, dropping unknown categories."""
    return _categorize_pairs(materialize(Collection(spark, data_dir).annotations()))


def image_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of each catalog image by file name, without the ID columns."""
    parsed_docs = materialize(Collection(spark, data_dir).annotations())
    facts = labels.join_image_paths(
        _categorize_pairs(parsed_docs), annotations.image_catalog(parsed_docs)
    )
    return facts.select("image_path", *labels.LABEL_KINDS)


def super_category_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's super-categories as a comma-separated string."""
    return labels.super_category_lists(image_label_facts(spark, data_dir))


def category_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's categories as a comma-separated string."""
    return labels.category_lists(image_label_facts(spark, data_dir))


def _categorize_pairs(parsed_docs: DataFrame) -> DataFrame:
    pairs = annotations.distinct_pairs(annotations.annotation_pairs(parsed_docs))
    return labels.join_categories(pairs, annotations.category_catalog(parsed_docs))
