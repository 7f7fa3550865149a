"""Analyses that relate visual words to labels, and predict labels from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, size

from pixlex.jobs.tagging import fit_tagger, tag_images
from pixlex.operators.classifier import fit_classifier, score_labels
from pixlex.operators.codebook import word_ids
from pixlex.operators.histograms import IMAGE_KEY, build_bags_of_words
from pixlex.operators.labels import build_category_map, label_facts, join_member_labels
from pixlex.operators.tagging import (
    fit_naive_bayes,
    predict_naive_bayes,
    find_discriminative_words,
    suggest_labels,
)
from pixlex.plans.collection import Collection, period_index
from pixlex.sources.tables import write_table
from pixlex.workspace import materialize, create_scratch_folder, ensure_min_partitions

HOLDOUT_MODULUS = 5
TAGGING_START_DATE = "2024-03-22"


def suggest_query_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three categories for each query image, based on the labels of the images in its clusters."""
    collection = Collection(spark, data_dir)
    return suggest_labels(
        collection.histogram(),
        collection.query_histogram(),
        collection.labels("category_name", distinct=True),
    )


def category_signature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most discriminative visual words for each category."""
    collection = Collection(spark, data_dir)
    return find_discriminative_words(
        collection.histogram(), collection.labels("category_name", distinct=True)
    )


def label_images_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a super-category for every image, labelled or not, using naive Bayes over its visual words."""
    collection = Collection(spark, data_dir)
    images_df = materialize(
        join_member_labels(
            build_bags_of_words(collection.histogram()),
            collection.labels(distinct=True),
        )
    )
    bags_df = images_df.withColumn("labelled", size("labels") > 0).drop("labels")
    return predict_naive_bayes(
        bags_df, fit_naive_bayes(images_df), word_ids(collection.codebook())
    )


def learn_image_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a super-category classifier, and score the holdout set.

    Labelled images whose minimum ``record_id`` is divisible by five are held out; the rest form the training set.
    """
    collection = Collection(spark, data_dir)
    min_record_id = F.min("record_id").alias("record_id")
    quantized_df = collection.quantized("file_name", "record_id")
    histogram_df = quantized_df.groupBy("file_name", "cluster_id").agg(
        count("*").alias("n"), min_record_id
    )
    images_df = join_member_labels(
        build_bags_of_words(histogram_df, IMAGE_KEY, min_record_id),
        collection.labels(distinct=True),
    )
    images_df = materialize(images_df.filter(size("labels") > 0))
    vocabulary = word_ids(collection.codebook())

    is_holdout = col("record_id") % HOLDOUT_MODULUS == 0
    model_path = f"{create_scratch_folder(spark, 'classifier')}/model"
    model_df = write_table(
        fit_classifier(images_df.filter(~is_holdout), vocabulary), model_path
    )
    scored_df = score_labels(images_df.filter(is_holdout), model_df, vocabulary)
    return scored_df.select(
        "file_name",
        "label",
        array_contains("labels", col("label")).alias("actual"),
        "score",
    )


def tag_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tagger on annotated files before the cutoff date, and tag later files from pixels alone."""
    collection = Collection(spark, data_dir)
    output_dir = create_scratch_folder(spark, "tagger")
    labels_df = materialize(
        build_category_map(label_facts(materialize(collection.annotations())))
    )
    period = period_index("modified_at", TAGGING_START_DATE)
    train_df, test_df = (
        ensure_min_partitions(
            collection.table("image_files")
            .filter(period == index)
            .select("path", "content")
        )
        for index in (0, 1)
    )
    fit_tagger(train_df, labels_df, f"{output_dir}/tagger")
    tags_df = write_table(
        tag_images(test_df, f"{output_dir}/tagger"), f"{output_dir}/tags"
    )
    labelled_tags_df = join_member_labels(
        tags_df.withColumn("file_name", col("path")),
        labels_df,
        on_missing="null",
        hot=True,
    )
    return labelled_tags_df.select(
        *tags_df.columns, array_contains("labels", col("label")).alias("actual")
    )
