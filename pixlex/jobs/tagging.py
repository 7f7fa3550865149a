"""Jobs that train a tagger on annotated images and predict tags for new images from pixel data alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, size, startswith, substr

from pixlex.jobs.arguments import check_counts, check_paths
from pixlex.operators.classifier import CLASSIFIER_SCHEMA, fit_classifier, score_labels
from pixlex.operators.codebook import word_ids
from pixlex.operators.descriptors import explode_vectors
from pixlex.operators.extraction import (
    decode_grayscale,
    extract_raster_descriptors,
    drop_unusable_images,
)
from pixlex.operators.histograms import count_words, build_bags_of_words
from pixlex.operators.labels import build_category_map, label_facts, join_member_labels
from pixlex.operators.ranking import top_per_group
from pixlex.operators.vocabularies import train_vocabularies
from pixlex.sources.annotations import read_annotations
from pixlex.sources.generations import GenerationStore
from pixlex.sources.images import decode_unsupported_images, read_images
from pixlex.sources.snapshots import read_codebook, write_codebook
from pixlex.sources.tables import write_table
from pixlex.workspace import materialize

MIN_SIDE = 32
DEFAULT_VOCABULARY_SIZE = 400


def train_tagger(
    spark: SparkSession,
    images: str,
    annotations: str,
    output: str,
    words: int = DEFAULT_VOCABULARY_SIZE,
) -> DataFrame:
    """Train a visual vocabulary and a category classifier on annotated image files, and save them together."""
    check_counts(words=words)
    check_paths(spark, [images, annotations], output)
    labels = build_category_map(
        label_facts(materialize(read_annotations(spark, annotations)))
    )
    return fit_tagger(read_images(spark, images), labels, output, words)


def tag_files(
    spark: SparkSession, images: str, tagger: str, output: str, count: int = 3
) -> DataFrame:
    """Predict the top categories for each valid image file with a saved tagger and write the results."""
    check_counts(count=count)
    check_paths(spark, [images, tagger], output)
    return write_table(tag_images(read_images(spark, images), tagger, count), output)


def fit_tagger(
    images: DataFrame,
    labels: DataFrame,
    tagger: str,
    words: int = DEFAULT_VOCABULARY_SIZE,
) -> DataFrame:
    """Train a tagger on the valid images listed in the label map, save it and return its classifier.

    The vocabulary and classifier are committed as one generation under ``tagger``, so a failure cannot mix versions.
    """
    labelled = join_member_labels(
        _extract_valid_features(images), labels, hot=True
    ).filter(size("labels") > 0)
    points = explode_vectors(labelled, "file_name")
    model_dir = GenerationStore(images.sparkSession, tagger).next_folder()
    codebook = write_codebook(
        train_vocabularies(points, [words], key=("file_name", "pos")),
        model_dir / "codebook",
    )
    vocabulary = word_ids(codebook)
    bags = _build_bags_of_words(labelled, codebook).join(
        labelled.select("file_name", "labels"), "file_name"
    )
    classifier = write_table(fit_classifier(bags, vocabulary), model_dir / "classifier")
    model_dir.mark_complete()
    return classifier


def tag_images(images: DataFrame, tagger: str, count: int = 3) -> DataFrame:
    """Return ``path``, ``rank``, ``label`` and ``score`` for the top ``count`` labels of each valid image."""
    spark = images.sparkSession
    if (model_dir := GenerationStore(spark, tagger).latest()) is None:
        raise FileNotFoundError(f"no tagger has been saved at {tagger}")
    codebook = read_codebook(spark, model_dir / "codebook")
    classifier = spark.read.schema(CLASSIFIER_SCHEMA).parquet(f"{model_dir}/classifier")
    scores = score_labels(
        _build_bags_of_words(_extract_valid_features(images), codebook),
        classifier,
        word_ids(codebook),
    )
    top_labels = top_per_group(scores, ["file_name"], [desc("score"), "label"], count)
    return top_labels.select(col("file_name").alias("path"), "rank", "label", "score")


def _extract_valid_features(images: DataFrame) -> DataFrame:
    """Materialize ``features`` for images that are intact, at least ``MIN_SIDE`` per side and not a solid colour."""
    rasters = decode_grayscale(images)
    fallback_rasters = decode_unsupported_images(images)
    rasters = drop_unusable_images(
        rasters if fallback_rasters is None else rasters.unionByName(fallback_rasters)
    )
    is_non_uniform = ~startswith("pixels", substr("pixels", lit(2)))
    valid_rasters = rasters.filter(
        (least("height", "width") >= MIN_SIDE) & is_non_uniform
    )
    return materialize(
        extract_raster_descriptors(valid_rasters).select(
            col("path").alias("file_name"), "features"
        )
    )


def _build_bags_of_words(image_features: DataFrame, codebook: DataFrame) -> DataFrame:
    """Build a bag of words per image. Images without keypoints get zero counts, and hence the most common labels."""
    placeholder_word = codebook.select(F.min("cluster_id")).scalar()
    zero_counts = image_features.filter(size("features") == 0).select(
        "file_name", placeholder_word, lit(0)
    )
    histogram = count_words(
        explode_vectors(image_features, "file_name"), codebook
    ).union(zero_counts)
    return build_bags_of_words(histogram.filter("cluster_id IS NOT NULL"))
