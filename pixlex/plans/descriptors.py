"""Analyses that load, validate and maintain descriptors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from pixlex.jobs import descriptors as jobs
from pixlex.jobs.upkeep import refresh
from pixlex.plans.collection import Collection, bucket_index
from pixlex.sources.current import read_current_descriptors, upsert_descriptors
from pixlex.sources.text_vectors import write_lines
from pixlex.workspace import create_scratch_folder

UPSERT_BATCHES = 3


def export_vector_lines(spark: SparkSession, data_dir: str) -> str:
    """Write the ``vector_lines`` table as text files in a scratch folder and return their path."""
    text_path = f"{create_scratch_folder(spark, 'vectors')}/text"
    write_lines(Collection(spark, data_dir).table("vector_lines"), text_path)
    return text_path


def flatten_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as a points table with one row per valid descriptor."""
    source_path = Collection(spark, data_dir).path("image_descriptors")
    return jobs.flatten(
        spark, source_path, f"{create_scratch_folder(spark, 'points')}/points"
    )


def validate_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and report the invalid rows and vectors that would break or distort training and search."""
    source_path = Collection(spark, data_dir).path("image_descriptors")
    return jobs.validate(
        spark, source_path, f"{create_scratch_folder(spark, 'validation')}/descriptors"
    )


def parse_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vectors of any dimension from text files, quarantining invalid lines."""
    text_path = export_vector_lines(spark, data_dir)
    return jobs.load_text_vectors(spark, text_path, f"{text_path}-rejected")


def upsert_descriptor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive in out-of-order batches into a table of each image's latest extraction."""
    current = read_current_descriptors(spark, _upsert_archive_batches(spark, data_dir))
    return current.select(
        "file_name", "record_id", "features", size("features").alias("n_descriptors")
    )


def refresh_vocabulary_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive, refine the vocabulary on the latest extractions, and publish it with a new index."""
    codebook_path = Collection(spark, data_dir).path("codebook")
    return refresh(
        spark,
        _upsert_archive_batches(spark, data_dir),
        codebook_path,
        create_scratch_folder(spark, "published"),
    )


def _upsert_archive_batches(spark: SparkSession, data_dir: str) -> str:
    descriptors = Collection(spark, data_dir).descriptors()
    table_path = create_scratch_folder(spark, "current-descriptors")
    for batch_id in range(UPSERT_BATCHES):
        upsert_descriptors(
            descriptors.filter(bucket_index("record_id", UPSERT_BATCHES) == batch_id),
            table_path,
        )
    return table_path
