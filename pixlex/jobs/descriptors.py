"""Jobs that prepare vectors for training: flattening and validating descriptor tables, and reading text files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pixlex.jobs.arguments import check_paths
from pixlex.operators.descriptors import explode_descriptors, validate_descriptors
from pixlex.sources.descriptors import read_descriptors
from pixlex.sources.tables import write_table
from pixlex.sources.text_vectors import read_text_vectors, write_lines

log = logging.getLogger(__name__)


def flatten(spark: SparkSession, descriptors: str, output: str) -> DataFrame:
    """Explode a descriptor table and write it as a point set with one row per valid descriptor."""
    check_paths(spark, [descriptors], output)
    return write_table(
        explode_descriptors(read_descriptors(spark, descriptors)), output
    )


def validate(spark: SparkSession, descriptors: str, output: str) -> DataFrame:
    """Split a descriptor table into valid points and quarantined records in a single pass.

    Writes the partitions ``outcome=clean`` and ``outcome=quarantine``. Returns the quarantined records.
    """
    check_paths(spark, [descriptors], output)
    outcome = when(col("reason").isNull(), "clean").otherwise("quarantine")
    validated = validate_descriptors(read_descriptors(spark, descriptors)).withColumn(
        "outcome", outcome
    )
    quarantined = write_table(validated, output, partition_by=["outcome"]).filter(
        "outcome = 'quarantine'"
    )
    log.info(
        "faults by reason: %s", dict(quarantined.groupBy("reason").count().collect())
    )
    return quarantined.select("record_id", "pos", "file_name", "reason")


def load_text_vectors(
    spark: SparkSession, path: str, rejects_path: str, dimension: int | None = None
) -> DataFrame:
    """Read vectors from text files, writing invalid lines unchanged to ``rejects_path``.

    A valid line has an exact id or, if ``dimension`` is given, that many values regardless of its id.
    """
    check_paths(spark, [path], rejects_path)
    lines = read_text_vectors(spark, path)
    is_valid = (
        col("dimension").eqNullSafe(dimension) if dimension else col("id").isNotNull()
    )
    write_lines(lines.filter(~is_valid), rejects_path)
    return lines.filter(is_valid).select("id", "vec", "dimension")
