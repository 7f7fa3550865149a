"""Jobs that load annotation documents into catalogs and label tables."""

from pyspark.sql import DataFrame, SparkSession

from pixlex.jobs.arguments import check_paths
from pixlex.operators.annotations import (
    annotation_pairs,
    category_catalog,
    image_catalog,
    build_load_report,
)
from pixlex.operators.labels import label_facts
from pixlex.sources.annotations import read_annotations
from pixlex.sources.labels import LIST_FOLDERS, read_label_lists, write_label_tables
from pixlex.sources.tables import write_table
from pixlex.workspace import materialize


def build_labels(spark: SparkSession, annotations: str, output: str) -> DataFrame:
    """Write label facts and per-image label lists as CSV, quarantining malformed documents.

    Returns both label list tables, read back from the output and joined on ``image_path``.
    """
    check_paths(spark, [annotations], output)
    write_label_tables(
        label_facts(_ingest_annotations(spark, annotations, output)), output
    )
    left, right = (
        read_label_lists(spark, f"{output}/{subdir}", kind)
        for kind, subdir in LIST_FOLDERS.items()
    )
    return left.join(right, "image_path")


def load_annotations(spark: SparkSession, annotations: str, output: str) -> DataFrame:
    """Parse annotation documents once into Parquet tables of images, categories and annotated objects.

    Returns the load report, with one row per document.
    """
    check_paths(spark, [annotations], output)
    parsed = _ingest_annotations(spark, annotations, output)
    write_table(image_catalog(parsed), f"{output}/images")
    write_table(category_catalog(parsed), f"{output}/categories")
    write_table(annotation_pairs(parsed), f"{output}/annotations")
    return build_load_report(parsed, "document")


def _ingest_annotations(
    spark: SparkSession, annotations: str, output: str
) -> DataFrame:
    parsed = materialize(read_annotations(spark, annotations))
    write_table(
        parsed.filter("NOT loaded").select("document", "body"), f"{output}/rejected"
    )
    return parsed
