"""Analyses of annotation documents and label lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, format_string, lit, regexp_extract, size

from pixlex.jobs import labels as jobs
from pixlex.operators.cooccurrence import label_pairs
from pixlex.operators.labels import (
    find_annotation_problems,
    compute_category_counts,
    label_facts,
)
from pixlex.plans.collection import Collection, bucket_index
from pixlex.sources import labels as label_files
from pixlex.sources.current import upsert_labels, read_current_labels
from pixlex.sources.files import write_files
from pixlex.sources.reports import write_report
from pixlex.workspace import materialize, create_scratch_folder

NUM_DELIVERIES = 2


def export_annotation_files(spark: SparkSession, data_dir: str) -> str:
    """Write the deduplicated documents to a scratch folder as ``<doc_id>.json`` and return the folder path."""
    output_dir = create_scratch_folder(spark, "documents")
    documents = (
        Collection(spark, data_dir).table("annotation_docs").dropDuplicates(["doc_id"])
    )
    content = coalesce("body", lit(""))
    write_files(
        documents.select(
            format_string("%d.json", "doc_id").alias("path"), content.alias("content")
        ),
        output_dir,
    )
    return output_dir


def exported_doc_id(path_col: str) -> Column:
    """Extract the ``doc_id`` from the path of a file written by ``export_annotation_files``."""
    return (
        regexp_extract(path_col, r"/(-?[0-9]+)\.json$", 1).cast("long").alias("doc_id")
    )


def build_label_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three CSV label tables and read back each image's category and super-category lists."""
    documents_path = Collection(spark, data_dir).path("annotation_docs")
    return jobs.build_labels(
        spark, documents_path, create_scratch_folder(spark, "labels")
    )


def load_annotation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON documents into flat tables and return the load status and record counts per document."""
    report = jobs.load_annotations(
        spark,
        export_annotation_files(spark, data_dir),
        create_scratch_folder(spark, "catalogs"),
    )
    return report.select(exported_doc_id("document"), *report.columns[1:])


def image_label_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table of annotated images and their categories."""
    return label_facts(materialize(Collection(spark, data_dir).annotations()))


def audit_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records that the label joins would silently drop or duplicate, and image files in no document."""
    collection = Collection(spark, data_dir)
    return find_annotation_problems(
        materialize(collection.annotations()), collection.table("image_files")
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects and images per category to show class imbalance."""
    return compute_category_counts(
        materialize(
            Collection(spark, data_dir).annotations().dropDuplicates(["doc_id"])
        )
    )


def merge_label_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert documents into a table of each image's current categories, batching by ``doc_id`` rather than time."""
    documents = Collection(spark, data_dir).table("annotation_docs")
    table_path = create_scratch_folder(spark, "current-labels")
    for batch_id in range(NUM_DELIVERIES):
        upsert_labels(
            documents.filter(bucket_index("doc_id", NUM_DELIVERIES) == batch_id),
            table_path,
        )
    return read_current_labels(spark, table_path).drop("delivered_at")


def read_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the super-category lists as quoted CSV and read them back as a lookup from image name to labels."""
    path = f"{create_scratch_folder(spark, 'label-lists')}/lists"
    write_report(
        Collection(spark, data_dir)
        .table("label_lists")
        .select("image_path", "super_category"),
        path,
        "csv",
    )
    return label_files.read_label_map(spark, path).withColumn(
        "n_labels", size("labels")
    )


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category co-occurrence within images, which limits the purity any clustering can achieve."""
    return label_pairs(Collection(spark, data_dir).labels("category_name"))
