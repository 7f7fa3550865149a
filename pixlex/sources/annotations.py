"""Read annotation documents from JSON files or a Parquet table with one document per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pixlex.operators.annotations import parse_annotations
from pixlex.schemas import ANNOTATION_DOCS_SCHEMA
from pixlex.sources.folders import read_files
from pixlex.sources.tables import is_parquet_table


def read_annotations(spark: SparkSession, path: str) -> DataFrame:
    """Parse every document at ``path`` against the declared schema; each JSON file is one document.

    Returns the columns of ``parse_annotations`` plus ``document``, which holds the file path or the row's ``doc_id``.
    ``body`` is kept only for documents that could not be loaded.
    """
    if is_parquet_table(spark, path):
        raw_df = spark.read.schema(ANNOTATION_DOCS_SCHEMA).parquet(str(path))
        documents_df = raw_df.select(
            col("doc_id").cast("string").alias("document"), "body"
        )
    else:
        files_df = read_files(spark, path)
        documents_df = files_df.select(
            col("path").alias("document"), col("content").cast("string").alias("body")
        )
    return parse_annotations(documents_df).withColumn(
        "body", when(~col("loaded"), col("body"))
    )
