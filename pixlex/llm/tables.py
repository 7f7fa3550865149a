"""Schemas and a reader for the corpus tables, plus the document column helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from pixlex.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}
ROW_KEY_TYPE = "struct<doc_id: long, text_hash: int>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and select the columns listed in its schema, keeping their stored types."""
    return spark.read.parquet(table_path(data_dir, name)).select(
        [field.split()[0] for field in TABLES[name].split(", ")]
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text_or_empty())


def row_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("text_hash"),
    )
