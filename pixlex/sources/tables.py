"""Helpers for reading a data folder's named Parquet tables and for writing DataFrames as Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixlex import schemas
from pixlex.sources.files import Location

PARQUET_MAGIC = b"PAR1"
TABLE_SCHEMAS = {
    "image_files": schemas.IMAGE_FILES_SCHEMA,
    "camera_files": schemas.IMAGE_FILES_SCHEMA,
    "annotation_docs": schemas.ANNOTATION_DOCS_SCHEMA,
    "image_descriptors": schemas.DESCRIPTORS_SCHEMA,
    "label_lists": schemas.LABEL_LISTS_SCHEMA,
    "cluster_snapshots": schemas.STORED_RUNS_SCHEMA,
    "vector_lines": schemas.VECTOR_LINES_SCHEMA,
    "query_descriptors": schemas.QUERIES_SCHEMA,
    "codebook": schemas.CODEBOOK_SCHEMA,
    "pca_model": schemas.PROJECTION_SCHEMA,
}

# One image's descriptors can take megabytes per row, and Spark's reader decodes up to a whole row group at once.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a ``TABLE_SCHEMAS`` table within a data folder."""
    return f"{folder}/{name}.parquet"


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a Parquet table, as opposed to raw files or nested folders of files.

    Checks for a ``.parquet`` suffix, then falls back to the magic bytes of one file.
    """
    if str(path).rstrip("/").endswith(".parquet"):
        return True
    file = Location(spark, path).first_file()
    return file is not None and file.starts_with(PARQUET_MAGIC)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a data folder using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def parquet_options(df: DataFrame) -> dict:
    """Return writer options: small row groups for tables with descriptor arrays, to limit memory use on read."""
    return SMALL_ROW_GROUP_OPTIONS if "features" in df.columns else {}


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the table at ``path``."""
    df.write.options(**parquet_options(df)).parquet(
        str(path), mode=mode, partitionBy=list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(str(path)).select(df.columns)


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view under the given name, replacing any existing view."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
