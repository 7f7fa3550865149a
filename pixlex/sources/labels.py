"""CSV I/O for the three label tables: facts, super-category lists and category lists."""

from pyspark.sql import DataFrame, SparkSession

from pixlex.operators.labels import LABEL_KINDS, label_lists, build_label_map
from pixlex.sources.reports import read_report, write_report
from pixlex.sources.tables import is_parquet_table
from pixlex.workspace import materialize

FACTS_FOLDER = "label_facts"
LIST_FOLDERS = {
    "super_category": "super_category_lists",
    "category_name": "category_lists",
}


def write_label_tables(facts: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Write the fact table and both label list tables as CSV with headers, in subdirectories of ``root``."""
    facts = materialize(facts)
    write_report(facts, f"{root}/{FACTS_FOLDER}", "csv", mode)
    for label_col in LABEL_KINDS:
        write_report(
            label_lists(facts, [label_col]),
            f"{root}/{LIST_FOLDERS[label_col]}",
            "csv",
            mode,
        )


def read_label_lists(
    spark: SparkSession, path: str, label_col: str = "super_category"
) -> DataFrame:
    """Read ``image_path`` and the comma-separated labels in ``label_col`` from two-column CSV or a Parquet table."""
    return read_report(
        spark,
        path,
        f"image_path string, {label_col} string",
        "parquet" if is_parquet_table(spark, path) else "csv",
    )


def read_label_map(
    spark: SparkSession, path: str, label_col: str = "super_category"
) -> DataFrame:
    """Read label lists as a lookup table from ``image_path`` to ``labels``."""
    return build_label_map(read_label_lists(spark, path, label_col), label_col)
