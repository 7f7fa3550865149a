"""Flat exports for users and downstream tools: Parquet or CSV reports, and search results as text."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string

REPORT_FORMATS = ("parquet", "csv")
# RFC 4180 quoting with a header. Values are never trimmed.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a random sentinel for nullValue, because the default would read empty strings as null.
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": uuid.uuid4().hex,
}
# Format of a search result line: the cluster ID and the number of descriptors assigned to it.
RESULT_LINE_FORMAT = "(%d, %d)"


def write_report(
    report: DataFrame, path: str, format: str = "parquet", mode: str = "overwrite"
) -> None:
    """Write a flat table as Parquet, or as CSV with a header."""
    report.write.save(
        str(path),
        _validate_format(format),
        mode,
        **(CSV_OPTIONS if format == "csv" else {}),
    )


def read_report(
    spark: SparkSession, path: str, schema: str, format: str = "parquet"
) -> DataFrame:
    """Read a report with an explicit schema. In CSV, ``""`` is the empty string and an unquoted empty field is null."""
    return spark.read.load(
        str(path),
        _validate_format(format),
        schema,
        **(CSV_READ_OPTIONS if format == "csv" else {}),
    )


def format_result_line() -> Column:
    """Format a ranked cluster row as text, such as ``(17, 4)``."""
    return format_string(RESULT_LINE_FORMAT, "cluster_id", "n")


def write_search_results(
    hits: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite"
) -> None:
    """Write one text file of ``format_result_line`` rows per search, in rank order, partitioned by ``partition_by``."""
    sorted_hits = hits.repartition(*partition_by).sortWithinPartitions(
        *partition_by, "rank"
    )
    sorted_hits.select(*partition_by, format_result_line()).write.mode(
        mode
    ).partitionBy(*partition_by).text(str(path))


def _validate_format(format: str) -> str:
    if format not in REPORT_FORMATS:
        raise ValueError(f"format must be one of {REPORT_FORMATS}, not {format!r}")
    return format
