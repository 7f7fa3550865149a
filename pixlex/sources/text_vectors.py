"""Text files with one vector per line: an id followed by the values, separated by single spaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    replace,
    size,
    split,
    when,
)

from pixlex.functions.vectors import is_finite

# Possessive quantifiers keep matching iterative, so long lines cannot overflow the stack.
NUMBER_PATTERN = r"[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
VECTOR_LINE_PATTERN = rf"\A{NUMBER_PATTERN}(?: {NUMBER_PATTERN})++\z"
# Ids are written as doubles, which represent integers exactly only below this limit.
MAX_ID = 2.0**53


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Add ``id``, ``vec`` and ``dimension`` parsed from ``line``. All are null for malformed or non-finite input.

    ``id`` is the first number truncated toward zero, or null if it is too large to be represented exactly.
    """
    parsed = when(
        col("line").rlike(VECTOR_LINE_PATTERN),
        split("line", " ").try_cast("array<double>"),
    )
    # Exploding a one-element array stops the optimizer from repeating the parse for every column and filter.
    parsed_df = lines.withColumn("numbers", explode(array(parsed)))
    values = col("numbers")
    is_valid = is_finite(values)
    raw_id = get(values, 0)
    return parsed_df.select(
        *lines.columns,
        when(is_valid & (F.abs(raw_id) < MAX_ID), raw_id.try_cast("long")).alias("id"),
        when(is_valid, F.slice(values, 2, size(values))).alias("vec"),
        when(is_valid, size(values) - 1).alias("dimension"),
    )


def read_text_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` and parse each ``line`` with ``parse_vector_lines``."""
    return parse_vector_lines(spark.read.text(str(path), lineSep="\n").toDF("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the ``line`` column as text files, escaping embedded newlines so each row stays on one line."""
    lines.select(replace("line", lit("\n"), lit(r"\n"))).write.mode(mode).text(
        str(path), lineSep="\n"
    )
