"""Streaming ingestion of image files and descriptor rows into descriptor tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    md5,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from pixlex.functions.vectors import filter_valid_vectors
from pixlex.operators.extraction import OK, extract_descriptors
from pixlex.schemas import DESCRIPTORS_SCHEMA
from pixlex.sources.descriptors import to_descriptor_rows
from pixlex.sources.tables import parquet_options
from pixlex.streaming.runner import start

EXTRACTIONS_SCHEMA = "file_name string, modified_at timestamp_ntz, features array<array<double>>, status string"


def start_extraction(
    files: DataFrame,
    output: str,
    partitions: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Extract descriptors from incoming files into a descriptor table partitioned by ``status``.

    Set ``partitions`` to repartition micro-batches that are otherwise too small to use the whole cluster.
    """
    extracted_df = extract_descriptors(
        files.repartition(partitions, "path") if partitions else files
    )
    return _start_table_sink(to_descriptor_rows(extracted_df), output, interval)


def read_extractions(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of ``start_extraction``, including rows for unusable files."""
    return spark.read.schema(EXTRACTIONS_SCHEMA).parquet(str(output))


def start_intake(
    descriptors: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and store incoming descriptor rows, keeping only their valid descriptors.

    Rows are duplicates if they have the same file name, extraction time and valid descriptors. Invalid rows are
    quarantined unchanged with ``status`` set to ``no_name`` or ``no_descriptors``. The state store holds one 16-byte
    fingerprint per stored row.
    """
    # Exploding a one-element array stops the optimizer from re-evaluating the filter for every use of the result.
    validated_df = descriptors.withColumn(
        "sound", explode(array(filter_valid_vectors("features")))
    )
    status = (
        when(col("file_name").isNull(), "no_name")
        .when(size("sound") == 0, "no_descriptors")
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    content = struct(
        "file_name",
        col("extracted_at").cast("string"),
        xxhash64("sound"),
        F.hash("sound"),
    )
    dedup_key = when(is_valid, to_json(content)).otherwise(
        col("record_id").cast("string")
    )
    fingerprinted_df = validated_df.withColumn("status", status).select(
        "record_id",
        "file_name",
        "extracted_at",
        when(is_valid, col("sound")).otherwise(col("features")).alias("features"),
        "status",
        unhex(md5(dedup_key)).alias("fingerprint"),
    )
    deduplicated_df = fingerprinted_df.filter(
        _is_first_in_batch("fingerprint")
    ).dropDuplicates(["fingerprint"])
    return _start_table_sink(deduplicated_df.drop("fingerprint"), output, interval)


def read_intake(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows written by ``start_intake``, including their ``status``."""
    return spark.read.schema(f"{DESCRIPTORS_SCHEMA}, status string").parquet(
        str(output)
    )


def _is_first_in_batch(key_column: str) -> Column:
    """Return a column that is true for the first occurrence of each key in an Arrow batch.

    Streaming deduplication has no map-side combine, so a heavily duplicated key would skew the shuffle onto one task.
    """

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        # Dictionary indices are assigned in order of first appearance, so each new key raises the running maximum.
        running_max = np.maximum.accumulate(
            keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        return pa.array(np.diff(running_max, prepend=-1) > 0)

    return is_first.asNondeterministic()(key_column)


def _start_table_sink(
    df: DataFrame, output: str, interval: str | None
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .partitionBy("status")
        .options(path=str(output), **parquet_options(df))
    )
    return start(writer, output, interval)
