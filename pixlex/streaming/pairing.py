"""Streaming join of image files with the annotation documents that list them, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    explode,
    flatten,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from pixlex.functions.names import base_name
from pixlex.operators.annotations import extract_image_records, parse_annotations
from pixlex.operators.bounds import broadcast_if_small, join_lookup
from pixlex.sources.batch_log import FAN_IN, BatchLog
from pixlex.sources.generations import GENERATION_COLUMN, GenerationStore
from pixlex.streaming.runner import start
from pixlex.workspace import scratch_scope

FILES_SCHEMA = "name string, path string"
LISTINGS_SCHEMA = "name string, doc_id long, category_ids array<long>"
PAIRS_SCHEMA = "path string, doc_id long, category_ids array<long>"


def start_file_annotation_join(
    files: DataFrame,
    documents: DataFrame,
    output: str,
    interval: str | None = None,
    fan_in: int = FAN_IN,
) -> StreamingQuery:
    """Join files to documents on file name, appending a ``PAIRS_SCHEMA`` row with the categories for each match.

    Either side can arrive arbitrarily late, so previously seen names are kept in narrow tables rather than in the
    state store, where a hot key would skew one partition. Each micro-batch broadcasts its new rows, so those tables
    are scanned but not shuffled unless the batch is too large to broadcast. They are compacted ``fan_in`` folders at
    a time; ``fan_in`` must not change between restarts.
    """
    spark = files.sparkSession
    seen_files = BatchLog(spark, f"{output}/seen_files", FILES_SCHEMA, fan_in)
    seen_listings = BatchLog(spark, f"{output}/seen_listings", LISTINGS_SCHEMA, fan_in)
    pair_store = GenerationStore(spark, f"{output}/pairs")

    @scratch_scope()
    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        docs_df = batch_df.filter("doc_id IS NOT NULL")
        seen_ids_df = seen_listings.before(batch_id).select("doc_id")
        seen_ids_df = seen_ids_df.join(
            broadcast_if_small(docs_df.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        ).distinct()
        seen_listings.append(
            batch_id,
            _extract_listings(docs_df).join(seen_ids_df, "doc_id", "left_anti"),
        )
        seen_files.append(
            batch_id,
            batch_df.filter("path IS NOT NULL").select(
                base_name("path").alias("name"), "path"
            ),
        )

        new_file_pairs_df = join_lookup(
            seen_listings.before(batch_id + 1), seen_files.batch(batch_id), "name"
        )
        new_listing_pairs_df = join_lookup(
            seen_files.before(batch_id), seen_listings.batch(batch_id), "name"
        )
        columns = ["path", "doc_id", "category_ids"]
        pair_store.write_once(
            batch_id,
            new_file_pairs_df.select(columns).union(
                new_listing_pairs_df.select(columns)
            ),
        )

    combined_df = files.select("path").unionByName(documents, allowMissingColumns=True)
    return start(combined_df.writeStream.foreachBatch(join_batch), output, interval)


def read_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the pairs written so far by ``start_file_annotation_join``."""
    return (
        GenerationStore(spark, f"{output}/pairs")
        .read(PAIRS_SCHEMA)
        .drop(GENERATION_COLUMN)
    )


def _extract_listings(documents: DataFrame) -> DataFrame:
    exploded_df = extract_image_records(parse_annotations(documents)).withColumn(
        "name", explode("names")
    )
    categories = sort_array(array_distinct(flatten(collect_set("category_ids"))))
    return exploded_df.groupBy("name", "doc_id").agg(categories.alias("category_ids"))
