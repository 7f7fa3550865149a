"""Stateless streaming searches that process each incoming descriptor row independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixlex.operators.descriptors import explode_descriptors, explode_queries
from pixlex.operators.histograms import (
    QUERY_KEY,
    count_words,
    rank_row_clusters,
    build_bags_of_words,
)
from pixlex.operators.search import overlaps
from pixlex.sources.generations import GENERATION_COLUMN, GenerationStore
from pixlex.streaming.runner import start_foreach_batch
from pixlex.workspace import materialize

RECORD_KEY_COLUMNS = ("record_id", "file_name")
RANKED_CLUSTERS_SCHEMA = (
    "record_id long, cluster_id long, file_name string, n long, rank int"
)
ALERTS_SCHEMA = "query_id long, record_id long, file_name string, overlap double"


def start_cluster_search(
    descriptors: DataFrame,
    codebook: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Rank the clusters for each incoming row and append them to a table."""

    def rank_clusters(batch_df: DataFrame) -> DataFrame:
        return rank_row_clusters(
            batch_df.filter("file_name IS NOT NULL").select(
                *RECORD_KEY_COLUMNS, "features"
            ),
            codebook,
        )

    return start_foreach_batch(descriptors, rank_clusters, output, interval)


def read_ranked_clusters(spark: SparkSession, output: str) -> DataFrame:
    """Read the results written so far by ``start_cluster_search``."""
    return (
        GenerationStore(spark, output)
        .read(RANKED_CLUSTERS_SCHEMA)
        .drop(GENERATION_COLUMN)
    )


def start_saved_search_alerts(
    descriptors: DataFrame,
    queries: DataFrame,
    codebook: DataFrame,
    output: str,
    min_overlap: float = 0.25,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert when an incoming row's bag of words overlaps a saved query's by at least ``min_overlap``."""
    query_bags_df = materialize(
        build_bags_of_words(
            count_words(explode_queries(queries), codebook, QUERY_KEY), QUERY_KEY
        )
    )

    def compute_alerts(batch_df: DataFrame) -> DataFrame:
        record_bags_df = build_bags_of_words(
            count_words(explode_descriptors(batch_df), codebook, RECORD_KEY_COLUMNS),
            RECORD_KEY_COLUMNS,
        )
        return overlaps(record_bags_df, query_bags_df, min_overlap)

    return start_foreach_batch(descriptors, compute_alerts, output, interval)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written so far by ``start_saved_search_alerts``."""
    return GenerationStore(spark, output).read(ALERTS_SCHEMA).drop(GENERATION_COLUMN)
