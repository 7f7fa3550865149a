"""Jobs that rank the matching clusters for query images and write the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, xxhash64

from pixlex.functions.names import base_name
from pixlex.jobs.arguments import check_paths
from pixlex.operators.descriptors import explode_queries
from pixlex.operators.histograms import QUERY_KEY, count_words, rank_clusters
from pixlex.operators.search import search_images
from pixlex.schemas import QUERIES_SCHEMA
from pixlex.sources.images import decode_unsupported_images, read_images, read_rasters
from pixlex.sources.reports import format_result_line, write_search_results
from pixlex.sources.snapshots import find_snapshot, read_codebook
from pixlex.sources.tables import write_table
from pixlex.workspace import materialize


def search_files(
    spark: SparkSession,
    images: str,
    snapshot: str,
    output: str,
    text: bool = False,
    examples: bool = False,
    any_format: bool = False,
) -> DataFrame:
    """Rank a snapshot's clusters for a single image file or a directory of images.

    Writes a Parquet table or, with ``text``, one file of ``(cluster_id, count)`` lines per image. With
    ``any_format`` the JVM decodes all files, which is faster for large images and also supports BMP and GIF.
    """
    check_paths(spark, [images, find_snapshot(spark, snapshot)], output)
    files = (read_rasters if any_format else read_images)(spark, images)
    codebook = read_codebook(spark, snapshot)
    hits = search_images(files, codebook, examples)
    if (
        not any_format
        and (fallback_rasters := decode_unsupported_images(files)) is not None
    ):
        hits = hits.union(search_images(fallback_rasters, codebook, examples))
    if not text:
        return write_table(hits, output)
    hits = materialize(hits)
    # Full paths can be too long for a directory name; the hash disambiguates files with the same base name.
    image_key = concat_ws("-", base_name("path"), F.hex(xxhash64("path")))
    write_search_results(hits.withColumn("image", image_key), output, ["image"])
    return hits


def search_queries(
    spark: SparkSession, queries: str, snapshot: str, output: str
) -> DataFrame:
    """Rank a snapshot's clusters for a table of query image descriptors, writing one text file per query."""
    check_paths(spark, [queries, find_snapshot(spark, snapshot)], output)
    points = explode_queries(spark.read.schema(QUERIES_SCHEMA).parquet(str(queries)))
    hits = materialize(
        rank_clusters(
            count_words(points, read_codebook(spark, snapshot), QUERY_KEY), QUERY_KEY
        )
    )
    write_search_results(hits, output, QUERY_KEY)
    return hits.withColumn("line", format_result_line())
