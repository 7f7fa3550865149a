"""Isolated round trips of the stored tables through each reader and writer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count,
    length,
    posexplode,
    regexp_extract,
    sha2,
    size,
    split,
)

from pixlex.functions.names import folder_name
from pixlex.functions.vectors import filter_valid_vectors
from pixlex.jobs.training import train
from pixlex.operators.evaluation import visual_report
from pixlex.operators.histograms import cluster_histogram, rank_clusters
from pixlex.operators.history import (
    cluster_sizes,
    get_latest_snapshots,
    postings,
    stored_clusters,
)
from pixlex.operators.labels import label_facts
from pixlex.plans.collection import Collection
from pixlex.plans.descriptors import export_vector_lines
from pixlex.plans.images import export_image_files
from pixlex.plans.labels import export_annotation_files, exported_doc_id
from pixlex.schemas import LABEL_FACTS_SCHEMA, VISUAL_REPORT_SCHEMA
from pixlex.sources import (
    annotations,
    descriptors,
    images,
    labels,
    reports,
    snapshots,
    tables,
    text_vectors,
)
from pixlex.sources.files import decode_original_path
from pixlex.sources.projections import load_projection, save_projection
from pixlex.workspace import materialize, create_scratch_folder

VIEW_SIZES_SQL = """
SELECT 'images' AS view_name, count(*) AS n_rows, sum(array_size(features)) AS n_entries FROM images
UNION ALL
SELECT 'IterationSummary', count(*), sum(array_size(images)) FROM IterationSummary
"""


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read image files from a directory and return their sizes and digests."""
    image_dir = export_image_files(spark, data_dir)
    images_df = images.read_images(spark, str(image_dir))
    return _compute_digests(
        images_df.withColumn("path", decode_original_path(col("path"), image_dir))
    )


def write_image_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all image files and count the packed files and bytes per folder."""
    by_folder = _round_trip_image_pack(spark, data_dir).groupBy(
        folder_name("path").alias("folder")
    )
    return by_folder.agg(
        count("*").alias("n_files"), F.sum(length("content")).alias("n_bytes")
    )


def read_image_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all image files, read them back, and return the size and digest of each, including empty files."""
    return _compute_digests(_round_trip_image_pack(spark, data_dir))


def write_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of file names and valid descriptors, and count the descriptors in each stored row."""
    valid_df = (
        Collection(spark, data_dir)
        .descriptors()
        .select("file_name", filter_valid_vectors("features").alias("features"))
    )
    stored_df = descriptors.write_descriptors(valid_df, _new_scratch_path(spark))
    return stored_df.select("file_name", size("features").alias("n_descriptors"))


def read_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the descriptor table with its declared schema, and count the entries in each row."""
    descriptors_df = descriptors.read_descriptors(
        spark, Collection(spark, data_dir).path("image_descriptors")
    )
    return descriptors_df.select(
        "record_id", "file_name", array_size("features").alias("n_entries")
    )


def read_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the text files with its parsed values, if any."""
    return text_vectors.read_text_vectors(spark, export_vector_lines(spark, data_dir))


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot one k-means iteration from the stored vocabulary, and count file name occurrences per cluster."""
    return postings(
        snapshots.read_history(spark, _write_single_iteration(spark, data_dir))
    ).drop("run_id")


def read_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot one k-means iteration from the stored vocabulary, and load its centroids as search does."""
    return snapshots.read_codebook(spark, _write_single_iteration(spark, data_dir))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all runs as snapshot directories, and read them back in one scan."""
    path = _new_scratch_path(spark)
    snapshots.write_runs(Collection(spark, data_dir).history(), path)
    return stored_clusters(snapshots.read_history(spark, path))


def read_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image, category and annotated image IDs of each well-formed JSON file, in document order."""
    documents_df = annotations.read_annotations(
        spark, export_annotation_files(spark, data_dir)
    )
    return documents_df.filter("loaded").select(
        exported_doc_id("document"),
        col("images.id").alias("image_ids"),
        col("categories.id").alias("category_ids"),
        col("annotations.image_id").alias("annotated_image_ids"),
    )


def write_label_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three CSV label tables, and read the fact table back."""
    root = _new_scratch_path(spark)
    labels.write_label_tables(
        label_facts(materialize(Collection(spark, data_dir).annotations())), root
    )
    return reports.read_report(
        spark, f"{root}/{labels.FACTS_FOLDER}", LABEL_FACTS_SCHEMA, "csv"
    )


def pca_model_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the PCA model, and project every stored centroid with the reloaded model."""
    collection = Collection(spark, data_dir)
    path = _new_scratch_path(spark)
    save_projection(spark, collection.projection(), path)
    return visual_report(collection.history(), load_projection(spark, path)).drop(
        "cluster_size"
    )


def report_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the visual report through each report format in turn."""
    collection = Collection(spark, data_dir)
    report_df = visual_report(collection.history(), collection.projection())
    for file_format in reports.REPORT_FORMATS:
        path = _new_scratch_path(spark)
        reports.write_report(report_df, path, file_format)
        report_df = reports.read_report(spark, path, VISUAL_REPORT_SCHEMA, file_format)
    return report_df


def write_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with each day's descriptors, write a text file per day, and read the lines back in order."""
    quantized_df = Collection(spark, data_dir).quantized("extracted_at")
    daily_df = quantized_df.withColumn("day", col("extracted_at").cast("date"))
    path = _new_scratch_path(spark)
    reports.write_search_results(
        rank_clusters(cluster_histogram(daily_df, ["day"]), ["day"]), path, ["day"]
    )
    day = (
        regexp_extract("_metadata.file_path", "/day=([^/]*)/[^/]*$", 1)
        .try_cast("date")
        .alias("day")
    )
    lines_df = spark.read.text(path, wholetext=True).select(
        day, posexplode(array_remove(split("value", "\n"), ""))
    )
    return lines_df.select(
        "day", (col("pos") + 1).alias("rank"), col("col").alias("line")
    )


def overwrite_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cluster sizes of all snapshots, overwrite them with the latest only, and read the result."""
    history_df = Collection(spark, data_dir).history()
    path = _new_scratch_path(spark)
    tables.write_table(cluster_sizes(history_df), path, mode="error")
    return tables.write_table(
        cluster_sizes(get_latest_snapshots(history_df)), path, mode="overwrite"
    )


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the descriptors and snapshots as SQL views, and count the rows and array entries in each."""
    collection = Collection(spark, data_dir)
    tables.register_views(
        images=collection.descriptors(),
        IterationSummary=collection.table("cluster_snapshots"),
    )
    return spark.sql(VIEW_SIZES_SQL)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'step')}/output"


def _compute_digests(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        "path", length("content").alias("n_bytes"), sha2("content", 256).alias("sha256")
    )


def _round_trip_image_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _new_scratch_path(spark)
    images.write_image_pack(Collection(spark, data_dir).table("image_files"), path)
    return images.read_image_pack(spark, path)


def _write_single_iteration(spark: SparkSession, data_dir: str) -> str:
    collection = Collection(spark, data_dir)
    run_dir = _new_scratch_path(spark)
    train(
        spark,
        collection.path("image_descriptors"),
        run_dir,
        start=collection.path("codebook"),
        max_iter=1,
    )
    return run_dir
