"""Analyses that encode descriptors and images with PCA, product quantization, VLAD and Gaussian mixtures."""

from pyspark.sql import DataFrame, SparkSession

from pixlex.jobs.training import fit_projection
from pixlex.operators.descriptors import POINT_KEY
from pixlex.operators.mixture import fit_mixture
from pixlex.operators.pca import (
    TooFewPointsError,
    compute_density_grid,
    fit_pca,
    project_points,
)
from pixlex.operators.quantization import reconstruct_vectors
from pixlex.operators.residuals import compute_image_residuals
from pixlex.plans.collection import Collection
from pixlex.sources.indexes import read_pq_index, search_pq_index, write_pq_index
from pixlex.sources.projections import save_projection
from pixlex.sources.tables import write_table
from pixlex.workspace import create_scratch_folder

REDUCED_WIDTH = 16


def fit_pca_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a two-component PCA of all descriptors. Return no rows if there are too few points."""
    descriptors_path = Collection(spark, data_dir).path("image_descriptors")
    try:
        return fit_projection(
            spark,
            descriptors_path,
            f"{create_scratch_folder(spark, 'projection')}/model",
        )
    except TooFewPointsError:
        return spark.createDataFrame(
            [],
            "component int, dimension int, loading double, explained_variance double",
        )


def projected_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count descriptors per grid cell in the saved 2D projection, as a background for cluster charts."""
    collection = Collection(spark, data_dir)
    return compute_density_grid(collection.points(), collection.projection())


def reduce_descriptor_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each descriptor's projection onto the top 16 principal components, with its reconstruction error."""
    points = Collection(spark, data_dir).points().drop("file_name")
    output_dir = create_scratch_folder(spark, "reduction")
    try:
        model = fit_pca(points, REDUCED_WIDTH)
    except TooFewPointsError:
        return spark.createDataFrame(
            [], "record_id long, pos int, reduced array<double>, lost double"
        )
    save_projection(spark, model, f"{output_dir}/model")
    return write_table(project_points(points, model), f"{output_dir}/descriptors")


def compress_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each descriptor as 16 four-bit product quantization (PQ) codes and return its reconstruction."""
    index_dir = create_scratch_folder(spark, "compression")
    write_pq_index(Collection(spark, data_dir).points(), index_dir)
    return reconstruct_vectors(*read_pq_index(spark, index_dir)).select(
        *POINT_KEY, "codes", "restored", "error"
    )


def search_compressed_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a PQ index and find five approximate nearest neighbours per query descriptor using only its codes."""
    collection = Collection(spark, data_dir)
    index_dir = create_scratch_folder(spark, "compression")
    write_pq_index(collection.points(), index_dir)
    return search_pq_index(collection.query_points(), index_dir)


def encode_image_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each image as its summed residuals from the visual words (VLAD)."""
    collection = Collection(spark, data_dir)
    return compute_image_residuals(collection.points(), collection.codebook())


def fit_descriptor_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 16-component Gaussian mixture model as a soft-assignment vocabulary."""
    mixture = fit_mixture(Collection(spark, data_dir).points())
    return write_table(
        mixture.coalesce(1), f"{create_scratch_folder(spark, 'mixture')}/model"
    )
