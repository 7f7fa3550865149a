"""Pipeline stages that build reports and chart tables from stored runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixlex.functions.vectors import component, to_vector
from pixlex.operators import charts, evaluation, history, labels, pca
from pixlex.operators.history import CLUSTER_KEY
from pixlex.plans.collection import Collection


def vector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored centroid to a Spark ML vector and select its first two elements."""
    clusters = history.stored_clusters(Collection(spark, data_dir).history())
    vector = to_vector(col("centroid"))
    return clusters.select(
        *CLUSTER_KEY,
        component(vector, 0).alias("element1"),
        component(vector, 1).alias("element2")
    )


def fit_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component PCA on the descriptors and return its loadings without saving the model."""
    return spark.createDataFrame(
        pca.build_loadings_table(pca.fit_pca(Collection(spark, data_dir).points()))
    )


def project_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each stored centroid onto the two components of the saved PCA model."""
    collection = Collection(spark, data_dir)
    projected = pca.project_centroids(
        history.stored_clusters(collection.history()), collection.projection()
    )
    return projected.select(*CLUSTER_KEY, "component1", "component2")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descriptors in each stored cluster."""
    return history.cluster_sizes(Collection(spark, data_dir).history())


def member_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's member images with their descriptor counts and super-categories."""
    collection = Collection(spark, data_dir)
    return labels.join_member_labels(
        history.postings(collection.history()), collection.labels(), hot=True
    )


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored cluster's category distribution from its members' image labels."""
    collection = Collection(spark, data_dir)
    members = labels.join_member_labels(
        history.postings(collection.history()),
        collection.labels("category_name"),
        hot=True,
    )
    return evaluation.cluster_label_counts(members)


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and purity of each stored cluster."""
    collection = Collection(spark, data_dir)
    return evaluation.cluster_purity(collection.history(), collection.labels())


def union_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cluster sizes from iteration 0 with those from later iterations, tagged by ``phase``."""
    sizes = cluster_sizes(spark, data_dir)
    phase_filters = {"opening": "iteration = 0", "later": "iteration > 0"}
    return history.union_iterations(
        sizes.filter(predicate).withColumn("phase", lit(phase))
        for phase, predicate in phase_filters.items()
    )


def visual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PCA coordinates and size of each stored cluster."""
    collection = Collection(spark, data_dir)
    return evaluation.visual_report(collection.history(), collection.projection())


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loss and purity of each stored cluster."""
    collection = Collection(spark, data_dir)
    return evaluation.analysis_report(collection.history(), collection.labels())


def axis_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the axis ranges for each run's trajectory chart."""
    return charts.axis_ranges(visual_report(spark, data_dir))


def trajectory_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's trajectory chart frames without an intermediate export."""
    return charts.trajectory_frames(visual_report(spark, data_dir))


def loss_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered series for each run's loss bar chart."""
    return charts.loss_series(
        history.stored_clusters(Collection(spark, data_dir).history())
    )


def purity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered series for each run's purity bar chart."""
    return charts.purity_series(cluster_purity(spark, data_dir))
