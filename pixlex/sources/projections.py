"""Save and load PCA models."""

import json
import time

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from pixlex.functions.arrays import from_matrix, to_matrix
from pixlex.operators.bounds import collect_model
from pixlex.operators.pca import Projection
from pixlex.schemas import PROJECTION_SCHEMA
from pixlex.sources.files import Location

SAVED_PROJECTION_SCHEMA = (
    f"{PROJECTION_SCHEMA}, explained_variance double, mean array<double>"
)
MAX_COMPONENTS = 4096


def save_projection(
    spark: SparkSession, model: Projection, path: str, mode: str = "overwrite"
) -> None:
    """Save a model as a Parquet table with one row per ``component``, numbered from 1."""
    num_components = len(model.loadings)
    columns = {
        "component": np.arange(1, num_components + 1),
        "loadings": from_matrix(model.loadings),
        "explained_variance": (
            pa.nulls(num_components)
            if model.explained_variance is None
            else model.explained_variance
        ),
        "mean": pa.array([model.mean] * num_components, pa.list_(pa.float64())),
    }
    spark.createDataFrame(pa.table(columns), SAVED_PROJECTION_SCHEMA).coalesce(
        1
    ).write.parquet(str(path), mode=mode)


def save_as_spark_model(
    spark: SparkSession, model: Projection, path: str, mode: str = "overwrite"
) -> None:
    """Save a model in Spark ML's ``PCAModel`` format, with input column ``features`` and output ``pca_features``."""
    num_components, num_features = model.loadings.shape
    variance = (
        np.full(num_components, np.nan)
        if model.explained_variance is None
        else model.explained_variance
    )
    data = [
        (
            DenseMatrix(num_features, num_components, model.loadings.ravel()),
            DenseVector(variance),
        )
    ]
    spark.createDataFrame(data, ["pc", "explainedVariance"]).repartition(
        1
    ).write.parquet(f"{path}/data", mode=mode)
    metadata = {
        "class": "org.apache.spark.ml.feature.PCAModel",
        "timestamp": time.time_ns() // 10**6,
        "sparkVersion": spark.version,
        "uid": "projection",
        "paramMap": {
            "k": num_components,
            "inputCol": "features",
            "outputCol": "pca_features",
        },
        "defaultParamMap": {},
    }
    spark.range(1, numPartitions=1).select(lit(json.dumps(metadata))).write.mode(
        mode
    ).text(f"{path}/metadata")


def load_projection(spark: SparkSession, path: str) -> Projection:
    """Load a saved Spark ML ``PCAModel``, or a projection table with at least ``component`` and ``loadings``."""
    if Location(spark, path).matches("metadata"):
        model = PCAModel.load(str(path))
        return Projection(model.pc.toArray().T, model.explainedVariance.toArray())
    components = spark.read.schema(SAVED_PROJECTION_SCHEMA).parquet(str(path))
    table = collect_model(components, MAX_COMPONENTS, "a projection").sort_by(
        "component"
    )
    return Projection(
        to_matrix(table["loadings"]),
        (
            None
            if table["explained_variance"].null_count
            else table["explained_variance"].to_numpy()
        ),
        None if table["mean"].null_count else to_matrix(table["mean"])[0],
    )
