"""A vocabulary of visual words, held in memory so that it can be sent to executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pixlex.functions.arrays import from_matrix, to_matrix
from pixlex.operators.bounds import collect_model
from pixlex.schemas import CODEBOOK_SCHEMA

# At 128 dimensions, these limits allow 128 MB of centroids in training and 64 MB of a stored codebook per pass.
MAX_CENTRES = 1 << 17
CENTRES_PER_PASS = 1 << 16
MAX_WORDS = 1 << 21


@dataclass(frozen=True)
class Codebook:
    """Cluster ids in ascending order, not necessarily contiguous, with one centroid per id."""

    ids: np.ndarray
    centroids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    @classmethod
    def numbered(cls, centroids) -> "Codebook":
        """Create a codebook from centroids, assigning sequential ids starting at 0."""
        return cls(np.arange(len(centroids)), np.asarray(centroids, np.float64))

    @classmethod
    def from_table(cls, table: pa.Table) -> "Codebook":
        sorted_table = table.sort_by("cluster_id")
        return cls(
            sorted_table["cluster_id"].to_numpy().astype(np.int64),
            to_matrix(sorted_table["centroid"]),
        )

    @classmethod
    def collect(cls, codebook: DataFrame) -> "Codebook":
        """Collect a (``cluster_id``, ``centroid``) table of up to ``MAX_CENTRES`` rows for further training.

        Keep larger vocabularies distributed and refine them with ``assign_clusters`` and ``update_centroids``.
        """
        centroids = codebook.select("cluster_id", "centroid")
        return cls.from_table(
            collect_model(centroids, MAX_CENTRES, "a codebook in training")
        )

    def to_table(self) -> pa.Table:
        return pa.table(
            {"cluster_id": self.ids, "centroid": from_matrix(self.centroids)}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_table(), CODEBOOK_SCHEMA)


def word_ids(codebook: DataFrame) -> np.ndarray:
    """Return the cluster ids in ascending order, which is the feature order of any model built on the codebook."""
    words = collect_model(
        codebook.select("cluster_id"), MAX_WORDS, "the vocabulary of a model"
    )
    return np.sort(words["cluster_id"].to_numpy())
