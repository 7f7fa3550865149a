"""Readers for a data folder's tables and the derived views shared by the analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from pixlex.operators.annotations import parse_annotations
from pixlex.operators.assignment import quantize
from pixlex.operators.descriptors import explode_descriptors, explode_queries
from pixlex.operators.histograms import QUERY_KEY, count_words
from pixlex.operators.history import parse_history
from pixlex.operators.labels import build_label_map
from pixlex.operators.pca import Projection
from pixlex.sources.images import read_images
from pixlex.sources.projections import load_projection
from pixlex.sources.tables import read_table, table_path


class Collection:
    """Lazy readers for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir

    def path(self, name: str) -> str:
        return table_path(self._folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)

    def images(self) -> DataFrame:
        return read_images(self._spark, self.path("image_files"))

    def annotations(self) -> DataFrame:
        return parse_annotations(self.table("annotation_docs")).drop("body")

    def descriptors(self) -> DataFrame:
        return self.table("image_descriptors")

    def codebook(self) -> DataFrame:
        return self.table("codebook")

    def projection(self) -> Projection:
        return load_projection(self._spark, self.path("pca_model"))

    def history(self) -> DataFrame:
        return parse_history(self.table("cluster_snapshots"))

    def labels(self, kind: str = "super_category", distinct: bool = False) -> DataFrame:
        return build_label_map(self.table("label_lists"), kind, distinct)

    def points(self) -> DataFrame:
        return explode_descriptors(self.descriptors())

    def query_points(self) -> DataFrame:
        return explode_queries(self.table("query_descriptors"))

    def quantized(self, *columns: str) -> DataFrame:
        """Return the given ``columns`` of every archive descriptor, plus its ``cluster_id`` and ``dist2``."""
        points = explode_descriptors(self.descriptors(), "extracted_at")
        return quantize(points.select(*columns, "vec"), self.codebook())

    def histogram(self) -> DataFrame:
        return count_words(self.points(), self.codebook())

    def query_histogram(self) -> DataFrame:
        return count_words(self.query_points(), self.codebook(), QUERY_KEY)


def period_index(timestamp_col: str, *start_dates: str) -> Column:
    """Return the number of ``start_dates`` on or before the timestamp, or 0 if the timestamp is null."""
    day = col(timestamp_col).cast("date")
    return sum(
        when(day >= lit(start).cast("date"), 1).otherwise(0) for start in start_dates
    )


def bucket_index(key: str, num_buckets: int) -> Column:
    """Hash rows into ``num_buckets`` buckets by ``key``, regardless of their timestamps."""
    return pmod(xxhash64(key), num_buckets)
