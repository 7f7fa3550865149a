"""Helpers for materializing intermediate tables that survive executor loss, and for tuning parallelism."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pixlex.sources.files import Location
from pixlex.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 1 << 20
_SCOPED_FOLDERS: ContextVar[list[Location]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = (
        Location(spark, f"file:{tempfile.gettempdir()}") / f"pixlex-{uuid.uuid4().hex}"
    )
    temp_folder.create_temporary()
    sc.setCheckpointDir(str(temp_folder))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder under the shared folder.

    It is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is no scope.
    """
    folder = Location(spark, get_shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create_temporary()
    _SCOPED_FOLDERS.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the scope, so they do not accumulate.

    Results must be persisted elsewhere. Can also be used as a decorator.
    """
    created_folders: list[Location] = []
    token = _SCOPED_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in created_folders:
            folder.discard()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about 1 MB, unless the session already configures a limit.

    Use this for work such as decoding, which processes a few rows at a time, so larger batches only waste memory.
    """
    configured_bytes = spark.conf.get(BATCH_BYTES_SETTING, None)
    if configured_bytes is None:
        spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        if configured_bytes is None:
            spark.conf.unset(BATCH_BYTES_SETTING)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small but costly partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(
    rows: DataFrame, min_partitions: int | None = None
) -> DataFrame:
    """Repartition a scan to at least ``min_partitions``, by default one per core. Large inputs are not shuffled.

    Use this for work such as decoding, which costs far more per byte than Spark assumes when it splits a scan.
    """
    min_partitions = min_partitions or rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(min_partitions)
        if rows.rdd.getNumPartitions() < min_partitions
        else rows
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to a scratch table and reading it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, 'table')}/rows", mode="error"
    )


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, tuple]:
    """Materialize ``rows`` and also return the aggregate ``metrics``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[metric.alias(str(i)) for i, metric in enumerate(metrics)]
        )
    )
    return materialized_df, tuple(observation.get[str(i)] for i in range(len(metrics)))


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count."""
    materialized_df, (count,) = materialize_with_metrics(rows, F.count("*"))
    return materialized_df, count
