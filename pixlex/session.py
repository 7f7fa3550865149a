"""Spark session setup and default configuration for pixlex jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# These defaults apply unless overridden by ``spark-submit`` or the caller.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold a whole image or thousands of descriptors, so the default batch size of 4,096 is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    # Streaming deduplication keeps state for every extraction, so use a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "pixlex", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and executor sizing are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    current_config = spark.conf.getAll
    for key in DEFAULT_CONFIG.keys() - current_config.keys():
        spark.conf.set(key, DEFAULT_CONFIG[key])
    return spark
