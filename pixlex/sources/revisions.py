"""A merge-on-read table that keeps the latest version of each key despite late, duplicate or out-of-order batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from pixlex.operators.bounds import broadcast_if_small
from pixlex.sources.generations import GENERATION_COLUMN, GenerationStore
from pixlex.workspace import scratch_scope


class VersionedTable:
    """A table keyed by ``key``, where the highest ``version_cols`` values take precedence and nulls sort lowest.

    A merge appends only rows with a new key or a newer version, each recording the generation it supersedes in
    ``replaces``. It reads only the keys and versions of existing rows, shuffles only those whose key is in the
    batch, and never rewrites them. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: str,
        version_cols: Sequence[str],
    ):
        self._generations = GenerationStore(spark, root)
        self._schema = f"{schema}, replaces long"
        self._columns = StructType.fromDDL(schema).names
        self._key = key
        self._version = struct(*version_cols)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later merges do not affect the returned DataFrame."""
        generations = self._generations.numbers()
        df = self._generations.read(self._schema, generations)
        if len(generations) > 1:
            superseded = df.filter("replaces IS NOT NULL").select(
                self._key, col("replaces").alias(GENERATION_COLUMN)
            )
            df = df.join(
                broadcast_if_small(superseded.distinct()),
                [self._key, GENERATION_COLUMN],
                "left_anti",
            )
        return df.select(self._columns)

    @scratch_scope()
    def merge(
        self, batch: DataFrame, prepare: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Upsert a batch. The merge is idempotent, and an interrupted merge leaves the table unchanged.

        ``prepare`` receives only the new and updated rows and returns the rows to write. It must return at least
        one row per input row and preserve the key, the version columns and ``replaces``.
        """
        latest_values = [
            max_by(name, self._version).alias(name)
            for name in batch.columns
            if name != self._key
        ]
        batch_keys = broadcast_if_small(batch.select(self._key).distinct())
        existing = (
            self._generations.read(self._schema)
            .join(batch_keys, self._key, "left_semi")
            .groupBy(self._key)
        )
        existing = existing.agg(
            F.max(self._version).alias("stored"),
            F.max(GENERATION_COLUMN).alias("replaces"),
        )
        updates = (
            batch.filter(col(self._key).isNotNull())
            .groupBy(self._key)
            .agg(*latest_values)
            .join(existing, self._key, "left")
            .filter(col("replaces").isNull() | (self._version > col("stored")))
            .drop("stored")
        )
        self._generations.append(prepare(updates) if prepare else updates)

    def compact(self) -> None:
        """Rewrite the current rows as one generation, so that reads and merges no longer scan the earlier ones."""
        self._generations.replace_all(self.read())
