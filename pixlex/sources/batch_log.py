"""An append-only log of a stream's micro-batches, compacted to limit the number of directories read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixlex.sources.generations import GENERATION_COLUMN, GenerationStore

FAN_IN = 16


class BatchLog:
    """A log of batches with consecutive IDs starting at 0, using tiered compaction.

    Every ``fan_in``-th batch is compacted with the batches since the previous compaction, and likewise for each power
    of ``fan_in``. Both the directories opened per read and the rewrites per row therefore grow logarithmically with
    the number of batches. The layout is derived from batch IDs alone, so ``fan_in`` must not change for a ``root``.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, fan_in: int = FAN_IN
    ):
        if fan_in < 2:
            raise ValueError("a merge takes at least two batches")
        self._generations = GenerationStore(spark, root)
        self._schema = f"{schema}, batch long"
        self._fan_in = fan_in

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        """Append the next batch in sequence. The write is idempotent for a given ``batch_id``."""
        output_df = batch_df.withColumn("batch", lit(batch_id).cast("long"))
        first_batch_id = batch_id + 1 - self._span(batch_id)
        if ids_to_compact := [
            gen_id for gen_id in self._covering(batch_id) if gen_id >= first_batch_id
        ]:
            output_df = output_df.unionByName(self._read(ids_to_compact)).hint(
                "rebalance"
            )
        self._generations.write_once(batch_id, output_df)

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows of a single batch."""
        return self._read([batch_id]).filter(col("batch") == batch_id).drop("batch")

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches before ``batch_id``."""
        return self._read(self._covering(batch_id)).drop("batch")

    def _read(self, generation_ids: list[int]) -> DataFrame:
        return self._generations.read(self._schema, generation_ids).drop(
            GENERATION_COLUMN
        )

    def _covering(self, num_batches: int) -> list[int]:
        """Return the IDs of the generations that cover the first ``num_batches`` batches without overlap."""
        generation_ids = []
        while num_batches:
            generation_ids.append(num_batches - 1)
            num_batches -= self._span(num_batches - 1)
        return generation_ids

    def _span(self, batch_id: int) -> int:
        """Return the number of batches in the generation that ends with ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span
