"""Helpers for streaming Parquet files from an inbox folder, starting queries, and replaying a table as a stream."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixlex.sources.files import Location
from pixlex.sources.generations import GenerationStore
from pixlex.sources.tables import write_table
from pixlex.workspace import create_scratch_folder, scratch_scope


def read_inbox_stream(
    spark: SparkSession, inbox: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``inbox``, with an optional soft limit of ``batch_bytes`` per micro-batch."""
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(str(inbox))
    )


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/_progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and append the result exactly once, as a generation keyed by batch id."""
    result_store = GenerationStore(stream.sparkSession, output)

    @scratch_scope()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        result_store.write_once(batch_id, transform(batch_df))

    return start(stream.writeStream.foreachBatch(write_batch), output, interval)


def replay(df: DataFrame, chunk_index: Column, num_chunks: int) -> Iterator[DataFrame]:
    """Backfill a streaming job from a stored table, yielding the same stream after each chunk is added to its inbox.

    ``chunk_index`` assigns each row to a chunk from 0 to ``num_chunks - 1``. The table is read once.
    """
    spark = df.sparkSession
    folder = Location(spark, create_scratch_folder(spark, "replay"))
    staging_folder = folder / "waiting"
    inbox = folder / "inbox"
    write_table(
        df.withColumn("delivery", chunk_index), staging_folder, "error", ["delivery"]
    )
    inbox.create()
    for index in range(num_chunks):
        if (partition_folder := staging_folder / f"delivery={index}").exists():
            partition_folder.move_to(inbox / str(index))
        yield read_inbox_stream(spark, inbox, df.schema.toDDL())
