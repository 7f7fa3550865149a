"""Arrow batch caching and sum aggregation for iterative algorithms."""

import math
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.types import StructType

from pixlex.functions.arrays import from_matrix, to_matrix

# Partial sums for a slice of a flattened array, beginning at index ``start``.
PARTIAL_SUMS_SCHEMA = "start long, sums array<double>"
MAX_UNMERGED_VALUES = 1 << 22
# Spark sends a task thousands of rows per batch, so each block is cached as many small rows plus an empty terminator.
CHUNK_BYTES = 512

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Blocks:
    """Context manager that caches a DataFrame as serialized Arrow batches.

    Converting vectors for Python element by element costs more than the arithmetic on them, so they are converted
    once and later passes only copy bytes. A ``vec`` column of integers from 0 to 255, such as descriptors,
    is stored as one byte per value. Spark recomputes lost partitions from lineage.
    """

    def __init__(self, df: DataFrame):
        self.schema = df.schema
        # Identical plans share a cache entry in Spark. A unique tag prevents another job from unpersisting this one.
        tagged = df.mapInArrow(_serialize_batches, "piece binary").withColumn(
            "tag", lit(uuid.uuid4().hex)
        )
        self._blocks = tagged.persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    @cached_property
    def partitions(self) -> int:
        return self._blocks.rdd.getNumPartitions()

    def mapInArrow(self, func: Task, schema: StructType | str) -> DataFrame:
        """Mirror ``DataFrame.mapInArrow`` on the original rows, so operators can accept a DataFrame or ``Blocks``."""
        return self._blocks.mapInArrow(
            lambda blocks: func(_deserialize_batches(blocks)), schema
        )


def aggregate_sums(
    dataset: DataFrame | Blocks,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Compute a fixed-shape array of sums in one pass; ``accumulate(sums, batch)`` adds each batch in place.

    Each task emits one array of partial sums. These are merged on the driver if their total size is known to be
    small, and with a shuffle otherwise.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            accumulate(sums, batch)
        yield pa.record_batch({"start": [0], "sums": from_matrix(sums.reshape(1, -1))})

    partials = dataset.mapInArrow(sum_partition, PARTIAL_SUMS_SCHEMA)
    size = math.prod(shape)
    if (
        isinstance(dataset, Blocks)
        and 0 < dataset.partitions * size <= MAX_UNMERGED_VALUES
    ):
        return to_matrix(partials.toArrow()["sums"]).reshape(-1, *shape).sum(axis=0)
    return merge_sums(partials, shape)


def merge_sums(partials: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Merge ``PARTIAL_SUMS_SCHEMA`` rows into one array with a distributed element-wise sum."""
    values = partials.select(
        "start", posexplode("sums").alias("offset", "value")
    ).filter("value != 0")
    merged = (
        values.groupBy((col("start") + col("offset")).alias("position"))
        .sum("value")
        .toArrow()
    )
    sums = np.zeros(math.prod(shape))
    sums[merged.column(0).to_numpy()] = merged.column(1).to_numpy()
    return sums.reshape(shape)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "vec" in batch.schema.names:
            batch = batch.set_column(
                batch.schema.get_field_index("vec"),
                "vec",
                _compact_vectors(batch["vec"]),
            )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        block = sink.getvalue()
        offsets = np.append(
            np.arange(0, block.size, CHUNK_BYTES), [block.size, block.size]
        ).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), block]
        )
        yield pa.record_batch({"piece": chunks})


def _compact_vectors(vectors: pa.Array) -> pa.Array:
    matrix = to_matrix(vectors)
    with np.errstate(invalid="ignore"):
        uint8_matrix = matrix.astype(np.uint8)
    values = uint8_matrix if np.array_equal(uint8_matrix, matrix) else matrix
    return pa.FixedSizeListArray.from_arrays(values.ravel(), matrix.shape[1])


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sink = pa.BufferOutputStream()
    for batch in batches:
        chunks = batch["piece"].cast(pa.large_binary())
        _, offsets_buffer, data = chunks.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[chunks.offset :][
            : len(chunks) + 1
        ]
        start = offsets[0]
        for end in offsets[1:][np.diff(offsets) == 0]:
            sink.write(data[start:end])
            yield from pa.ipc.open_stream(sink.getvalue())
            sink, start = pa.BufferOutputStream(), end
        sink.write(data[start : offsets[-1]])
