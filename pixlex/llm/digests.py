"""Incremental SHA-256 hashing of chunked texts that may be too large for a single value."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_PER_BATCH = 4096


def digest_parts(
    parts: DataFrame, key_col: str, order: str, text_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with the hex digest of each of the non-null ``text_cols``, concatenated in ``order``.

    Partial digests cannot be merged, so all parts of a key go through a single task. That task's sort can spill to
    disk, and it hashes one batch at a time.
    """
    sorted_parts = (
        parts.select(key_col, order, *text_cols)
        .repartition(key_col)
        .sortWithinPartitions(key_col, order)
        .drop(order)
    )
    schema = to_arrow_schema(sorted_parts.schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[key_col].to_pylist(), *batch.columns[1:])
        )
        for key, group in groupby(rows, itemgetter(0)):
            hashers = [hashlib.sha256() for _ in text_cols]
            for _, *chunks in group:
                for hasher, chunk in zip(hashers, chunks):
                    hasher.update(chunk.as_buffer())
            yield key, *(hasher.hexdigest() for hasher in hashers)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(compute_digests(batches), ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    return sorted_parts.mapInArrow(hash_partition, sorted_parts.schema)
