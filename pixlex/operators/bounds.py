"""Size-checked collect and broadcast helpers, with fallbacks for data that exceeds the limits."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from pixlex.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MAX_BROADCAST_BYTES = 64 << 20
SALTS_PER_TASK = 8
MIN_SALTED_ROWS = 64


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_model(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a model whose size is set by a parameter, not by the data. Raise ValueError above ``max_rows`` rows."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise ValueError(f"{description} has at most {max_rows} rows")
    return table


def collect_in_slices(df: DataFrame, max_rows: int) -> Iterator[pa.Table]:
    """Yield all rows of ``df`` as non-empty Arrow tables of at most ``max_rows`` rows each."""
    if (table := collect_if_small(df, max_rows)) is not None:
        yield from [table] if table.num_rows else []
        return
    indexed = materialize(df.withColumn("_place", monotonically_increasing_id()))
    last_id = -1
    while (
        table := indexed.filter(col("_place") > last_id)
        .orderBy("_place")
        .limit(max_rows)
        .toArrow()
    ).num_rows:
        last_id = table["_place"][-1].as_py()
        yield table.drop_columns("_place")


def map_over_slices(
    df: DataFrame,
    slices: Iterator[pa.Table],
    func: Callable[[Iterator[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``func(batches, slice)`` over ``df`` for every slice, and union the results.

    The large side is scanned once per slice and is never shuffled.
    """
    results = (
        df.mapInArrow(lambda batches, table=table: func(batches, table), schema)
        for table in slices
    )
    return union_materialized(df.sparkSession, results, schema)


def union_materialized(
    spark: SparkSession, parts: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union per-slice results, materializing all but the last so that no query plan embeds more than one slice."""
    results: list[DataFrame] = []
    for part in parts:
        results[-1:] = [*map(materialize, results[-1:]), part]
    return union_all(spark, results, schema)


def union_all(
    spark: SparkSession, parts: Sequence[DataFrame], schema: str
) -> DataFrame:
    """Union ``parts`` by column name, or return an empty DataFrame with ``schema`` if there are none."""
    return (
        reduce(DataFrame.unionByName, parts)
        if parts
        else spark.createDataFrame([], schema).limit(0)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is within the size limit."""
    materialized, can_broadcast = _materialize_and_check_size(df)
    return broadcast(materialized) if can_broadcast else materialized


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a large, possibly skewed ``df`` to a ``lookup`` table that is usually small.

    Uses a broadcast join if the lookup is within the size limit, and falls back to ``join_skewed`` otherwise.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup, can_broadcast = _materialize_and_check_size(lookup)
    return (
        df.join(broadcast(lookup), join_keys, how)
        if can_broadcast
        else join_skewed(df, lookup, join_keys, how)
    )


def join_skewed(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of ``df`` to spread them across tasks.

    Rows are counted per key first. A key that exceeds a fraction of the average partition size gets as many salts as
    it needs, and only the ``lookup`` rows for such keys are replicated. This bounds the number of hot keys per task.
    """
    num_buckets = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(*join_keys).agg(count("*").alias("_rows"))
    rows_per_salt = greatest(
        key_counts.select(F.sum("_rows")).scalar() / num_buckets, lit(MIN_SALTED_ROWS)
    )
    salt_counts = key_counts.select(
        *join_keys, ceil(col("_rows") / rows_per_salt).cast("int").alias("_salts")
    )
    hot_keys = broadcast(materialize(salt_counts.filter("_salts > 1")))
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", pmod(_row_hash(df), num_salts)
    )
    replicated = lookup.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash for salting that is stable across task retries. Skips maps, which Spark cannot hash."""
    return F.hash(*[name for name, dtype in df.dtypes if "map<" not in dtype])


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast.

    In-memory size is estimated from JSON length, because compressed file size can greatly underestimate it.
    """
    materialized, (json_bytes,) = materialize_with_metrics(
        df, F.sum(octet_length(to_json(struct(*df.columns))))
    )
    return materialized, (json_bytes or 0) <= MAX_BROADCAST_BYTES
