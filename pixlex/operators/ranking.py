"""Ranking within groups: window ranking for small groups, and top-N or full ranking for large ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from pixlex.operators.bounds import join_lookup
from pixlex.workspace import materialize

SortOrder = Sequence[Column | str]
MERGE_TASKS = 64


def rank_small_groups(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based ``rank``. Each group is processed by a single task, so its size must be bounded."""
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )


def top_rows(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the global top ``count`` rows by ``order``.

    Each input partition keeps its own task and emits its local top ``count``. A small shuffle merges these into
    ``MERGE_TASKS`` buckets, which bounds the final task's input regardless of the partition count. Spark only pushes
    down limits up to ``windowGroupLimitThreshold``; above that, the partitions are merged directly.
    """
    ranked = rank_small_groups(
        df.withColumn("_lane", spark_partition_id() % MERGE_TASKS), ["_lane"], order
    )
    can_push_down_limit = count <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    candidates = (
        ranked.filter(col("rank") <= count).select(df.columns)
        if can_push_down_limit
        else df
    )
    return candidates.orderBy(*order).limit(count)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their ``rank``.

    Groups may be of any size: Spark limits each group to ``count`` rows per task before the shuffle.
    """
    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rank_large_groups(df, group_cols, order)
    else:
        ranked = rank_small_groups(df, group_cols, order)
    return ranked.filter(col("rank") <= count).withColumn(
        "rank", col("rank").cast("int")
    )


def rank_large_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add an exact 1-based ``rank`` within groups of any size, or globally if ``group_cols`` is empty.

    Range partitioning spreads a large group over many tasks. A row's rank is its position within its group and
    partition plus the group's row count in earlier partitions. ``order`` must break all ties, and ``group_cols``
    must not contain nulls. ``totals`` maps additional column names to expressions summed over the whole group.
    """
    totals = totals or {}
    indexed = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_rows"),
        F.min("_place").alias("_first"),
        *[F.sum(expr).alias(name) for name, expr in totals.items()],
    )
    # These windows process one summary row per group and partition, not the full dataset.
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")
    offsets = partition_stats.select(
        *group_cols,
        "_range",
        (preceding_count - col("_first") + 1).alias("_offset"),
        *[F.sum(name).over(group_window).alias(name) for name in totals],
    )
    return join_lookup(indexed, offsets, [*group_cols, "_range"]).select(
        *df.columns, (col("_place") + col("_offset")).alias("rank"), *totals
    )


def assign_ordered_blocks(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, max_rows: int
) -> DataFrame:
    """Add ``block``, splitting each sorted group into the fewest evenly sized blocks of at most ``max_rows`` rows."""
    ranked = rank_large_groups(df, group_cols, order, {"_size": lit(1)})
    block_size = col("_size") / ceil(col("_size") / max_rows)
    return ranked.select(
        *df.columns, floor((col("rank") - 1) / block_size).alias("block")
    )
