"""Shared test helpers."""

import json
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from pixlex.sources.tables import TABLE_SCHEMAS, table_path


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only the given columns."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    selected = table.select(columns) if columns else table
    return sorted(
        zip(*(column.to_pylist() for column in selected.columns)), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual_rows = tuples(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else tuples(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def recorded_events(spark: SparkSession, *kinds: str) -> Iterator[list[dict]]:
    """Capture Spark events of the given kinds logged within the block. The yielded list is populated on exit."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "[!.]*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    events = []
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(0, os.SEEK_END)
        yield events
        listener_bus.waitUntilEmpty()
        events += [
            json.loads(line)
            for line in log_file
            if any(kind.encode() in line[:100] for kind in kinds)
        ]


def count_shuffled_rows(stages: list[dict]) -> int:
    """Return the total shuffle records written across the given ``StageCompleted`` events."""
    metrics = [
        metric for stage in stages for metric in stage["Stage Info"]["Accumulables"]
    ]
    return sum(
        metric["Value"]
        for metric in metrics
        if metric["Name"].endswith("shuffle.write.recordsWritten")
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    """Sort by exact-valued columns first, so that rounding errors cannot misalign the rows being compared."""
    return repr(
        [value for value in row if not isinstance(value, (float, list))]
    ), _format_rounded(row)


def _format_rounded(value) -> str:
    if isinstance(value, (tuple, list)):
        return f"[{','.join(map(_format_rounded, value))}]"
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _is_close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    )
