"""Storage for training runs (one Parquet snapshot per iteration) and codebooks (snapshots without member lists).

A run is a folder of snapshots, named ``Iteration-00000`` and so on. Only snapshots with a success marker are read.
"""

import posixpath
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    regexp_extract,
)

from pixlex.functions.arrays import group_indices_by_value
from pixlex.operators.bounds import join_lookup
from pixlex.operators.history import parse_history
from pixlex.schemas import CODEBOOK_SCHEMA, SNAPSHOT_SCHEMA, STORED_RUNS_SCHEMA
from pixlex.sources.files import SUCCESS_MARKER, Location
from pixlex.sources.generations import GenerationStore
from pixlex.sources.tables import is_parquet_table, write_table
from pixlex.workspace import (
    materialize,
    materialize_with_count,
    create_scratch_folder,
    scratch_scope,
)

# Snapshot folder name; iterations are zero-based.
SNAPSHOT_NAME_FORMAT = "Iteration-%05d"
PARTITION_COLUMN = "snapshot_dir"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_CONCURRENT_RUNS = 16


def write_snapshot(
    snapshot: DataFrame, run: str, iteration: int, mode: str = "overwrite"
) -> None:
    """Write one iteration of a run, with one file per partition.

    Iteration 0 initializes the run using the save mode ``mode``. Later iterations overwrite only their own folder.
    """
    snapshot_df = _to_snapshot_rows(snapshot.withColumn("iteration", lit(iteration)))
    root = Location(snapshot.sparkSession, run)
    folder = root / (SNAPSHOT_NAME_FORMAT % iteration)
    if iteration:
        snapshot_df.drop(PARTITION_COLUMN).write.parquet(str(folder), mode="overwrite")
    else:
        _write_run(snapshot_df, root, mode)
    folder.mark_complete()


@scratch_scope()
def write_runs(history: DataFrame, root: str) -> None:
    """Write each run in ``history`` to a ``run_id=N`` folder under ``root``.

    Existing runs with the same id are fully overwritten, so no stale snapshots remain. Other runs are
    unaffected. The history is computed once, and may itself be read from ``root``.
    """
    snapshots_df = _to_snapshot_rows(history, "run_id")
    target = Location(history.sparkSession, root)
    if target.is_open_to_tasks():
        _write_runs_in_bulk(snapshots_df, target)
    else:
        _write_runs_individually(snapshots_df, target)


def validate_run_folder(root: Location) -> None:
    """Raise ``FileExistsError`` if the folder contains non-snapshot entries, which a new run would overwrite."""
    for path in root.matches("[^._]*"):
        if not _is_snapshot(path):
            raise FileExistsError(f"{root} is not a training run: it holds {path}")


def list_complete_snapshots(spark: SparkSession, run: str) -> dict[int, str]:
    """The folders of a run's completely written snapshots, by iteration."""
    markers = Location(spark, run).matches(f"*Iteration-[0-9]*/{SUCCESS_MARKER}")
    return {
        int(folder.rpartition("-")[2]): folder
        for folder in map(posixpath.dirname, markers)
    }


def find_snapshot(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a codebook table or a snapshot folder such as ``run/Iteration-00009``.

    A run resolves to its latest complete snapshot, and a generation store to its latest published codebook.
    """
    location = Location(spark, path)
    if latest_generation := GenerationStore(spark, path).latest():
        return str(latest_generation / "codebook")
    if snapshots := list_complete_snapshots(spark, path):
        return snapshots[max(snapshots)]
    is_snapshot_path = posixpath.basename(str(location)).startswith("Iteration-")
    if (is_snapshot_path and not location.is_complete()) or location.matches(
        "{*Iteration-,generation=}[0-9]*"
    ):
        raise FileNotFoundError(f"no completely written snapshot at {path}")
    return str(path)


def read_codebook(spark: SparkSession, path: str) -> DataFrame:
    """Read ``cluster_id`` and ``centroid`` from the path resolved by ``find_snapshot``, skipping member lists."""
    return (
        spark.read.schema(CODEBOOK_SCHEMA)
        .parquet(find_snapshot(spark, path))
        .dropDuplicates(["cluster_id"])
    )


def write_codebook(
    clusters: DataFrame, path: str, mode: str = "overwrite"
) -> DataFrame:
    """Write centroids in the format that ``read_codebook`` expects, and return the written table."""
    return write_table(clusters.select("cluster_id", "centroid"), path, mode)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all complete snapshots in one scan from a run folder (as run 0), a folder of runs or a table of runs."""
    markers = Location(spark, path).matches(
        f"run_id=*/Iteration-[0-9]*/{SUCCESS_MARKER}"
    )
    folders = [
        *list_complete_snapshots(spark, path).values(),
        *map(posixpath.dirname, markers),
    ]
    if not folders:
        if not (
            is_parquet_table(spark, path)
            and {"run_id", PARTITION_COLUMN}
            <= set(spark.read.parquet(str(path)).columns)
        ):
            raise FileNotFoundError(f"{path} holds no training run")
        return parse_history(spark.read.schema(STORED_RUNS_SCHEMA).parquet(str(path)))
    path_pattern = r"(?:run_id=(-?[0-9]+)/)?(Iteration-[0-9]+)/[^/]*$"
    run_id, name = (
        regexp_extract("_metadata.file_path", path_pattern, group) for group in (1, 2)
    )
    df = (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(*folders)
    )
    return parse_history(
        df.withColumns(
            {
                "run_id": coalesce(run_id.try_cast("long"), lit(0)),
                PARTITION_COLUMN: name,
            }
        )
    )


def _is_snapshot(path: str) -> bool:
    return (
        posixpath.basename(path)
        .removeprefix(f"{PARTITION_COLUMN}=")
        .startswith("Iteration-")
    )


def _write_runs_in_bulk(snapshots_df: DataFrame, root: Location) -> None:
    """Write any number of runs in a fixed number of Spark jobs, doing all per-snapshot I/O on the executors.

    An existing run is reset by overwriting its partition with its first snapshot. All other snapshots are written
    directly to their folders, because Spark's writer does not support custom folder names. Success markers are
    created only after all snapshots are written.
    """
    uri = root.uri()
    num_partitions = snapshots_df.sparkSession.sparkContext.defaultParallelism

    def find_existing_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for row_index, run in enumerate(batch["run"].to_pylist()):
                if entries := fs.get_file_info(
                    FileSelector(f"{base_path}/{run}", allow_not_found=True)
                ):
                    names = (entry.base_name for entry in entries)
                    unexpected = next(
                        (
                            name
                            for name in names
                            if name[0] not in "._" and not _is_snapshot(name)
                        ),
                        None,
                    )
                    yield batch.slice(row_index, 1).append_column(
                        "stray", pa.array([unexpected], pa.string())
                    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), task_context = FileSystem.from_uri(uri), TaskContext.get()
        for name, folder_batches in groupby(
            _split_batches_by_folder(batches), itemgetter(0)
        ):
            folder, (_, first_batch) = f"{base_path}/{name}", next(folder_batches)
            fs.create_dir(folder)
            temp_path = f"{folder}/.attempt-{task_context.taskAttemptId()}"
            with pq.ParquetWriter(
                temp_path, first_batch.schema, fs, store_schema=False
            ) as writer:
                writer.write_batch(first_batch)
                for _, batch in folder_batches:
                    writer.write_batch(batch)
            # The file name depends only on the partition id, so task retries do not duplicate rows.
            fs.move(
                temp_path, f"{folder}/part-{task_context.partitionId():05d}.parquet"
            )
            yield pa.record_batch({"folder": [name]})

    def commit_snapshots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, resets_run in zip(
                batch["folder"].to_pylist(), batch["begins"].to_pylist()
            ):
                folder = f"{base_path}/{name}"
                if resets_run:
                    fs.create_dir(folder)
                    for entry in fs.get_file_info(
                        FileSelector(posixpath.dirname(folder))
                    ):
                        if entry.is_file:
                            fs.move(entry.path, f"{folder}/{entry.base_name}")
                fs.open_output_stream(f"{folder}/{SUCCESS_MARKER}").close()
            yield batch.select(["folder"])

    data_columns = snapshots_df.drop("run_id", PARTITION_COLUMN).columns
    run = concat(
        lit("run_id="), coalesce(col("run_id").cast("string"), lit(NULL_PARTITION))
    )
    staged_df = snapshots_df.withColumn("run", run).withColumn(
        "folder", concat_ws("/", "run", PARTITION_COLUMN)
    )
    staged_df = materialize(
        staged_df.hint("rebalance", "folder").sortWithinPartitions("folder")
    )
    runs_df = (
        staged_df.groupBy("run")
        .agg(F.min("folder").alias("first"))
        .repartition(num_partitions)
    )
    existing_df, num_existing = materialize_with_count(
        runs_df.mapInArrow(find_existing_runs, "run string, first string, stray string")
    )
    if num_existing:
        if invalid_run := existing_df.filter(col("stray").isNotNull()).first():
            raise FileExistsError(
                f"{root}/{invalid_run.run} is not a training run: it holds {invalid_run.stray}"
            )
        staged_df = join_lookup(staged_df, existing_df, "run", "left").withColumn(
            "begins", expr("folder <=> first")
        )
        writer = (
            staged_df.filter("begins")
            .select("run_id", *data_columns)
            .write.option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(str(root), mode="overwrite", partitionBy="run_id")
    else:
        staged_df = staged_df.withColumn("begins", lit(False))
    remaining_df = (
        staged_df.filter("NOT begins")
        .select("folder", *data_columns)
        .sortWithinPartitions("folder")
    )
    folders_df = (
        staged_df.select("folder", "begins").distinct().repartition(num_partitions)
    )
    for df, step in ((remaining_df, write_partition), (folders_df, commit_snapshots)):
        df.mapInArrow(step, "folder string").write.format("noop").mode("append").save()


def _split_batches_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch into (folder, rows) pairs in order of first appearance, dropping the ``folder`` column."""
    for batch in batches:
        folders = batch["folder"].dictionary_encode()
        rows = batch.drop_columns("folder")
        for folder_index, row_indices in group_indices_by_value(
            folders.indices.to_numpy()
        ):
            yield folders.dictionary[folder_index].as_py(), rows.take(row_indices)


def _write_runs_individually(snapshots_df: DataFrame, root: Location) -> None:
    """Write each run in a separate Spark job, for file systems that are only accessible from the JVM."""
    spark = snapshots_df.sparkSession
    staging_folder = Location(spark, create_scratch_folder(spark, "runs")) / "staged"
    snapshots_df.write.parquet(str(staging_folder), partitionBy="run_id")

    def publish_run(folder: str) -> None:
        run_df = spark.read.schema(
            f"{PARTITION_COLUMN} string, {SNAPSHOT_SCHEMA}"
        ).parquet(folder)
        _write_run(run_df, root / posixpath.basename(folder), "overwrite")

    with ThreadPoolExecutor(MAX_CONCURRENT_RUNS) as pool:
        list(pool.map(publish_run, staging_folder.matches("run_id=*")))


def _write_run(snapshots_df: DataFrame, run: Location, mode: str) -> None:
    """Write the snapshots as an entire run, then strip the ``key=`` prefix from Spark's partition folders."""
    validate_run_folder(run)
    snapshots_df.write.option("partitionOverwriteMode", "static").parquet(
        str(run), mode=mode, partitionBy=PARTITION_COLUMN
    )
    for name in map(posixpath.basename, run.matches(f"{PARTITION_COLUMN}=*")):
        snapshot = run / name.removeprefix(f"{PARTITION_COLUMN}=")
        (run / name).move_to(snapshot)
        snapshot.mark_complete()


def _to_snapshot_rows(history: DataFrame, *leading_columns: str) -> DataFrame:
    name = format_string(SNAPSHOT_NAME_FORMAT, "iteration").alias(PARTITION_COLUMN)
    return history.select(
        *leading_columns,
        name,
        "cluster_id",
        "centroid",
        "images",
        col("loss").cast("string"),
    )
