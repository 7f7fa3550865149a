"""Read every file in a directory, including those that Spark's file listing skips."""

import logging
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from pixlex.sources.files import NON_DATA_PATH_PATTERN, Location
from pixlex.workspace import materialize_with_count, ensure_min_partitions

log = logging.getLogger(__name__)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory tree as (``path``, ``content``) rows, excluding hidden files and writer metadata."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listed_files = reader.load(str(path)).select("path", "content")
    skipped_files = read_skipped_files(spark, path)
    return listed_files if skipped_files is None else listed_files.union(skipped_files)


def read_skipped_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the files Spark skips, if any: empty files and underscore-prefixed names like a camera's ``_DSC0001.JPG``.

    Subdirectories are listed in parallel on the executors.
    """
    location = Location(spark, path)
    root_uri, prefix = location.uri(), str(location)
    try:
        fs, base_path = FileSystem.from_uri(root_uri)
        file_type = fs.get_file_info(base_path).type
    except (OSError, pa.ArrowException):
        file_type = FileType.NotFound
    if file_type == FileType.NotFound:
        log.warning(
            "cannot search %s for empty files or names that begin with an underscore; they are left out",
            path,
        )
        return None
    root_entries = (
        fs.get_file_info(FileSelector(base_path))
        if file_type == FileType.Directory
        else []
    )
    folders = [
        base_path,
        *(entry.path for entry in root_entries if entry.type == FileType.Directory),
    ]

    def list_skipped_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_fs, _ = FileSystem.from_uri(root_uri)
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            selector = (
                [base_path]
                if file_type == FileType.File
                else FileSelector(folder, recursive=folder != base_path)
            )
            skipped_paths = [
                entry.path
                for entry in task_fs.get_file_info(selector)
                if entry.is_file
                and _is_skipped_by_spark(
                    entry.path[len(base_path) :] or f"/{entry.base_name}", entry.size
                )
            ]
            yield pa.record_batch({"file": pa.array(skipped_paths, pa.string())})

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs, _ = FileSystem.from_uri(root_uri)
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            with task_fs.open_input_stream(file, compression=None) as stream:
                yield pa.record_batch(
                    {
                        "path": [prefix + file[len(base_path) :]],
                        "content": [stream.read()],
                    }
                )

    folders_df = spark.createDataFrame(pa.table({"folder": folders}))
    files, count = materialize_with_count(
        folders_df.mapInArrow(list_skipped_files, "file string")
    )
    return (
        ensure_min_partitions(files).mapInArrow(
            read_contents, "path string, content binary"
        )
        if count
        else None
    )


def _is_skipped_by_spark(relative_path: str, size: int) -> bool:
    """Return whether this is a data file that Spark skips.

    Spark skips empty files, and treats underscore-prefixed names as metadata unless they could be ``key=value``
    partition directories.
    """
    return bool(
        not size or re.search("/_[^/=]*(?![^/])", relative_path)
    ) and not re.search(NON_DATA_PATH_PATTERN, relative_path)
