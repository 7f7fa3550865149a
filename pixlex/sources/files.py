"""Path utilities for any Hadoop file system, and a writer that stores each row as a separate file."""

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, url_decode

SUCCESS_MARKER = "_SUCCESS"
# Matches the first character of hidden names, writer metadata names and the _COPYING_ suffix of an in-progress copy.
NON_DATA_PATH_PATTERN = r"(?<![^/])(?:\.|_(?=SUCCESS|temporary|spark_metadata|committed_|started_))|(?<=\.)_(?=COPYING_)"
# Matches the above, plus reserved characters, control characters and slashes around an empty path segment.
UNSAFE_PATH_PATTERN = rf"{NON_DATA_PATH_PATTERN}|[%+:\\\x00-\x1f]|(?<![^/])/|/(?![^/])"


class Location:
    """A file or directory path, resolved the same way as by the session's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(hadoop_path)
        self._text = self._path.toString()
        self._temporary = False

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def matches(self, pattern: str = "") -> list[str]:
        """Return the sorted glob matches for this location, or for ``pattern`` relative to it."""
        statuses = self._system.globStatus((self / pattern if pattern else self)._path)
        if not statuses:
            return []
        # Fetch the paths as a single string to avoid a JVM round trip per path.
        jvm, count = self._spark._jvm, len(statuses)
        paths = self._spark.sparkContext._gateway.new_array(jvm.Object, count)
        jvm.System.arraycopy(
            getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
            0,
            paths,
            0,
            count,
        )
        return sorted(
            getattr(jvm, "org.apache.commons.lang3.StringUtils")
            .join(paths, "\0")
            .split("\0")
        )

    def first_file(self) -> "Location | None":
        """Return this file, or one data file in this directory or its partitions, without a full listing."""
        if not self._system.isDirectory(self._path):
            return self if self.exists() else None
        entries = self._system.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if name[0] not in "._":
                return (
                    (self / name).first_file()
                    if "=" in name or entry.isFile()
                    else None
                )
        return None

    def starts_with(self, prefix: bytes) -> bool:
        stream = self._system.open(self._path)
        try:
            return all(stream.read() == byte for byte in prefix)
        finally:
            stream.close()

    def uri(self) -> str:
        """Return this location as a PyArrow-compatible URI, which tasks use to access individual files."""
        return quote(self._text, safe="/:@")

    def is_open_to_tasks(self) -> bool:
        """Return whether PyArrow has a file system for ``uri``. Some storage backends are Hadoop-only."""
        try:
            FileSystem.from_uri(self.uri())
        except (OSError, pa.ArrowException):
            return False
        return True

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other}/".startswith(f"{str(self).rstrip('/')}/")

    def is_complete(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        """Write the ``_SUCCESS`` marker, since not every output committer does."""
        (self / SUCCESS_MARKER).touch()

    def touch(self) -> None:
        self._system.createNewFile(self._path)

    def move_to(self, target: "Location") -> None:
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def create(self) -> None:
        """Create this directory, which must not already exist."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(f"cannot make a new folder {self}")

    def create_temporary(self) -> None:
        """Create this directory, which must not already exist, and delete it when the application exits."""
        self.create()
        self._system.deleteOnExit(self._path)
        self._temporary = True

    def discard(self) -> None:
        """Delete a temporary directory early. Only the instance that created it may do so."""
        if not self._temporary:
            raise PermissionError(f"{self} was not made here")
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
        self._temporary = False


def write_files(files: DataFrame, output_dir: str) -> None:
    """Write each (``path``, ``content``) row as a file under ``output_dir``, from the executors.

    Paths are preserved, except that characters which would escape the directory, hide the file
    or be unreadable to the JVM are percent-encoded. ``decode_original_path`` reverses the encoding.
    """
    spark = files.sparkSession
    root_uri = Location(spark, output_dir).uri()
    supports_unicode = spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
    unsafe_pattern = re.compile(
        UNSAFE_PATH_PATTERN if supports_unicode else f"{UNSAFE_PATH_PATTERN}|[^ -~]"
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target = posixpath.join(
                    base_path, unsafe_pattern.sub(_percent_encode, path)
                )
                fs.create_dir(posixpath.dirname(target))
                with fs.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    written_paths = files.select("path", col("content").cast("binary")).mapInArrow(
        write_batches, "path string"
    )
    written_paths.write.format("noop").mode("append").save()
    Location(spark, output_dir).mark_complete()


def decode_original_path(location: Column, base_dir: Location) -> Column:
    """Return the original ``path`` of the file that ``write_files`` wrote to ``location`` under ``base_dir``."""
    return url_decode(substr(location, lit(len(str(base_dir)) + 2)))


def _percent_encode(found: re.Match) -> str:
    return "".join(f"%{byte:02X}" for byte in found[0].encode())
