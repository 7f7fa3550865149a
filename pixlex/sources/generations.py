"""Append or replace output by adding a numbered directory, so an interrupted write never corrupts existing data."""

from pyspark.sql import DataFrame, SparkSession

from pixlex.sources.files import SUCCESS_MARKER, Location
from pixlex.sources.tables import write_table

GENERATION_COLUMN = "generation"
# Marks a generation that supersedes all earlier ones.
BASE_MARKER = "_BASE"


class GenerationStore:
    """A set of ``generation=N`` directories under one root. Readers see only committed generations."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = Location(spark, root)

    def folder(self, generation: int) -> Location:
        return self.root / f"{GENERATION_COLUMN}={generation}"

    def exist(self) -> bool:
        """Return whether the root contains any generation directories, committed or not."""
        return bool(self.root.matches(f"{GENERATION_COLUMN}=*"))

    def numbers(self) -> list[int]:
        """Return the committed generations that have not been superseded, oldest first."""
        committed = self._marked(SUCCESS_MARKER)
        base_generation = max(committed & self._marked(BASE_MARKER), default=0)
        return sorted(
            generation for generation in committed if generation >= base_generation
        )

    def latest(self) -> Location | None:
        """Return the directory of the latest committed generation, if there is one."""
        generations = self.numbers()
        return self.folder(generations[-1]) if generations else None

    def next_folder(self) -> Location:
        """Return an unused directory path, numbered after all existing generations, committed or not."""
        return self.folder(
            max(
                map(
                    _parse_generation_number,
                    self.root.matches(f"{GENERATION_COLUMN}=*"),
                ),
                default=-1,
            )
            + 1
        )

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as a new generation."""
        folder = self.next_folder()
        write_table(df, folder, mode="error")
        folder.mark_complete()

    def replace_all(self, df: DataFrame) -> None:
        """Write ``df`` as a new generation that supersedes all earlier ones once committed."""
        folder = self.next_folder()
        (folder / BASE_MARKER).touch()
        write_table(df, folder, mode="append")
        folder.mark_complete()

    def write_once(self, generation: int, df: DataFrame) -> None:
        """Write ``df`` as the given generation, unless an earlier attempt already committed it."""
        folder = self.folder(generation)
        if not folder.is_complete():
            write_table(df, folder)
            folder.mark_complete()

    def read(self, schema: str, generations: list[int] | None = None) -> DataFrame:
        """Read the given generations, by default all current committed ones, with a ``generation`` column."""
        generations = self.numbers() if generations is None else generations
        folders = [
            f"{self.root}/{GENERATION_COLUMN}={generation}"
            for generation in generations
        ]
        schema = f"{schema}, {GENERATION_COLUMN} long"
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        return (
            self._spark.read.schema(schema)
            .option("basePath", str(self.root))
            .parquet(*folders)
        )

    def _marked(self, marker: str) -> set[int]:
        return {
            _parse_generation_number(path.rpartition("/")[0])
            for path in self.root.matches(f"{GENERATION_COLUMN}=*/{marker}")
        }


def _parse_generation_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])
