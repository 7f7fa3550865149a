"""Argument validation that every job runs before starting any work."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from pixlex.sources.files import Location


def check_paths(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    """Validate that all inputs exist and that none overlaps the output, which will be overwritten."""
    if not all(str(path or "").strip() for path in (*inputs, output)):
        raise ValueError("paths must not be empty")
    target = Location(spark, output)
    for path in inputs:
        source = Location(spark, path)
        if not (source.exists() or source.matches()):
            raise FileNotFoundError(f"no such input: {path}")
        if target.holds(source) or source.holds(target):
            raise ValueError(f"the output {output} overlaps the input {path}")


def check_counts(**counts: int | None) -> None:
    """Validate that each count is a positive integer or None."""
    for name, count in counts.items():
        if count is not None and (not isinstance(count, int) or count < 1):
            raise ValueError(
                f"{name} must be a whole number of at least 1, not {count!r}"
            )
