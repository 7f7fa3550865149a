"""Column expressions for parsing paths, snapshot names and comma-separated label lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    left,
    length,
    lit,
    split,
    substring_index,
)


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if there is none."""
    return substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the text before the last slash, or an empty string if there is none."""
    return left(path, length(path) - length(base_name(path)) - 1)


def iteration_number(snapshot_dir: Column | str) -> Column:
    """Parse the iteration number from a snapshot directory name, such as 7 for ``Iteration-00007``."""
    return substring_index(snapshot_dir, "-", -1).cast("int")


def split_labels(labels: Column | str) -> Column:
    """Split on commas and drop empty items, without trimming or deduplicating. Null returns an empty array."""
    return array_remove(split(coalesce(labels, lit("")), ","), "")
