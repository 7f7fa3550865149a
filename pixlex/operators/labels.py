"""Build label facts and label lists from annotation catalogs, validate them, and look up labels by file name."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    inline,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from pixlex.functions.names import base_name, split_labels
from pixlex.operators.annotations import (
    annotation_pairs,
    category_catalog,
    distinct_pairs,
    image_catalog,
)
from pixlex.operators.bounds import join_lookup

LABEL_KINDS = ("super_category", "category_name")


def join_categories(pairs: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category names to each pair. Unknown ids are dropped; an id with several definitions yields a row for each."""
    return join_lookup(pairs, categories, "category_id").select(
        "image_id", "category_id", *LABEL_KINDS
    )


def join_image_paths(categorized: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each pair's ``image_path``. Unknown images and images without annotations are dropped."""
    return categorized.join(catalog, "image_id").select(
        "image_id", "category_id", *LABEL_KINDS, "image_path"
    )


def label_facts(documents: DataFrame) -> DataFrame:
    """Build the image-category fact table from the combined definitions and annotations of all parsed documents."""
    pairs = distinct_pairs(annotation_pairs(documents))
    return join_image_paths(
        join_categories(pairs, category_catalog(documents)), image_catalog(documents)
    )


def label_lists(facts: DataFrame, kinds: Sequence[str] = LABEL_KINDS) -> DataFrame:
    """Return each ``image_path`` with a comma-separated label list per given kind, ordered by category id.

    There is one label per fact, so a cat and a dog give the super-categories ``animal,animal``. Facts are
    distinct, so a list grows with the number of categories and not with the number of objects.
    """
    entries = sort_array(
        collect_list(struct("category_id", "category_name", "super_category"))
    )
    images = facts.groupBy("image_path").agg(entries.alias("entries"))
    return images.select(
        "image_path",
        *[array_join(f"entries.{kind}", ",").alias(kind) for kind in kinds],
    )


def super_category_lists(facts: DataFrame) -> DataFrame:
    """Return ``label_lists`` for super-categories only."""
    return label_lists(facts, ["super_category"])


def category_lists(facts: DataFrame) -> DataFrame:
    """Return ``label_lists`` for category names only."""
    return label_lists(facts, ["category_name"])


def build_label_map(
    lists: DataFrame, kind: str = "super_category", distinct: bool = False
) -> DataFrame:
    """Build a lookup table from ``image_path`` to ``labels`` by splitting the ``kind`` column into an array."""
    labels = split_labels(kind)
    return lists.select(
        "image_path", (array_distinct(labels) if distinct else labels).alias("labels")
    )


def build_category_map(facts: DataFrame) -> DataFrame:
    """Build a lookup table from ``image_path`` to its distinct category names, as ``labels``."""
    return facts.groupBy("image_path").agg(
        sort_array(collect_set("category_name")).alias("labels")
    )


def join_member_labels(
    members: DataFrame,
    label_map: DataFrame,
    on_missing: str = "empty",
    hot: bool = False,
) -> DataFrame:
    """Add ``labels`` from a label map, using the base name of ``file_name`` as the join key.

    An image missing from the map gets an empty array (``empty``), gets null (``null``) or fails the job (``error``).
    In a histogram or a bag, the vocabulary size bounds the rows per file name. Set ``hot`` when there is no such
    bound, e.g. across stored runs, to split skewed keys over several tasks.
    """
    fallbacks = {
        "empty": array(),
        "null": lit(None),
        "error": raise_error(concat(lit("no labels for "), col("file_name"))),
    }
    if on_missing not in fallbacks:
        raise ValueError(
            f"on_missing must be one of {sorted(fallbacks)}, not {on_missing!r}"
        )
    keyed_members = members.withColumn("image_path", base_name("file_name"))
    joined = (
        join_lookup(keyed_members, label_map, "image_path", "left")
        if hot
        else keyed_members.join(label_map, "image_path", "left")
    )
    return joined.select(
        *members.columns, coalesce("labels", fallbacks[on_missing]).alias("labels")
    )


def compute_category_counts(documents: DataFrame) -> DataFrame:
    """Compute ``n_objects``, ``n_images`` and ``max_per_image`` per category definition, over known images only."""
    per_image_counts = (
        annotation_pairs(documents).groupBy("image_id", "category_id").count()
    )
    counts = (
        per_image_counts.join(image_catalog(documents), "image_id", "left_semi")
        .groupBy("category_id")
        .agg(
            F.sum("count").alias("n_objects"),
            F.count("*").alias("n_images"),
            F.max("count").alias("max_per_image"),
        )
    )
    return (
        category_catalog(documents)
        .join(counts, "category_id", "left")
        .fillna(0, counts.columns[1:])
    )


def find_annotation_problems(documents: DataFrame, files: DataFrame) -> DataFrame:
    """Report records the label joins would silently drop or duplicate, as ``problem``, ``subject`` and a count ``n``.

    - ``unknown_image``, ``unknown_category``: an id that is annotated n times but never defined
    - ``image_conflict``, ``category_conflict``: an id with n definitions
    - ``shared_name``: a file name shared by n image ids
    - ``unannotated_image``: an image id without annotations
    - ``unlisted_file``: a ``path`` in ``files`` whose base name is not listed in any document
    """
    pairs = distinct_pairs(annotation_pairs(documents))
    images = image_catalog(documents)
    n_definitions = col("defined")
    n_references = col("used")
    one = lit(1)
    name_counts = images.groupBy("image_path").agg(F.count("*").alias("defined"))
    unlisted_files = files.join(
        images, base_name("path") == col("image_path"), "left_anti"
    )
    problem_dfs = [
        _build_problem_rows(
            _count_definitions_and_references(images, pairs, "image_id"),
            "image_id",
            unknown_image=(n_definitions == 0, n_references),
            image_conflict=(n_definitions > 1, n_definitions),
            unannotated_image=(n_references == 0, one),
        ),
        _build_problem_rows(
            _count_definitions_and_references(
                category_catalog(documents), pairs, "category_id"
            ),
            "category_id",
            unknown_category=(n_definitions == 0, n_references),
            category_conflict=(n_definitions > 1, n_definitions),
        ),
        _build_problem_rows(
            name_counts, "image_path", shared_name=(n_definitions > 1, n_definitions)
        ),
        _build_problem_rows(unlisted_files, "path", unlisted_file=(lit(True), one)),
    ]
    return reduce(DataFrame.unionByName, problem_dfs)


def _count_definitions_and_references(
    catalog: DataFrame, pairs: DataFrame, key: str
) -> DataFrame:
    occurrences = catalog.select(key, lit(True).alias("defines")).union(
        pairs.select(key, lit(False))
    )
    is_definition = col("defines")
    return occurrences.groupBy(key).agg(
        count_if(is_definition).alias("defined"), count_if(~is_definition).alias("used")
    )


def _build_problem_rows(
    df: DataFrame, subject_column: str, **checks: tuple[Column, Column]
) -> DataFrame:
    """Emit a problem row, with its count, for each check whose condition holds on an input row."""
    entries = [
        when(
            condition, struct(lit(name).alias("problem"), count.cast("long").alias("n"))
        )
        for name, (condition, count) in checks.items()
    ]
    problems = df.select(
        col(subject_column).cast("string").alias("subject"),
        inline(array_compact(array(*entries))),
    )
    return problems.select("problem", "subject", "n")
