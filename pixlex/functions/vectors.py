"""Column expressions over vectors, which are stored as ``array<double>``."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    exists,
    expr,
    lit,
    size,
    when,
    zip_with,
)

from pixlex.schemas import DESCRIPTOR_DIM


def vector_literal(values: Iterable) -> Column:
    """Build a literal vector, or nested array of vectors, from ``values`` without losing precision."""

    def to_sql(value) -> str:
        return (
            f"array({', '.join(map(to_sql, value))})"
            if isinstance(value, Iterable)
            else f"{float(value)!r}D"
        )

    return expr(to_sql(values))


def element_sum(vector: Column | str) -> Column:
    """Return the sum of a vector's elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def squared_length(vector: Column | str) -> Column:
    """Return the squared L2 norm of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def dot(a: Column | str, b: Column | str) -> Column:
    """Return the dot product, or null if the dimensions differ."""
    return element_sum(zip_with(a, b, lambda x, y: x * y))


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Return the squared Euclidean distance, or null if the dimensions differ."""
    return element_sum(zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def vector_sum(column: str, dimension: int = DESCRIPTOR_DIM) -> Column:
    """Sum vectors element-wise across rows, using scalar sums that Spark partially aggregates before the shuffle."""
    return expr(
        f"array({', '.join(f'sum(`{column}`[{index}])' for index in range(dimension))})"
    )


def is_finite(vector: Column) -> Column:
    """Return true if a non-empty vector contains no null, NaN or infinity; false or null otherwise."""
    # NaN sorts above infinity, and array_contains returns null when it finds no match in an array containing a null.
    return (array_max(vector) < float("inf")) & ~array_contains(vector, float("-inf"))


def is_valid_vector(vector: Column, dimension: int = DESCRIPTOR_DIM) -> Column:
    """Return true if the vector has exactly ``dimension`` values, all finite; false or null otherwise."""
    return (size(vector) == dimension) & is_finite(vector)


def vector_rejection_reason(vector: Column, dimension: int = DESCRIPTOR_DIM) -> Column:
    """Return the reason a vector fails validation, or null if it is valid."""
    return (
        when(is_valid_vector(vector, dimension), lit(None))
        .when(vector.isNull(), "null_vector")
        .when(size(vector) != dimension, "wrong_length")
        .when(exists(vector, lambda value: value.isNull()), "null_value")
        .otherwise("not_finite")
    )


def filter_valid_vectors(
    vectors: Column | str, dimension: int = DESCRIPTOR_DIM
) -> Column:
    """Filter an array to its valid vectors, preserving order. Null returns an empty array."""
    return coalesce(
        F.filter(vectors, lambda vector: is_valid_vector(vector, dimension)), F.array()
    )


def to_vector(array: Column) -> Column:
    """Convert an array to a dense Spark ML vector."""
    return array_to_vector(array)


def component(vector: Column, index: int) -> Column:
    """Return the element of a Spark ML vector at a zero-based index."""
    return vector_to_array(vector)[index]
