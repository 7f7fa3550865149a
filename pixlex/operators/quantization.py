"""Product quantization (Jégou, Douze and Schmid, 2011): encode a vector as one compact code per subvector."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, flatten, zip_with

from pixlex.functions.arrays import (
    from_matrix,
    group_indices_by_value,
    to_matrix,
    to_raw_matrix,
)
from pixlex.functions.distances import nearest
from pixlex.functions.vectors import vector_literal
from pixlex.operators.bounds import collect_model, join_lookup
from pixlex.operators.codebook import MAX_CENTRES
from pixlex.operators.descriptors import POINT_KEY, QUERY_POINT_KEY
from pixlex.operators.lloyd import fit_models
from pixlex.operators.neighbours import find_exact_neighbours
from pixlex.operators.seeding import cache_training_blocks

QUANTIZER_SCHEMA = "part int, code int, centroid array<double>"
PRECISION_BITS = 16


def train_quantizer(
    points: DataFrame,
    n_subvectors: int = 16,
    n_codes: int = 16,
    seed: int = 0,
    max_iter: int = 6,
    key: Sequence[str] = POINT_KEY,
) -> DataFrame:
    """Fit up to ``n_codes`` centroids for each contiguous subvector of ``vec``, training all subspaces together."""

    def split_batch(batch: pa.RecordBatch):
        indices = np.arange(len(batch))
        return (
            (part, indices, values)
            for part, values in enumerate(_split_subvectors(batch["vec"], n_subvectors))
        )

    with cache_training_blocks(points, ["vec"], key, seed) as blocks:
        models = fit_models(
            blocks, [n_codes] * n_subvectors, seed, max_iter, split_batch
        )
    records = [
        {"part": part, "code": code, "centroid": centroid}
        for part, model in models.items()
        for code, centroid in enumerate(_round_centres(model.centroids))
    ]
    return points.sparkSession.createDataFrame(
        pa.Table.from_pylist(records) if records else [], QUANTIZER_SCHEMA
    )


def encode_vectors(points: DataFrame, quantizer: DataFrame) -> DataFrame:
    """Replace ``vec`` with ``codes`` (each subvector's nearest centroid) and the squared quantization ``error``."""
    centres = _centres_by_part(quantizer)

    @arrow_udf("codes array<int>, error double")
    def encode(vectors: pa.Array) -> pa.Array:
        codes, errors = zip(
            *map(nearest, _split_subvectors(vectors, len(centres)), centres)
        )
        columns = [
            from_matrix(np.column_stack(codes).astype(np.int32)),
            np.sum(errors, axis=0),
        ]
        return pa.StructArray.from_arrays(columns, ["codes", "error"])

    return points.withColumn("vec", encode("vec")).select("*", "vec.*").drop("vec")


def reconstruct_vectors(encoded: DataFrame, quantizer: DataFrame) -> DataFrame:
    """Add ``restored``, the vector reconstructed by concatenating the centroids indexed by ``codes``."""
    centres = vector_literal(_centres_by_part(quantizer)).cast(
        "array<array<array<double>>>"
    )
    return encoded.withColumn(
        "restored", flatten(zip_with(centres, "codes", lambda part, code: part[code]))
    )


def find_quantized_neighbours(
    encoded: DataFrame, quantizer: DataFrame, query_points: DataFrame, count: int = 5
) -> DataFrame:
    """Find the ``count`` encoded points whose ``restored`` vectors are nearest to each uncompressed query point.

    Only the codes are read, and each task decodes one batch at a time.
    """
    centres = _centres_by_part(quantizer)

    def decode(codes: pa.Array) -> np.ndarray:
        return np.hstack(
            [part[code] for part, code in zip(centres, to_raw_matrix(codes).T)]
        )

    points = encoded.selectExpr(*POINT_KEY, "string(NULL) AS file_name", "codes AS vec")
    neighbours = find_exact_neighbours(points, query_points, count, decode).drop(
        "file_name"
    )
    decoded = reconstruct_vectors(
        join_lookup(encoded.select(*POINT_KEY, "codes"), neighbours, POINT_KEY),
        quantizer,
    )
    return decoded.select(
        *QUERY_POINT_KEY, "rank", *POINT_KEY, "codes", "restored", "dist2"
    )


def _round_centres(centres: np.ndarray) -> np.ndarray:
    """Round centres to ``PRECISION_BITS`` bits so distances to integer vectors are exact and equal codes tie."""
    step = 2.0 ** (np.frexp(np.abs(centres).max(initial=0))[1] - PRECISION_BITS)
    return np.rint(centres / step) * step


def _split_subvectors(vectors: pa.Array, n_subvectors: int) -> Iterator[np.ndarray]:
    return map(
        np.ascontiguousarray,
        np.array_split(to_raw_matrix(vectors), n_subvectors, axis=1),
    )


def _centres_by_part(quantizer: DataFrame) -> list[np.ndarray]:
    table = collect_model(quantizer, MAX_CENTRES, "a quantizer").sort_by("code")
    return [
        to_matrix(table["centroid"].take(indices))
        for _, indices in group_indices_by_value(table["part"].to_numpy())
    ]
