"""Helpers for converting vectors between Arrow batches and NumPy matrices inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CHUNK_CELLS = 1 << 21


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    return to_raw_matrix(vectors).astype(np.float64, copy=False)


def to_raw_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like ``to_matrix``, but preserve the dtype, since values may be cached as bytes."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as uint8 if all its values are integers in 0-255, as in a descriptor, else as float64."""
    with np.errstate(invalid="ignore"):
        uint8_matrix = matrix.astype(np.uint8)
    rows = zip((uint8_matrix == matrix).all(axis=1), uint8_matrix, matrix)
    return pa.array(
        [
            (uint8_row if lossless else row).tobytes()
            for lossless, uint8_row, row in rows
        ],
        pa.binary(),
    )


def unpack_rows(packed: pa.Array, dimension: int) -> np.ndarray:
    """Deserialize the output of ``pack_rows`` into the original matrix."""
    rows = packed.to_numpy(zero_copy_only=False)
    matrix = np.empty((len(packed), dimension))
    is_uint8 = pc.binary_length(packed).to_numpy() == dimension
    for mask, dtype in ((is_uint8, np.uint8), (~is_uint8, np.float64)):
        matrix[mask] = np.frombuffer(b"".join(rows[mask]), dtype).reshape(-1, dimension)
    return matrix


def to_list_array(values: pa.Array, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def with_columns(
    batch: pa.RecordBatch, keep_columns: list[str], **new_columns
) -> pa.RecordBatch:
    """Select ``keep_columns`` from the batch and append ``new_columns``."""
    return pa.record_batch(
        {**{name: batch[name] for name in keep_columns}, **new_columns}
    )


def sort_rows(
    table: pa.Table | pa.RecordBatch, *columns: str
) -> pa.Table | pa.RecordBatch:
    """Sort rows by the given columns in ascending order."""
    return table.sort_by([(name, "ascending") for name in columns])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each has at least ``min_rows`` rows. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def row_chunks(
    num_rows: int, num_columns: int, max_cells: int = MAX_CHUNK_CELLS
) -> Iterator[slice]:
    """Yield row slices of a matrix with at most ``max_cells`` values each, but always at least one row."""
    step = max(1, max_cells // max(1, num_columns))
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs, both in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
