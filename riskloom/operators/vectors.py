"""Executor-side helpers for feature vectors, stored as arrays or, if sparse, as MLlib vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    unwrap_udt,
    zip_with,
)
from pyspark.sql.types import DataType

_SPARSE_VECTOR_TYPE = 0


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length arrays or MLlib vectors to the rows of a dense matrix."""
    if not pa.types.is_struct(vectors.type):
        return _flatten_lists(vectors).reshape(len(vectors), -1)
    size, indices, values = (
        pc.struct_field(vectors, f) for f in ("size", "indices", "values")
    )
    width = pc.coalesce(size, pc.list_value_length(values))[0].as_py()
    is_sparse = pc.is_valid(indices).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width))
    matrix[~is_sparse] = _flatten_lists(values.filter(~is_sparse)).reshape(-1, width)
    rows = np.repeat(
        np.flatnonzero(is_sparse), pc.list_value_length(indices.filter(is_sparse))
    )
    matrix[rows, _flatten_lists(indices)] = _flatten_lists(values.filter(is_sparse))
    return matrix


def numbers_and_ones(
    vectors: pa.ChunkedArray, num_numeric: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split MLlib vectors into their leading numeric values and their active one-hot indices.

    Both outputs have one column per vector. Indices are 1-based within the one-hot block and padded
    with 0; the block is never densified. Plain arrays contain numeric values only.
    """
    if not pa.types.is_struct(vectors.type):
        return as_matrix(vectors).T, np.zeros((0, len(vectors)), np.int32)
    indices, value_lists = (
        pc.struct_field(vectors, field) for field in ("indices", "values")
    )
    values = _flatten_lists(value_lists)
    lengths = pc.list_value_length(value_lists).to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    positions = _indices_within_lists(lengths)
    positions[pc.is_valid(indices).to_numpy()[rows]] = _flatten_lists(indices)

    numeric_values = np.zeros((num_numeric, len(vectors)))
    is_numeric = positions < num_numeric
    numeric_values[positions[is_numeric], rows[is_numeric]] = values[is_numeric]
    is_active = ~is_numeric & (values != 0)
    counts = np.bincount(rows[is_active], minlength=len(vectors))
    one_hot_indices = np.zeros((counts.max(initial=0), len(vectors)), np.int32)
    one_hot_indices[_indices_within_lists(counts), rows[is_active]] = (
        positions[is_active] - num_numeric + 1
    )
    return numeric_values, one_hot_indices


def unpack_vectors(vector_col: str) -> Column:
    """Unwrap MLlib vectors into structs for ``values_at``.

    Dense vectors get empty indices, because null lists are much slower to transfer to Python.
    """
    fields = unwrap_udt(vector_col)
    indices = coalesce(fields["indices"], array().cast("array<int>"))
    return fields.withField("indices", indices)


def values_at(
    vectors: pa.Array, selected_indices: Sequence[int]
) -> dict[int, np.ndarray]:
    """Extract values from dense or sparse vectors, returning one array per selected index."""
    types, indices, value_lists = (
        pc.struct_field(vectors, f) for f in ("type", "indices", "values")
    )
    lengths = pc.list_value_length(value_lists).to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    positions = _indices_within_lists(lengths)
    positions[types.to_numpy()[rows] == _SPARSE_VECTOR_TYPE] = _flatten_lists(indices)

    # Values at unselected indices are written to an extra last row, which is discarded.
    output_rows = np.full(
        max([positions.max(initial=0), *selected_indices]) + 1, len(selected_indices)
    )
    output_rows[list(selected_indices)] = range(len(selected_indices))
    matrix = np.zeros((len(selected_indices) + 1, len(vectors)))
    matrix[output_rows[positions], rows] = _flatten_lists(value_lists)
    return dict(zip(selected_indices, matrix))


def interpolate_vectors(
    start: str, end: str, fraction: str, data_type: DataType
) -> Column:
    """Linearly interpolate between two array or MLlib vector columns."""
    if isinstance(data_type, VectorUDT):
        return arrow_udf(_interpolate_sparse, data_type)(start, end, fraction)
    return zip_with(start, end, lambda x, y: x + col(fraction) * (y - x))


def sparse_vector(
    size: int, numeric_values: Column, one_hot_indices: Sequence[Column]
) -> Column:
    """Build an MLlib vector from leading values and ascending one-hot indices, skipping nulls."""

    def build(numeric_batch: pa.Array, index_batch: pa.Array) -> pa.Array:
        dense = as_matrix(numeric_batch)
        active_indices = as_matrix(index_batch)
        indices = np.hstack([np.indices(dense.shape)[1], active_indices])
        values = np.hstack([dense, active_indices >= 0])
        rows, cols = np.nonzero(values)
        return _build_sparse_vectors(
            (len(values), size), rows, indices[rows, cols], values[rows, cols]
        )

    index_array = array(*[coalesce(index, lit(-1)) for index in one_hot_indices])
    return arrow_udf(build, VectorUDT())(numeric_values, index_array)


def _interpolate_sparse(start: pa.Array, end: pa.Array, fraction: pa.Array) -> pa.Array:
    start_matrix = as_matrix(start)
    interpolated = start_matrix + fraction.to_numpy()[:, None] * (
        as_matrix(end) - start_matrix
    )
    rows, indices = np.nonzero(interpolated)
    return _build_sparse_vectors(
        interpolated.shape, rows, indices, interpolated[rows, indices]
    )


def _build_sparse_vectors(
    shape: tuple[int, int], rows: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.Array:
    num_vectors, size = shape
    offsets = np.searchsorted(rows, np.arange(num_vectors + 1)).astype(np.int32)
    fields = [
        np.full(num_vectors, _SPARSE_VECTOR_TYPE, np.int8),
        np.full(num_vectors, size, np.int32),
        pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
        pa.ListArray.from_arrays(offsets, values),
    ]
    return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)


def _indices_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's zero-based index within its own list."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
