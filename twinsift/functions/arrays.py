"""Conversions between Arrow list columns and NumPy arrays, for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.ListArray | pa.ChunkedArray


def flatten_lists(lists: ListColumn) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column into its values, each value's row index, and each list's length."""
    sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
    return (
        np.asarray(pc.list_flatten(lists)),
        np.repeat(np.arange(len(sizes)), sizes),
        sizes,
    )


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` found in ``sorted_keys``, and the indices of those matches."""
    indices = np.searchsorted(sorted_keys, values)
    is_found = indices < len(sorted_keys)
    is_found[is_found] = sorted_keys[indices[is_found]] == values[is_found]
    return is_found, indices[is_found]


def to_list_array(
    values: np.ndarray, sizes: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.Array:
    """Split ``values`` into an Arrow array of consecutive lists with the given sizes."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, pa.array(values), mask=mask)


def as_matrix(vectors: ListColumn) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def to_vector_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be non-zero."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_unit_vector_array(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to a list column of unit vectors; zero or non-finite rows become null."""
    is_valid = matrix.any(axis=1) & np.isfinite(matrix).all(axis=1)
    return to_list_array(
        normalize_rows(matrix[is_valid]).ravel(), is_valid * matrix.shape[1], ~is_valid
    )
