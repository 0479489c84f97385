"""Executor-side conversion of fixed-length array batches between Arrow and NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an ``array<double>`` column to a matrix of rows, with NaN for null elements."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def iter_row_batches(rows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Iterate over an array in consecutive batches of at most ``batch_size`` rows."""
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def to_lists(matrix: np.ndarray, keep: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, optionally filtered by the mask ``keep``."""
    if keep is None:
        values = matrix.ravel()
        lengths = np.full(len(matrix), matrix.shape[1])
    else:
        values, lengths = matrix[keep], keep.sum(axis=1)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
