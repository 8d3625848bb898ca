"""Conversions between Arrow batches and numpy matrices inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _doubles_from_binary(rows: pa.Array) -> np.ndarray:
    if not len(rows):
        return np.empty(0)
    rows = rows.cast(pa.large_binary())
    _, offsets, content = rows.buffers()
    start, end = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)[
        [0, -1]
    ].tolist()
    return np.frombuffer(content[start:end]) if end > start else np.empty(0)


def to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long arrays, or the result of ``to_bytes``, as a matrix with NaN for nulls."""
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    if isinstance(rows, pa.BinaryArray | pa.LargeBinaryArray):
        values = _doubles_from_binary(rows)
    else:
        values = rows.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(rows), len(values) // max(len(rows), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column with one array per row."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """A matrix as a binary column with each row's doubles, which the JVM moves in one piece."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * 8 * matrix.shape[1]
    content = np.ascontiguousarray(matrix, np.float64).ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct integer label with the positions at which it occurs."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = np.unique(labels[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
