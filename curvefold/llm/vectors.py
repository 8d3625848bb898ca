"""Validate embedding columns and L2-normalise their vectors on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from curvefold.functions.arrays import group_indices_by_label, to_matrix
from curvefold.functions.columns import is_finite
from curvefold.llm.ragged import list_lengths


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null or non-finite value."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    is_valid = (
        is_finite(min_value)
        & is_finite(max_value)
        & ((min_value != 0) | (max_value != 0))
        & has_no_nulls
    )
    return F.coalesce(is_valid, F.lit(False))


def normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors in double precision. All must be valid and have the same dimension."""
    matrix = to_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def split_by_dimension(
    batch: pa.RecordBatch, vector_col: str
) -> Iterator[pa.RecordBatch]:
    """Split a batch into one sub-batch per vector dimension."""
    return (
        batch.take(indices)
        for _, indices in group_indices_by_label(list_lengths(batch[vector_col]))
    )
