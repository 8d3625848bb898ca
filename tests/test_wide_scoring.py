"""Tests for scoring wide batches when the model uses only a few columns."""

import tracemalloc

import numpy as np

from curvefold.models.model import Model, Node, Term


def test_unused_columns_are_not_copied():
    matrix = np.random.default_rng(1).random((2000, 300))
    matrix[::7, [5, 250]] = np.nan
    tree = {1: Node("x250", 0.5, True), 2: Node(None, 1.0), 3: Node(None, 4.0)}
    features = tuple(f"x{i}" for i in range(300))
    model = Model(
        "m", "boosted", features, terms=(Term("x5", 2.0, 0.25),), trees=(tree,)
    )
    tracemalloc.start()
    try:
        predictions = model.predict(matrix)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = 2 * np.nan_to_num(matrix[:, 5], nan=0.25) + np.where(
        matrix[:, 250] >= 0.5, 4, 1
    )
    assert predictions.tolist() == expected.tolist() and peak_bytes < matrix.nbytes / 10
