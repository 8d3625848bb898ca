"""Tests for building histograms from a block of binned rows."""

import numpy as np
import pytest

from curvefold.models import binned_rows
from curvefold.models.binned_rows import BinnedTree, BinSplit


@pytest.mark.parametrize("n_bins", [2, 16, 31, 256, 300])
def test_paired_column_histograms_match_single_column_histograms(monkeypatch, n_bins):
    rng = np.random.default_rng(n_bins)
    block = binned_rows._Block(
        rng.integers(n_bins, size=(5, 3000)).astype(np.min_scalar_type(n_bins - 1)),
        rng.integers(-9, 9, 3000).astype(float),
        rng.integers(2**64, size=3000, dtype=np.uint64),
        rng.random(3000) < 0.2,
    )
    tree = BinnedTree(12345, [0.8, 0.3], [[BinSplit(0, 1, n_bins // 3, 1)]], [0.0] * 3)
    paired, single = np.zeros((2, 5, 2 * n_bins), complex)
    for histograms, n_rows in ((paired, 0), (single, 3000)):
        monkeypatch.setattr(binned_rows, "_ROWS_PER_PAIR_OF_BINS", n_rows)
        block.count_into(histograms, tree, [2, 1])
    assert single.any(axis=1).all() and (paired == single).all()
