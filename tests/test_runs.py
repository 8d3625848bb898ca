"""Tests for run-length encoding, binning and histograms of values repeated within a curve."""

import numpy as np
import pyarrow as pa
import pytest

from curvefold.functions.arrays import to_bytes
from curvefold.functions.runs import Runs
from curvefold.models import binned_rows
from curvefold.models.binned_rows import BinnedRows, BinnedTree, BinSplit
from curvefold.plans.bounded import unpack


def _make_columns(n_rows: int, curve_rows: int) -> np.ndarray:
    rng = np.random.default_rng(curve_rows)
    columns = rng.integers(8, size=(7, n_rows), dtype=np.uint8).repeat(
        curve_rows, axis=1
    )
    columns[[1, 4]] = rng.integers(8, size=(2, columns.shape[1]))
    return columns[:, :n_rows]


@pytest.mark.parametrize(
    ("n_rows", "curve_rows"), [(1, 1), (300, 1), (300, 12), (300, 300)]
)
def test_run_length_encoding_round_trips_all_columns(n_rows, curve_rows):
    columns = _make_columns(n_rows, curve_rows)
    runs = Runs.of(columns)
    np.testing.assert_array_equal([runs[i] for i in range(len(columns))], columns)
    assert runs.by_run.size + runs.by_row.size <= 2 * n_rows + 5 * n_rows // curve_rows


@pytest.mark.parametrize("few_splits", [0, 16])
@pytest.mark.parametrize(
    ("curve_rows", "chance"), [(1, 0.8), (12, 0.8), (900, 0.8), (12, 0.0)]
)
def test_run_histograms_match_per_row_histograms(
    monkeypatch, curve_rows, chance, few_splits
):
    monkeypatch.setattr(binned_rows, "_FEW_SPLITS", few_splits)
    rng = np.random.default_rng(1)
    bins = _make_columns(900, curve_rows)
    residuals = rng.integers(-9, 9, 900) / 2
    keys = rng.integers(2**64, size=900, dtype=np.uint64)
    block = binned_rows._Block(Runs.of(bins), residuals, keys, rng.random(900) < 0.2)
    tree = BinnedTree(
        12345, [chance], [[BinSplit(0, 4, 3, 1)], [BinSplit(2, 5, 2, 3)]], [0.0] * 5
    )
    actual = np.zeros((7, 3 * 8), complex)
    expected = np.zeros((7, 5, 8), complex)
    block.count_into(actual, tree, [4, 1, 3])
    for row_bins, residual, weight in zip(
        bins.T, residuals, tree.weights(keys) * ~block.validates
    ):
        node = 1 if row_bins[4] <= 3 else 3 + (row_bins[5] > 2)
        expected[range(7), node, row_bins] += weight * complex(1, residual)
    np.testing.assert_array_equal(actual.reshape(7, 3, 8), expected[:, [4, 1, 3]])


@pytest.mark.parametrize("curve_rows", [1, 12])
def test_run_binning_matches_per_row_binning(curve_rows):
    values = _make_columns(90, curve_rows).astype(float)
    fill_values = np.arange(7.0)
    values[values == 3] = np.nan
    edges = [np.linspace(0, 7, n_edges) for n_edges in (0, 8, 1, 300, 3, 8, 15)]
    other_columns = {
        "label": np.zeros(90),
        "key": np.arange(90),
        "validates": np.zeros(90, bool),
    }
    batch = pa.record_batch({"values": to_bytes(values.T), **other_columns})
    imputed = np.where(np.isnan(values), fill_values[:, None], values)
    expected = list(map(np.searchsorted, edges, imputed))
    np.testing.assert_array_equal(
        binned_rows._bin_batch(batch, fill_values, edges).bins, expected
    )


def test_cached_block_stores_curve_level_features_once_per_curve(spark):
    df = spark.range(0, 600, numPartitions=1).selectExpr(
        "array(sin(id DIV 12), double(id % 12), cos(id DIV 12)) AS values",
        "cos(id) AS label",
        "xxhash64(id) AS key",
        "false AS validates",
    )
    with BinnedRows.of(df, np.zeros(3), 600, 16, 1) as binned:
        [block] = map(unpack, binned._blocks.collect())
    assert block.bins.by_run.shape == (2, 50) and block.bins.by_row.shape == (1, 600)
