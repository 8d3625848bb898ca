"""Tests for feature storage and shuffle file cleanup when training on large tables."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curvefold.functions.arrays import to_bytes, to_matrix
from curvefold.models import binned_rows, binned_trees
from curvefold.models.scoring import PREDICTION, predict
from curvefold.operators.candidates import Candidate
from curvefold.operators.training import FEATURES_COLUMN, Trainer, cached_for_training
from tests.support import to_sorted_pandas, session_settings
from tests.test_binned_trees import (
    FOREST_PARAMS,
    FORCE_LARGE_FIT_CONF,
    make_curves_with_nulls,
)
from tests.test_trees import ROLES, fit_candidate


@pytest.mark.parametrize("shape", [(5, 3), (5, 0), (0, 3)])
def test_row_serialization_round_trips(shape):
    matrix = np.random.default_rng(1).random(shape)
    matrix[matrix < 0.3] = np.nan
    encoded = to_bytes(matrix)
    for sliced in (
        encoded[2:],
        encoded.cast(pa.large_binary())[2:],
        pa.chunked_array([encoded])[2:],
    ):
        np.testing.assert_array_equal(to_matrix(sliced).ravel(), matrix[2:].ravel())
        assert len(to_matrix(sliced)) == len(matrix[2:])


@pytest.mark.parametrize(
    ("family", "params"),
    [
        ("linear", {"l2": 0.1}),
        ("boosted", {"maxIter": 1, "maxDepth": 2, "minInfoGain": 0.01}),
    ],
)
def test_binary_feature_storage_preserves_predictions(spark, family, params):
    df = make_curves_with_nulls(spark).withColumn(
        "size", F.expr("if(id = 3, double('-inf'), size)")
    )
    candidate = Candidate(family, family, params)
    expected = to_sorted_pandas(predict(df, fit_candidate(df, candidate)), "id")[
        PREDICTION
    ].to_numpy()
    with session_settings(spark, FORCE_LARGE_FIT_CONF), cached_for_training(
        df, ROLES, ["fold_no"]
    ) as train_df:
        assert dict(train_df.dtypes)[FEATURES_COLUMN] == "binary"
        scored_df = predict(
            train_df,
            Trainer(train_df, ROLES, "fold_no").fit(candidate),
            FEATURES_COLUMN,
        )
        assert to_sorted_pandas(scored_df, "id")[
            PREDICTION
        ].to_numpy() == pytest.approx(expected)


def test_histograms_use_one_partition_per_core_and_leave_no_shuffle_files(
    spark, monkeypatch
):
    def list_shuffle_files() -> set[Path]:
        manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        local_dirs = (Path(local_dir.getPath()) for local_dir in manager.localDirs())
        return {
            file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*")
        }

    monkeypatch.setattr(binned_rows, "_BLOCK_BYTES", 100)
    monkeypatch.setattr(binned_rows, "_MAX_COLLECTED_BYTES", 0)
    n_cores = spark.sparkContext.defaultParallelism
    initial_files = list_shuffle_files()
    df = spark.range(0, 50 * n_cores, numPartitions=3 * n_cores).selectExpr(
        "array(sin(id)) AS values",
        "cos(id) AS label",
        "xxhash64(id) AS key",
        "false AS validates",
    )
    with binned_rows.BinnedRows.of(df, np.zeros(1), 50 * n_cores, 8, 1) as binned:
        assert all(
            tree.levels for tree in binned_trees.grow_trees(binned, FOREST_PARAMS)
        )
        assert (
            binned._blocks.getNumPartitions() == n_cores
            and list_shuffle_files() <= initial_files
        )


@pytest.mark.parametrize(("total", "is_split"), [(1e-11, False), (1e-3, True)])
def test_rounding_error_does_not_split_all_zero_node(total, is_split):
    tree = binned_rows.BinnedTree(
        1, [1.0], [[binned_rows.BinSplit(0, 0, 1, 1)]], [25, 0, 50], {0: 1e5}
    )
    histogram = np.array([[40 + total * 1j, 40]])
    node = binned_trees._PendingNode(0, 1, 1)
    assert (
        bool(binned_trees._split_node(tree, node, histogram, np.arange(1), 1))
        == is_split
    )
