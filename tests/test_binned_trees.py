"""Tests for histogram-based tree training on large tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curvefold.models import binned_rows, binned_trees, trees
from curvefold.models.trees import VALIDATION_SHARE
from curvefold.operators.candidates import Candidate
from curvefold.operators.training import Trainer, cached_for_training
from curvefold.plans import limits
from tests.support import to_sorted_pandas, get_physical_plan, session_settings
from tests.test_trees import ROLES, make_skewed_curves, fit_candidate

FORCE_LARGE_FIT_CONF = {limits.LARGE_FIT_BYTES_KEY: "0"}
TARGET_EXPR = "t * t + 30 * sin(batch) + 9 * cos(1000 * batch * batch) + cos(id)"
FOREST_PARAMS = {"numTrees": 3, "maxDepth": 3, "subsamplingRate": 0.8, "seed": 1}


def make_curves_with_nulls(spark):
    return make_skewed_curves(spark, TARGET_EXPR).withColumn(
        "size", F.expr("if(id % 17 = 0, NULL, size)")
    )


@pytest.mark.parametrize(
    ("family", "params"),
    [
        (
            "forest",
            {
                "numTrees": 1,
                "bootstrap": False,
                "maxDepth": 7,
                "minInstancesPerNode": 4,
            },
        ),
        (
            "boosted",
            {
                "maxIter": 3,
                "maxDepth": 2,
                "minWeightFractionPerNode": 0.2,
                "maxBins": 8,
            },
        ),
        (
            "boosted",
            {"maxIter": 9, "maxDepth": 1, "stepSize": 0.9, VALIDATION_SHARE: 0.3},
        ),
    ],
)
def test_fit_without_sampling_matches_mllib(spark, monkeypatch, family, params):
    df = make_curves_with_nulls(spark)
    candidate = Candidate(family, family, params)
    expected = fit_candidate(df, candidate)
    monkeypatch.setattr(trees, "_ESTIMATORS", {})
    monkeypatch.setattr(binned_rows, "_MAX_TREES_WALKED", 1)
    monkeypatch.setattr(binned_trees, "_BINS_PER_PASS", 1000)
    with session_settings(spark, FORCE_LARGE_FIT_CONF):
        model = fit_candidate(df, candidate)
    matrix = to_sorted_pandas(df.select(*ROLES.features)).to_numpy()
    assert list(map(len, model.trees)) == list(map(len, expected.trees))
    assert model.predict(matrix) == pytest.approx(expected.predict(matrix))
    assert model.importances == pytest.approx(expected.importances)


def test_seeded_forest_is_independent_of_holdout_rows_and_partitioning(
    spark, monkeypatch
):
    df = make_skewed_curves(spark, TARGET_EXPR)
    candidate = Candidate("forest", "forest", FOREST_PARAMS)
    corrupted_df = df.withColumns(
        {name: F.expr(f"if(fold_no = 1, -id, {name})") for name in "ty"}
    )
    with session_settings(spark, FORCE_LARGE_FIT_CONF):
        expected = fit_candidate(df, candidate, 1)
        monkeypatch.setattr(binned_rows, "_BLOCK_BYTES", 10_000)
        monkeypatch.setattr(binned_rows, "_MAX_COLLECTED_BYTES", 0)
        model = fit_candidate(corrupted_df.repartition(5), candidate, 1)
    matrix = to_sorted_pandas(df.select(*ROLES.features)).to_numpy()
    assert model.predict(matrix) == pytest.approx(expected.predict(matrix))
    assert model.trees[0] != model.trees[1]


@pytest.mark.parametrize(("bootstrap", "variance"), [(True, 0.7), (False, 0.21)])
def test_row_sampling_matches_rate_and_is_independent_per_tree(bootstrap, variance):
    *salts, row_keys = np.random.default_rng(1).integers(
        2**64, size=(3, 100_000), dtype=np.uint64
    )
    probabilities = binned_trees._sampling_probabilities(0.7, bootstrap)
    weights_a, weights_b = (
        binned_rows.BinnedTree(int(salt[0]) | 1, probabilities).weights(row_keys)
        for salt in salts
    )
    assert (weights_a.mean(), weights_a.var()) == pytest.approx(
        (0.7, variance), abs=0.02
    )
    assert abs(np.corrcoef(weights_a, weights_b)[0, 1]) < 0.02


def test_large_table_is_not_shuffled_or_left_cached(spark):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs().keys())
    with (
        session_settings(spark, FORCE_LARGE_FIT_CONF),
        cached_for_training(
            make_skewed_curves(spark, TARGET_EXPR), ROLES, ["fold_no"]
        ) as train_df,
    ):
        Trainer(train_df, ROLES, "fold_no").fit(
            Candidate("forest", "forest", FOREST_PARAMS)
        )
        assert (
            "Exchange" not in get_physical_plan(train_df) and train_df.count() == 1500
        )
        assert (
            set(spark.sparkContext._jsc.getPersistentRDDs().keys()) <= initial_rdd_ids
        )
