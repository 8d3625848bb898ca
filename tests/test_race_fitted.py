"""Tests for racing pre-fitted models."""

import math

import pytest

from curvefold.models.model import Model
from curvefold.operators.racing import RaceConfig, race_fitted_models
from curvefold.plans.bounded import create_local_table
from curvefold.roles import Roles

ROLES = Roles(("id",), "batch", ("x",), "y")
CONSTANT_MODELS = {
    name: Model(name, "linear", ("x",), intercept)
    for name, intercept in {"zero": 0.0, "twin": 0.0, "two": 2.0, "far": 50.0}.items()
}


def run_race(spark, targets_by_fold: dict[int, float], models=CONSTANT_MODELS) -> dict:
    """Race the models on one row per given fold, comparing them after 1, 2 and 4 folds."""
    records = [(fold, fold, fold, 0.0, y) for fold, y in targets_by_fold.items()]
    df = create_local_table(
        spark, records, "id INT, batch INT, fold_no INT, x DOUBLE, y DOUBLE"
    )
    result_df = race_fitted_models(
        df, ROLES, models, [1, 2, 3, 4], RaceConfig(first_folds=1)
    )
    return {(row.n_folds, row.model_id): row for row in result_df.collect()}


def test_race_matches_hand_computed_values(spark):
    results = run_race(spark, {1: 2.0, 2: 1.0, 3: -1.0, 4: 0.0})
    assert [results[n_folds, "two"].best_id for n_folds in (1, 2, 4)] == [
        "two",
        "two",
        "twin",
    ]
    assert results[1, "far"].std_error == math.inf
    assert [key for key, row in results.items() if row.beaten] == [(2, "far")]
    assert (4, "far") not in results and results[4, "zero"].mse_gap == 0
    # Predicting 2 instead of 0 adds -4, 0, 8 and 4 to the four squared errors.
    final_row = results[4, "two"]
    expected = math.sqrt(14 / 4), 2, math.sqrt(80 / 3 / 4)
    assert (final_row.rmse, final_row.mse_gap, final_row.std_error) == pytest.approx(
        expected
    )


def test_race_handles_empty_folds_and_empty_inputs(spark):
    results = run_race(spark, {2: 1.0})
    assert {(row.n_folds, row.n_groups, row.n_rows) for row in results.values()} == {
        (2, 1, 1),
        (4, 1, 1),
    }
    assert run_race(spark, {}) == run_race(spark, {1: 1.0}, models={}) == {}
