"""Tests for gradient boosting with early stopping."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curvefold.jobs import searching, tables
from curvefold.models import boosting
from curvefold.models.boosting import (
    PATIENCE,
    TREES_PER_ROUND,
    BoostingRun,
    BoostingRound,
    boost,
    apply_early_stopping,
)
from curvefold.models.scoring import predict
from curvefold.operators.candidates import Candidate
from curvefold.operators.costs import CostModel
from curvefold.operators.metrics import rmse
from curvefold.operators.training import Trainer, cached_for_training
from curvefold.sources.model_store import load_model
from tests.support import to_sorted_pandas
from tests.test_trees import ROLES, make_skewed_curves, fit_candidate

STUMP_PARAMS = {PATIENCE: 2, "maxIter": 4, "maxDepth": 1, "stepSize": 0.3}

# A per-group offset that can be memorized from `size` but does not generalize to other groups.
GROUP_EFFECT_EXPR = "cos(1000 * batch * batch)"


def run_boosting(df, params) -> BoostingRun:
    with cached_for_training(df, ROLES, ["fold_no"]) as train_df:
        return boost(Trainer(train_df, ROLES, "fold_no").tree_input(), params)


@pytest.mark.parametrize(
    ("errors", "patience", "n_fitted", "best"),
    [
        ([9, 5, 6, 4, 7, 8, 1], 1, 3, 1),
        ([9, 5, 6, 4, 7, 8, 1], 2, 6, 3),
        ([9, 9, 9, 1], 2, 3, 0),
        ([100, 94, 88, 87, 86, 1], 2, 5, 2),
        ([None, None, None], 1, 3, 2),
    ],
)
def test_early_stopping_consumes_no_extra_rounds(errors, patience, n_fitted, best):
    rounds = (BoostingRound(None, 0.0, error) for error in errors)
    fitted_rounds, best_round = apply_early_stopping(rounds, patience, tolerance=0.1)
    assert (len(fitted_rounds), best_round, len(list(rounds))) == (
        n_fitted,
        best,
        len(errors) - n_fitted,
    )


def test_stumps_match_reference_boosting_across_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    single_group_df = make_skewed_curves(spark, "t * t + 20 * sin(2 * t)").where(
        "batch = 100"
    )
    run = run_boosting(single_group_df, STUMP_PARAMS)

    t, y = to_sorted_pandas(single_group_df.select("t", "y")).to_numpy().T
    residuals, expected_rmse = y - y.mean(), [y.std()]
    for _ in range(4):
        split_masks = (t <= threshold for threshold in range(9))
        stumps = (
            np.where(mask, residuals[mask].mean(), residuals[~mask].mean())
            for mask in split_masks
        )
        residuals = residuals - 0.6 * max(stumps, key=np.var)
        expected_rmse.append(np.sqrt(np.mean(residuals**2)))
    history = to_sorted_pandas(run.history(single_group_df, "y"), "round_no")
    assert history["train_rmse"].tolist() == pytest.approx(expected_rmse)
    assert history["test_rmse"].tolist() == pytest.approx(expected_rmse)
    assert history["kept"].all() and history["validation_rmse"].isna().all()
    assert run.model.predict(np.column_stack([t, 0 * t])) == pytest.approx(
        y - residuals
    )
    assert (
        to_sorted_pandas(run.history(single_group_df.limit(0), "y"))["test_rmse"]
        .isna()
        .sum()
        == 5
    )


def test_early_stopping_discards_rounds_that_overfit_groups(spark):
    params = STUMP_PARAMS | {
        "maxIter": 50,
        "maxDepth": 5,
        TREES_PER_ROUND: 2,
        "validationTol": 0.02,
    }
    run = run_boosting(
        make_skewed_curves(spark, GROUP_EFFECT_EXPR).where("batch < 100"), params
    )
    assert run.rounds[-1].train_rmse < 0.95 * run.rounds[0].train_rmse
    assert (len(run.rounds), run.model.trees, run.model.importances) == (3, (), {})

    cost_model = CostModel(1000)
    cost_model.record(run.model, secs=2.0)
    assert cost_model.estimate(Candidate("next", "boosted", params)) == pytest.approx(
        50
    )


def test_holdout_rows_do_not_leak_into_fit_with_early_stopping(spark):
    candidate = Candidate(
        "patient", "boosted", STUMP_PARAMS | {"maxIter": 2, "subsamplingRate": 0.8}
    )
    df = make_skewed_curves(spark, f"t * t + 30 * size + 9 * {GROUP_EFFECT_EXPR}")
    corrupted_df = df.withColumn("y", F.expr("if(fold_no = 1, -id, y)")).where(
        "fold_no > 1 OR t < 3"
    )
    model = fit_candidate(df, candidate, 1)
    assert len(model.trees) == 2 and model == fit_candidate(corrupted_df, candidate, 1)


def test_constant_features_yield_intercept_only_model(spark):
    df = make_skewed_curves(spark, "id % 2").withColumns(
        {"t": F.lit(1.0), "size": F.expr("double(NULL)")}
    )
    run = run_boosting(df, STUMP_PARAMS)
    assert len(run.rounds) == 1 and run.model.intercept == pytest.approx(0.5)
    with pytest.raises(ValueError, match="patience"):
        run_boosting(df, {PATIENCE: 0})


def test_boosting_job_stops_near_minimum_holdout_rmse(spark, study_dir, folder):
    history = to_sorted_pandas(
        searching.boosting_history(spark, study_dir, folder.path), "round_no"
    )
    best_round = history[history["kept"]].iloc[-1]
    assert (~history["kept"]).sum() == searching.EARLY_STOPPING_PARAMS[PATIENCE]
    assert best_round["test_rmse"] < 1.03 * history["test_rmse"].min()

    holdout_df = tables.load_points_with_folds(spark, study_dir)[0].where(
        tables.holdout_split_column() == "test"
    )
    scored_df = predict(holdout_df, load_model(folder.latest_version() / "model"))
    assert scored_df.agg(rmse(tables.TARGET)).first()[0] == pytest.approx(
        best_round["test_rmse"]
    )
