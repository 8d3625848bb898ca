"""Tests for jobs that train tree models: held-out accuracy and consistency with saved artifacts."""

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from curvefold.jobs import ingest_sql, searching, tables
from curvefold.models.model import Model
from curvefold.operators.candidates import random_candidates
from curvefold.operators.search import search_and_stack
from curvefold.sources.model_store import load_model
from curvefold.sources.text_sets import read_datasets
from tests import brute_force
from tests.brute_force import predict_ridge, rmse
from tests.support import to_sorted_pandas, run_sql

MODEL_FAMILIES = {"linear", "forest", "boosted"}


@pytest.fixture(scope="module")
def points(study_dir) -> pd.DataFrame:
    return brute_force.load_usable_points(study_dir)


@pytest.fixture(scope="module")
def odd_points(odd_dir) -> pd.DataFrame:
    return brute_force.load_usable_points(odd_dir)


def _linear_baseline_rmse(points: pd.DataFrame, is_test: pd.Series) -> float:
    return rmse(
        predict_ridge(points[~is_test], points[is_test], ["time_days"], 0.0)
        - points["q_perc"][is_test]
    )


def _model_rmse(model: Model, df: pd.DataFrame) -> float:
    return rmse(model.predict(df[list(model.features)].to_numpy(float)) - df["q_perc"])


def _assert_is_leaderboard(leaderboard: pd.DataFrame, metric_col: str) -> None:
    assert list(
        leaderboard.sort_values([metric_col, "model_id"])["model_rank"]
    ) == list(range(1, len(leaderboard) + 1))
    assert not leaderboard.duplicated(["family", "params"]).any()
    assert all(isinstance(json.loads(params), dict) for params in leaderboard["params"])
    assert MODEL_FAMILIES <= set(leaderboard["family"])


@pytest.mark.parametrize(
    ("job", "share_of_line"),
    [(searching.fit_forest, 0.85), (searching.fit_boosted_trees, 0.75)],
)
def test_tree_models_beat_linear_baseline_on_unseen_formulations(
    spark, study_dir, points, folder, job, share_of_line
):
    result = (
        to_sorted_pandas(job(spark, study_dir, folder.path))
        .set_index("row_id")
        .loc[points["row_id"]]
        .reset_index()
    )
    is_test = points["fold_no"] > 7
    assert ((result["side"] == "test") == is_test).all()
    errors = result["prediction"] - result["q_perc"]
    assert rmse(errors[is_test]) < share_of_line * _linear_baseline_rmse(
        points, is_test
    )

    model = load_model(folder.latest_version() / "model")
    assert len(model.trees) >= 10
    assert max(model.importances, key=model.importances.get) == "time_days"
    assert model.predict(points[list(model.features)].to_numpy(float)) == pytest.approx(
        result["prediction"].to_numpy()
    )


def test_forest_predictions_stay_within_training_target_range(spark, odd_dir):
    result = to_sorted_pandas(searching.fit_forest(spark, odd_dir))
    train_targets = result["q_perc"][result["side"] == "train"]
    assert result["prediction"].between(train_targets.min(), train_targets.max()).all()


def test_holdout_search(spark, study_dir, points, folder):
    leaderboard = to_sorted_pandas(
        searching.search_holdout(spark, study_dir, folder.path), "model_rank"
    )
    is_test = points["fold_no"] > 7
    _assert_is_leaderboard(leaderboard, "rmse")
    assert len(leaderboard) >= 4 and (leaderboard["n_test"] == is_test.sum()).all()
    assert leaderboard["rmse"][0] < 0.8 * _linear_baseline_rmse(points, is_test)

    predictions = to_sorted_pandas(folder.latest_version().read_table("predictions"))
    errors = (
        (predictions["prediction"] - predictions["q_perc"])
        .abs()
        .groupby(predictions["model_id"])
    )
    assert leaderboard["rmse"].to_numpy() == pytest.approx(
        errors.apply(rmse)[leaderboard["model_id"]].to_numpy()
    )
    assert leaderboard["mae"].to_numpy() == pytest.approx(
        errors.mean()[leaderboard["model_id"]].to_numpy()
    )
    assert _model_rmse(
        load_model(folder.latest_version() / "model"), points[is_test]
    ) == pytest.approx(leaderboard["rmse"][0])


def test_cross_validated_search_with_stacking(spark, study_dir, points, folder):
    leaderboard = to_sorted_pandas(
        searching.search_cv(spark, study_dir, folder.path), "model_rank"
    )
    version = folder.latest_version()
    _assert_is_leaderboard(leaderboard, "cv_rmse")
    assert (leaderboard["family"] == "ensemble").sum() == 2 and len(leaderboard) >= 6
    assert leaderboard["cv_rmse"][0] < 0.8 * rmse(
        brute_force.out_of_fold(points, ["time_days"], 0.0) - points["q_perc"]
    )

    predictions = to_sorted_pandas(version.read_table("predictions"))
    assert (
        len(predictions.merge(points[["row_id", "fold_no"]]))
        == len(predictions)
        == len(points) * len(leaderboard)
    )
    rmse_by_model = (
        (predictions["prediction"] - predictions["q_perc"])
        .groupby(predictions["model_id"])
        .apply(rmse)
    )
    assert leaderboard["cv_rmse"].to_numpy() == pytest.approx(
        rmse_by_model[leaderboard["model_id"]].to_numpy()
    )

    leader = load_model(version / "model")
    assert (
        leader.model_id == leaderboard["model_id"][0]
        and _model_rmse(leader, points) < leaderboard["cv_rmse"][0]
    )
    assert all(leader.coefficients[base.model_id] >= 0 for base in leader.bases)


def test_training_from_fold_files(spark, study_dir, folder):
    result = to_sorted_pandas(
        searching.train_from_fold_files(spark, study_dir, folder.path),
        "file_name",
        "line_no",
    )
    records = (
        run_sql(ingest_sql.STACKED_FOLDS, study_dir).to_pandas().dropna(subset="q_perc")
    )
    columns = ["file_name", "line_no", "fold_no", "q_perc"]
    assert (
        result[columns].values.tolist()
        == records.sort_values(columns)[columns].values.tolist()
    )
    assert rmse(result["prediction"] - result["q_perc"]) < 0.7 * result["q_perc"].std()

    leader = load_model(folder.latest_version() / "model")
    assert (
        set(result["model_id"]) == {leader.model_id}
        and "fold_no" not in leader.features
    )
    assert load_model(folder.latest_version() / "external_test_model") == leader


def test_feature_selection_finds_informative_features(spark, study_dir, points, folder):
    ranking = to_sorted_pandas(
        searching.select_features(spark, study_dir, folder.path), "feature_rank"
    )
    assert list(
        ranking.sort_values(["score", "feature"], ascending=[False, True])[
            "feature_rank"
        ]
    ) == list(range(1, 301))
    assert (
        ranking["score"][0] == 1
        and (ranking["selected"] == (ranking["score"] > 0.01)).all()
    )
    assert {"time_days", "mean_part_size"} <= set(
        ranking["feature"][ranking["selected"]]
    )
    assert (ranking["score"][ranking["feature"].map(points.nunique() <= 1)] == 0).all()
    assert ranking["holdout_rmse"][0] < 17

    version = folder.latest_version()
    held_out = to_sorted_pandas(read_datasets(version / "split").where("side = 'test'"))
    assert _model_rmse(load_model(version / "model"), held_out) == pytest.approx(
        ranking["holdout_rmse"][0]
    )
    assert {"trials", "leaderboard", "ranking"} <= set(version.names())


def test_stacked_selection_aggregates_saved_ensemble_importances(
    spark, odd_dir, odd_points, folder
):
    result = to_sorted_pandas(
        searching.select_features_stacked(spark, odd_dir, folder.path)
    )
    ensemble = load_model(folder.latest_version() / "model")
    assert (
        len(result) == 3 * len(ensemble.features)
        and result["weight"].min() >= 0 < result["weight"].max()
    )
    for base in ensemble.bases:
        base_rows = result[result["family"] == base.family]
        expected = (
            base.coefficients if base.family == "linear" else base.scaled_importances
        )
        assert (base_rows["weight"] == ensemble.coefficients[base.model_id]).all()
        assert dict(
            zip(base_rows["feature"], base_rows["contribution"])
        ) == pytest.approx(expected)

    totals = (
        (result["weight"] * result["contribution"])
        .groupby(result["feature"])
        .transform("sum")
        .to_numpy()
    )
    assert result["total"].to_numpy() == pytest.approx(totals)
    assert result["score"].to_numpy() == pytest.approx(
        (totals - totals.min()) / np.ptp(totals)
    )
    assert (result["selected"] == (result["score"] > 0.01)).all()
    assert (
        result["contribution"][result["feature"].map(odd_points.nunique() <= 1)] == 0
    ).all()


def test_selection_by_leader_compares_single_models_and_ensembles(
    spark, study_dir, folder
):
    result = to_sorted_pandas(
        searching.select_features_by_leader(spark, study_dir, folder.path)
    )
    leaderboard = result.drop_duplicates("model_id").sort_values(
        ["holdout_rmse", "model_id"]
    )
    assert (
        len(result) == 300 * len(leaderboard)
        and (leaderboard["family"] == "ensemble").sum() == 2
    )
    assert (
        MODEL_FAMILIES < set(leaderboard["family"])
        and list(leaderboard["is_leader"]) == [True] + [False] * 7
    )
    assert (
        result["selected"] == (result["is_leader"] & (result["score"] > 0.01))
    ).all()
    assert "time_days" in set(result["feature"][result["selected"]])

    version = folder.latest_version()
    leader = load_model(version / "model")
    split_df = to_sorted_pandas(read_datasets(version / "split"))
    held_out_rmse = _model_rmse(leader, split_df[split_df["side"] == "test"])
    assert (
        held_out_rmse == pytest.approx(leaderboard["holdout_rmse"].min())
        and held_out_rmse < 17
    )
    assert version.read_table("leaderboard").count() == len(leaderboard)
    base_rows = result.dropna(subset="weight")
    assert set(base_rows["model_id"]) == {base.model_id for base in leader.bases}
    totals = (
        (base_rows["weight"] * base_rows["contribution"])
        .groupby(base_rows["feature"])
        .sum()
    )
    leader_contributions = result[result["is_leader"]].set_index("feature")[
        "contribution"
    ]
    assert totals.to_dict() == pytest.approx(
        leader_contributions[totals.index].to_dict()
    )


def test_timed_searches_exhaust_budgets_and_report_timings(
    spark, odd_dir, folder, monkeypatch
):
    monkeypatch.setattr(
        searching, "SELECTION", replace(searching.SELECTION, n_trials=1)
    )
    leaderboard = to_sorted_pandas(
        searching.search_within_time_budget(spark, odd_dir, folder.path, 20, 1, 1, None)
    )
    for _, stage in leaderboard.groupby("stage"):
        assert MODEL_FAMILIES <= set(stage["family"]) and set(stage["stop_reason"]) == {
            "out_of_time"
        }
    assert set(leaderboard["stage"]) == {"trial_1", "holdout", "cv"}
    assert len(leaderboard.query("stage == 'holdout' and status == 'finished'")) > 3
    timings = leaderboard.groupby("stage").first()
    assert timings["budget_secs"].to_dict() == {"trial_1": 20, "holdout": 1, "cv": 1}
    assert timings["over_budget"]["cv"] and timings["elapsed_secs"]["trial_1"] < 25
    assert timings["overrun_secs"]["cv"] == pytest.approx(
        timings["elapsed_secs"]["cv"] - 1
    )
    leader_id = leaderboard.query("stage == 'cv' and model_rank == 1")[
        "model_id"
    ].item()
    assert (
        load_model(folder.latest_version() / "search" / "model").model_id == leader_id
    )


def test_default_timed_search_stops_early_within_budget(spark, study_dir, folder):
    leaderboard = to_sorted_pandas(
        searching.search_within_time_budget(spark, study_dir, folder.path)
    )
    stages = leaderboard.groupby("stage").first().loc[["holdout", "cv"]]
    assert set(stages["stop_reason"]) == {"no_gain"} and not stages["over_budget"].any()
    cv_results = leaderboard.query("stage == 'cv'").set_index("model_id")
    assert "stopped" in set(cv_results["status"])

    leader = load_model(folder.latest_version() / "search" / "model")
    df, _ = tables.load_points_with_folds(spark, study_dir, wide=True)
    roles = tables.CORE_ROLES.with_features(leader.features)
    budget = searching.STUDY_SETTINGS.final_search
    untimed = search_and_stack(
        df, roles, random_candidates(1), budget, folder / "untimed"
    )
    assert cv_results["rmse"][leader.model_id] < untimed.leader.rmse


def test_race_cv_leader_and_metrics_match_saved_predictions(
    spark, study_dir, points, folder
):
    leaderboard = to_sorted_pandas(
        searching.race_cv(spark, study_dir, folder.path)
    ).set_index("model_id")
    finished = leaderboard.query("status == 'finished'")
    version = folder.latest_version()
    assert (finished["family"] == "ensemble").sum() == 4 and MODEL_FAMILIES < set(
        finished["family"]
    )
    predictions = to_sorted_pandas(version.read_table("predictions"))
    rmse_by_model = (
        (predictions["prediction"] - predictions["q_perc"])
        .groupby(predictions["model_id"])
        .apply(rmse)
    )
    assert rmse_by_model.to_dict() == pytest.approx(finished["rmse"].to_dict())

    leader = load_model(version / "model")
    assert (
        leader.model_id == rmse_by_model.idxmin()
        and _model_rmse(leader, points) < rmse_by_model.min()
    )
    expected_refit_ids = {model.model_id for model in (leader, *leader.bases)}
    assert set(leaderboard.index[leaderboard["refitted"]]) == expected_refit_ids
