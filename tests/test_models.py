"""Tests for moments, solvers, tree conversion and scoring."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from curvefold.functions.columns import pack_columns
from curvefold.jobs import tables
from curvefold.models import scoring
from curvefold.models.linear import ElasticNet, sum_squared_error
from curvefold.models.model import Model, Node, Term
from curvefold.models.moments import (
    Moments,
    compute_moments_by_label,
    total,
    leave_one_out_moments,
)
from curvefold.models.scoring import ModelsByLabel, predict, prediction_sql, score_with
from curvefold.models.stacking import fit_metalearner
from curvefold.models.trees import TreeInput
from curvefold.operators.features import join_by_key, fill_missing, with_forced_features
from curvefold.plans.bounded import create_local_table
from curvefold.roles import Roles
from tests.brute_force import fit_exhaustive_nnls, predict_ridge
from tests.support import to_sorted_pandas, get_physical_plan

FEATURES = ["a", "b", "twin", "offset", "sparse", "same"]


def _table(seed: int, n_rows: int = 200) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    a, b, noise, jitter = rng.normal(size=(4, n_rows))
    sparse = np.where(np.arange(n_rows) < 20, rng.normal(size=n_rows), np.nan)
    pdf = pd.DataFrame(
        {
            "a": a,
            "b": 1e9 * b,
            "twin": 1e9 * b,
            "offset": 1e6 + jitter,
            "sparse": sparse,
            "same": 0.1,
        }
    )
    pdf.loc[rng.random(n_rows) < 0.2, ["a", "same"]] = np.nan
    return pdf.assign(q_perc=3 * a - 2 * np.abs(b) + jitter + noise)


@pytest.mark.parametrize("penalty", [0.0, 0.01, 10.0])
def test_fit_from_merged_moments_matches_fit_on_rows(penalty):
    pdf = _table(1)
    fold_ids = np.arange(len(pdf)) // 23
    fold_moments = {
        fold: Moments.of(fold_pdf.to_numpy())
        for fold, fold_pdf in pdf.groupby(fold_ids)
    }
    for fold, train_moments in leave_one_out_moments(fold_moments).items():
        model = ElasticNet(l2=penalty).fit(train_moments, FEATURES)
        held_out = pdf[fold_ids == fold]
        expected = predict_ridge(pdf[fold_ids != fold], held_out, FEATURES, penalty)
        assert model.predict(held_out[FEATURES].to_numpy()) == pytest.approx(
            expected.to_numpy()
        )
        assert sum_squared_error(model, fold_moments[fold]) == pytest.approx(
            ((expected - held_out["q_perc"]) ** 2).sum()
        )
        assert model.coefficients["same"] == 0


def test_extreme_values_in_held_out_fold_do_not_affect_fit():
    fold_moments = {fold: Moments.of(_table(fold).to_numpy()) for fold in range(3)}
    corrupted_moments = fold_moments | {1: Moments.of(_table(1).to_numpy() * 1e30)}
    learner = ElasticNet(l2=0.01)
    assert learner.fit(
        leave_one_out_moments(corrupted_moments)[1], FEATURES
    ) == learner.fit(leave_one_out_moments(fold_moments)[1], FEATURES)


def test_total_rejects_empty_input():
    with pytest.raises(ValueError, match="no rows"):
        total([])


@pytest.mark.parametrize("seed", range(30))
def test_metalearner_matches_minimum_norm_nnls(seed):
    rng = np.random.default_rng(seed)
    target = rng.normal(50, 20, 80)
    slopes = rng.uniform(-0.5, 1.2, (4, 1))
    first, second, third, fourth = target * slopes + rng.normal(0, 10, (4, 80))
    collinear = [
        first,
        2 * first + 5,
        (first + second) / 2,
        first - second,
        np.full(80, 7.0),
    ][seed % 5]
    predictions = np.column_stack([first, second, third, fourth, collinear])
    model_ids = list("abcde")
    metalearner = fit_metalearner(
        Moments.of(np.column_stack([predictions, target])), model_ids, model_ids
    )
    intercept, weights = fit_exhaustive_nnls(predictions, target)
    assert list(metalearner.coefficients.values()) == pytest.approx(weights, abs=1e-8)
    assert metalearner.intercept == pytest.approx(intercept)


@pytest.mark.parametrize(
    ("family", "estimator", "params"),
    [
        ("forest", RandomForestRegressor, {"numTrees": 3, "seed": 1}),
        ("boosted", GBTRegressor, {"maxIter": 3, "maxDepth": 3}),
    ],
)
def test_converted_trees_match_mllib_predictions(spark, family, estimator, params):
    features = FEATURES[:-1]
    df = (
        spark.createDataFrame(pa.table(_table(2)))
        .coalesce(1)
        .withColumn("x", pack_columns(features))
    )
    moments = compute_moments_by_label(df, None, F.col("x"), "q_perc")[0]
    imputed_df = fill_missing(df, dict(zip(features, moments.centre))).withColumn(
        "features", array_to_vector(pack_columns(features))
    )
    expected = to_sorted_pandas(
        estimator(labelCol="q_perc", **params)
        .fit(imputed_df)
        .transform(imputed_df)
        .select("prediction")
    )
    roles = Roles((), None, tuple(features), "q_perc")
    model = TreeInput.of(df, "x", roles, moments).fit(family, params)
    assert to_sorted_pandas(predict(df, model))[
        "prediction"
    ].to_numpy() == pytest.approx(expected["prediction"].to_numpy(), abs=1e-12)


def _fit_trees(spark, pdf: pd.DataFrame, family: str, params: dict) -> Model:
    features = tuple(pdf.columns.drop("y"))
    df = (
        spark.createDataFrame(pa.table(pdf))
        .coalesce(1)
        .withColumn("x", pack_columns(features))
    )
    moments = compute_moments_by_label(df, None, F.col("x"), "y")[0]
    return TreeInput.of(df, "x", Roles((), None, features, "y"), moments).fit(
        family, params
    )


def test_boosted_gains_are_in_target_units(spark):
    pdf = pd.DataFrame({"a": [0.0, 0, 1, 1] * 25, "b": [0.0, 1, 0, 1] * 25})
    pdf = pdf.eval("y = 10 * a + 8 * b")
    model = _fit_trees(
        spark, pdf, "boosted", {"maxIter": 2, "maxDepth": 1, "stepSize": 0.5}
    )
    assert model.importances == pytest.approx({"a": 25 * 100, "b": 16 * 100})
    assert model.scaled_importances == pytest.approx({"a": 1, "b": 0.64})


def test_forest_gains_equal_squared_error_reduction(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(1).normal(size=(400, 3)), columns=["a", "b", "c"]
    )
    pdf = pdf.eval("y = 5 * a + 2 * b * c + c")
    params = {
        "numTrees": 6,
        "maxDepth": 3,
        "bootstrap": False,
        "featureSubsetStrategy": "1",
    }
    model = _fit_trees(spark, pdf, "forest", params | {"seed": 1})
    gains = dict.fromkeys("abc", 0)
    stack = [(tree, 1, pdf) for tree in model.trees]
    while stack:
        tree, node_no, node_pdf = stack.pop()
        if feature := tree[node_no].feature:
            gains[feature] += node_pdf["y"].var(ddof=0) * len(node_pdf)
            for goes_right, child_pdf in node_pdf.groupby(
                node_pdf[feature] >= tree[node_no].value
            ):
                gains[feature] -= child_pdf["y"].var(ddof=0) * len(child_pdf)
                stack.append((tree, 2 * node_no + goes_right, child_pdf))
    assert model.importances == pytest.approx(gains)


def test_rejects_too_many_folds(spark):
    with pytest.raises(PythonException, match="more than 128 folds"):
        compute_moments_by_label(
            spark.range(0, 10**6, 1, 2), "id", F.array(F.lit(1.0)), "id"
        )


def test_only_small_models_use_whole_stage_codegen(spark, odd_dir):
    points_df = tables.load_core_points(spark, odd_dir)
    leader = tables.load_saved_leader(spark, odd_dir)
    linear_model = Model(
        "line", "linear", ("time_days",), terms=(Term("time_days", 2.0),)
    )
    assert get_physical_plan(predict(points_df, linear_model)).startswith(
        "*(1) Project"
    )
    assert get_physical_plan(predict(points_df, leader)).startswith("Project")


def test_predictions_match_hand_computed_values(spark):
    tree = {
        1: Node("a", 2.0, missing_left=True),
        2: Node(None, 10.0),
        3: Node("unknown", 0.0),
        6: Node(None, 99.0),
    }
    model = Model(
        "m", "boosted", ("a", "b.c"), 1.0, (Term("b.c", 2.0, fill_value=4.0),), (tree,)
    )
    inputs = [(1.0, 1.0), (2.0, 1.0), (None, math.nan), (math.inf, -math.inf)]
    df = create_local_table(spark, inputs, "a DOUBLE, `b.c` DOUBLE")
    assert list(to_sorted_pandas(predict(df, model))["prediction"]) == [
        13.0,
        3.0,
        19.0,
        19.0,
    ]


def test_compiled_batched_and_exported_models_agree(spark, odd_dir, monkeypatch):
    models = tables.saved_models(spark, odd_dir)
    df = tables.load_core_points(spark, odd_dir).withColumn(
        "label", F.expr("nullif(pmod(row_id, 4), 3)")
    )
    models_by_column = {
        "one": models["ensemble_all"],
        "chosen": ModelsByLabel(
            "label", {0: models["ensemble_best"], 1: models["linear_2"]}
        ),
    }
    compiled_df = scoring.with_predictions(df, models_by_column)
    monkeypatch.setattr(scoring, "MAX_COMPILED_SIZE", 0)
    batched_df = scoring.with_predictions(df, models_by_column)
    assert "Python" not in get_physical_plan(
        compiled_df
    ) and "ArrowEvalPython" in get_physical_plan(batched_df)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(compiled_df), to_sorted_pandas(batched_df), rtol=1e-12
    )
    assert batched_df.where(
        "(chosen IS NULL) != (label IS NULL OR label = 2)"
    ).isEmpty()
    exported_pdf = to_sorted_pandas(
        df.selectExpr(f"{prediction_sql(models['ensemble_all'])} AS one")
    )
    assert exported_pdf["one"].to_numpy() == pytest.approx(
        to_sorted_pandas(compiled_df)["one"].to_numpy()
    )


def test_score_with_passes_named_finite_features_and_uses_last_output(spark):
    def scorer(batch: pd.DataFrame) -> np.ndarray:
        assert list(batch) == ["b", "a"] and np.isfinite(batch).all(axis=None)
        return np.column_stack([batch["a"], batch["a"] - batch["b"]])

    df = create_local_table(
        spark, [(5, 1.0), (None, 1.0), (2, math.inf)], "a INT, b DOUBLE"
    )
    assert [row.prediction for row in score_with(df, scorer, ["b", "a"]).collect()] == [
        4.0,
        None,
        None,
    ]


def test_roles_by_position_excludes_group_from_features():
    assert Roles.by_position(["id", "g", "a", "b", "y"], ["id"]) == Roles(
        ("id",), "g", ("a", "b"), "y"
    )
    assert Roles.by_position(["a", "g", "y"], [], group="g").features == ("a",)
    with pytest.raises(ValueError, match="lacks"):
        Roles.by_position(["g", "a", "y"], [], time="t")


def test_forced_features_are_prepended_deduplicated_and_validated():
    roles = Roles(("id",), "g", ("a", "b", "c"), "y")
    assert with_forced_features(roles, ["a", "c"], include=["c", "b"]).features == (
        "c",
        "b",
        "a",
    )
    with pytest.raises(ValueError, match="lacks"):
        with_forced_features(roles, ["a"], include=["y"])


def test_join_by_key_ignores_row_order(spark):
    df = create_local_table(
        spark, [(1, 7, 0.5), (2, 8, 0.6), (3, 9, 0.7)], "id INT, g INT, a DOUBLE"
    )
    labels_df = create_local_table(
        spark, [(2, 8, 20.0), (1, 7, 10.0)], "id INT, g INT, y DOUBLE"
    )
    joined_df = join_by_key(df, labels_df, Roles(("id",), "g", ("a",), "y"))
    assert sorted(map(tuple, joined_df.collect())) == [
        (1, 7, 0.5, 10.0),
        (2, 8, 0.6, 20.0),
    ]
