"""Tests for fitting an elastic net without a full moment matrix, and for time-varying effects."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curvefold.functions.arrays import from_matrix
from curvefold.jobs import linear
from curvefold.models import wide_linear
from curvefold.models.linear import ElasticNet
from curvefold.models.moments import ColumnMoments, Moments
from curvefold.models.wide_linear import fit_wide
from curvefold.operators import training
from curvefold.operators.candidates import random_candidates
from curvefold.operators.search import SearchBudget, ModelSearch
from curvefold.operators.time_effects import time_varying_effects
from curvefold.roles import Roles
from tests.support import to_sorted_pandas


def test_fit_with_5000_features_satisfies_kkt_conditions(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 5000))
    target = matrix[:, :5] @ [5, -4, 3, -2, 2] + rng.normal(size=600)
    df = spark.createDataFrame(
        pa.table({"x": from_matrix(matrix), "y": target})
    ).repartition(4)
    fit = fit_wide(df, F.col("x"), "y", ElasticNet(l1=0.3, l2=0.05))

    standardised = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    gradient = (
        standardised.T @ (standardised @ fit.solution - target + target.mean()) / 600
    )
    assert (
        fit.gradient == pytest.approx(gradient, abs=1e-9)
        and fit.violations.max() < 1e-4
    )
    ridge_gradient = gradient + 0.05 * fit.solution
    active = fit.solution != 0
    assert ridge_gradient[active] == pytest.approx(
        -0.3 * np.sign(fit.solution[active]), abs=1e-4
    )
    assert np.abs(ridge_gradient[~active]).max() <= 0.3 and list(
        np.flatnonzero(active)
    ) == [0, 1, 2, 3, 4]


def test_search_on_wide_table_avoids_full_moment_matrix(spark, folder, monkeypatch):
    df = spark.range(300).selectExpr(
        "id",
        "int(id % 2 + 1) AS fold_no",
        "if(id % 5 = 0, NULL, sin(id)) AS a",
        "cos(3 * id) AS b",
        "9 * sin(id) - 4 * b * b + cos(11 * id) AS y",
    )
    roles = Roles(("id",), None, ("a", "b"), "y")
    errors = {}
    with training.cached_for_training(df, roles, ["fold_no"]) as cached_df:
        for max_features in (2, 1):
            monkeypatch.setattr(training, "MAX_MOMENT_FEATURES", max_features)
            search = ModelSearch.on_folds(cached_df, roles, folder / str(max_features))
            search.run(random_candidates(1), SearchBudget(max_models=2), ["linear"])
            errors[max_features] = {
                result.model_id: result.rmse for result in search.results
            }
    assert isinstance(search.trainer.parts[1], ColumnMoments)
    assert errors[1] == pytest.approx(errors[2], rel=1e-5)


@pytest.fixture
def masked_effect(spark):
    """Return a DataFrame and its moments, with feature 1 as a suppressor variable.

    Feature 1 is uncorrelated with the target but cancels the noise in feature 0.
    """
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(400, 60)) + 0.5 * rng.normal(size=(400, 1))
    target = 4 * matrix[:, 0] + matrix[:, 2:5] @ [3, -2, 2] + rng.normal(size=400)
    noise = rng.normal(size=400)
    centred = target - target.mean()
    matrix[:, 1] = noise - centred * (noise @ centred) / (centred @ centred)
    matrix[:, 0] += matrix[:, 1]
    matrix[:, 5], matrix[:, 6], matrix[:, 7] = matrix[:, 4], 3.0, np.nan
    matrix[::9, 2] = np.nan
    df = spark.createDataFrame(pa.table({"x": from_matrix(matrix), "y": target}))
    nans_as_nulls = F.transform("x", lambda value: F.when(~F.isnan(value), value))
    moments = Moments.of(np.column_stack([matrix, target]))
    return df.withColumn("x", nans_as_nulls).repartition(2), moments


def test_working_set_expands_to_include_suppressor_feature(masked_effect, monkeypatch):
    (df, moments), learner = masked_effect, ElasticNet(l1=0.3, l2=0.01)
    working_sets = []
    moments_at = wide_linear._moments_at
    monkeypatch.setattr(wide_linear, "_SMALLEST_SET", 8)
    monkeypatch.setattr(
        wide_linear,
        "_moments_at",
        lambda *args: working_sets.append(args[-1]) or moments_at(*args),
    )
    monkeypatch.delattr(wide_linear, "LinearRegression")
    fit = fit_wide(df, F.col("x"), "y", learner)
    assert fit.solution == pytest.approx(learner.solve(moments), abs=1e-7)
    assert (
        1 not in working_sets[0]
        and fit.solution[1] < -1
        and fit.violations.max() < 1e-8
    )
    assert len(working_sets) <= 4 and max(map(len, working_sets)) < 30


def test_reaches_same_optimum_when_active_features_exceed_working_set_limit(
    masked_effect, monkeypatch
):
    (df, moments), learner = masked_effect, ElasticNet(l1=0.02, l2=0.1)
    monkeypatch.setattr(wide_linear, "MAX_MOMENT_FEATURES", 4)
    fit = fit_wide(df, F.col("x"), "y", learner)
    assert np.count_nonzero(fit.solution) > 4
    assert fit.solution == pytest.approx(learner.solve(moments), abs=1e-4)


def test_fits_constant_target_and_rejects_empty_input(spark):
    df = spark.range(3).selectExpr("array(double(id)) AS x", "7 AS y")
    assert fit_wide(df, F.col("x"), "y", ElasticNet()).model(["x"]).intercept == 7
    with pytest.raises(ValueError, match="no rows"):
        fit_wide(df.limit(0), F.col("x"), "y", ElasticNet())


def test_recovers_decaying_effect_at_knots(spark):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "id",
        "double(id % 12) AS t",
        "if(id DIV 12 % 2 = 0, 4, 6) AS burst",
        "2 * least(t, 10) + (burst - 5) * 3 * greatest(1 - t / 4, 0) AS y",
    )
    roles = Roles(("id",), None, ("t", "burst"), "y", "t")
    effects = to_sorted_pandas(
        time_varying_effects(df, roles, [0, 4, 10], ElasticNet(l2=1e-7)), "knot"
    )
    by_feature = effects.groupby("feature")["coefficient"].agg(list)
    assert by_feature["burst"] == pytest.approx([3, 0, 0], abs=1e-3)
    assert np.diff(by_feature["Intercept"]) == pytest.approx([8, 12], abs=1e-3)


def test_time_varying_effects_job_converges_and_covers_all_knots(spark, odd_dir):
    effects = to_sorted_pandas(linear.fit_time_varying_effects(spark, odd_dir))
    assert not effects.duplicated(["feature", "time_days"]).any()
    assert (
        set(effects["time_days"]) == set(linear.KNOT_DAYS)
        and effects["violation"].max() < 1e-3
    )
    intercepts = effects.query("feature == 'Intercept'").set_index("time_days")[
        "coefficient"
    ]
    assert intercepts.idxmin() < intercepts.idxmax()
