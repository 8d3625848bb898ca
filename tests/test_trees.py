"""Tests for early stopping, deep forests and stacked ensembles with a tree metalearner."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from curvefold.models import scoring
from curvefold.models.model import Model, Node, Term
from curvefold.models.moments import total
from curvefold.models.scoring import ModelsByLabel, predict, prediction_sql
from curvefold.models.stacking import replace_base_models, stack
from curvefold.models.trees import VALIDATION_SHARE, TreeInput
from curvefold.operators.candidates import Candidate, ridge_candidates
from curvefold.operators.importance import ModelLog
from curvefold.operators.search import ModelSearch
from curvefold.operators.training import FEATURES_COLUMN, Trainer, cached_for_training
from curvefold.plans.bounded import create_local_table
from curvefold.plans.workspace import get_shared_folder
from curvefold.roles import Roles
from curvefold.sources.model_store import load_model, save_model
from tests.support import to_sorted_pandas

ROLES = Roles(("id",), "batch", ("t", "size"), "y", "t")
EARLY_STOPPING_CANDIDATE = Candidate(
    "boosted",
    "boosted",
    {"maxIter": 40, "maxDepth": 2, "stepSize": 0.3, VALIDATION_SHARE: 0.25, "seed": 1},
)


def make_skewed_curves(spark, target_expr: str):
    """Return a DataFrame with 100 groups of 10 rows and one group holding a third of all rows."""
    return spark.range(1500).selectExpr(
        "id",
        "least(id DIV 10, 100) AS batch",
        "int(batch % 3 + 1) AS fold_no",
        "double(id % 10) AS t",
        "sin(batch) AS size",
        f"{target_expr} AS y",
    )


def fit_candidate(df, candidate: Candidate, held_out_fold: int | None = None) -> Model:
    with cached_for_training(df, ROLES, ["fold_no"]) as cached_df:
        return Trainer(cached_df, ROLES, "fold_no").fit(candidate, held_out_fold)


def test_early_stopping_adapts_boosting_rounds_to_data(spark):
    # Each group's effect can be learned from its `size` feature but does not generalize to others.
    group_effect = "cos(1000 * batch * batch)"
    n_rounds = [
        len(
            fit_candidate(
                make_skewed_curves(spark, target_expr).where("batch < 100"),
                EARLY_STOPPING_CANDIDATE,
            ).trees
        )
        for target_expr in (group_effect, f"t * t + 30 * size + 5 * {group_effect}")
    ]
    assert n_rounds[0] <= 3 and 6 <= n_rounds[1] < 40


def test_early_stopping_ignores_held_out_rows(spark):
    df = make_skewed_curves(spark, "t * t + 30 * size + 9 * cos(1000 * batch * batch)")
    corrupted_df = df.withColumn("y", F.expr("if(fold_no = 1, -id, y)")).where(
        "fold_no > 1 OR t < 3"
    )
    assert fit_candidate(df, EARLY_STOPPING_CANDIDATE, 1) == fit_candidate(
        corrupted_df, EARLY_STOPPING_CANDIDATE, 1
    )


def test_validation_split_keeps_groups_intact_and_excludes_dominant_group(spark):
    with cached_for_training(
        make_skewed_curves(spark, "t"), ROLES, ["fold_no"]
    ) as cached_df:
        moments = total(Trainer(cached_df, ROLES, "fold_no").parts.values())
        tree_input = TreeInput.of(cached_df, FEATURES_COLUMN, ROLES, moments)
        for seed in range(5):
            validation_df = tree_input.vectors.where(
                tree_input.validation_side(0.5, seed)
            )
            group_sizes = to_sorted_pandas(validation_df.groupBy("group").count())[
                "count"
            ]
            assert set(group_sizes) == {10} and 35 <= len(group_sizes) <= 65


def test_skips_early_stopping_with_too_few_groups(spark):
    candidate = EARLY_STOPPING_CANDIDATE._replace(
        params=EARLY_STOPPING_CANDIDATE.params | {"maxIter": 3}
    )
    assert (
        len(
            fit_candidate(
                make_skewed_curves(spark, "t * t").where("batch < 2"), candidate
            ).trees
        )
        == 3
    )


def test_deep_forest_is_unchanged_by_node_id_caching_and_leaves_no_model_files(spark):
    df = make_skewed_curves(spark, "t * size + cos(id)")
    params = {"numTrees": 4, "maxDepth": 12, "seed": 1}
    with_cache, without_cache = (
        fit_candidate(df, Candidate("forest", "forest", forest_params))
        for forest_params in (params, params | {"cacheNodeIds": False})
    )
    assert with_cache.trees == without_cache.trees and max(with_cache.trees[0]) >= 2**12
    assert "trees" not in get_shared_folder(spark).names()


@pytest.fixture
def two_levels() -> Model:
    """Return an ensemble predicting 10 if `line` is below 5, else 20 or 30 for low or high `step`."""
    step_tree = {
        1: Node("b", 1.0, missing_left=True),
        2: Node(None, 0.0),
        3: Node(None, 8.0),
    }
    base_models = [
        Model(
            "line",
            "linear",
            ("a", "b", "c"),
            1.0,
            (Term("a", 2.0, 3.0), Term("b", -0.5)),
        ),
        Model(
            "step",
            "forest",
            ("a", "b", "c"),
            trees=(step_tree,),
            importances={"b": 6.0, "c": 3.0},
        ),
        Model("idle", "boosted", ("a", "b", "c"), 7.0, importances={"c": 1.0}),
    ]
    meta_tree = {1: Node("line", 5.0), 2: Node(None, 10.0), 3: Node("step", 4.0)}
    meta_tree |= {6: Node(None, 20.0), 7: Node(None, 30.0)}
    gains = {"line": 300.0, "step": 100.0}
    metalearner = Model(
        "m", "boosted", ("line", "step", "idle"), trees=(meta_tree,), importances=gains
    )
    return stack("all", metalearner, {base.model_id: base for base in base_models})


def test_stacked_model_is_consistent_when_compiled_batched_exported_and_reloaded(
    spark, two_levels, folder, monkeypatch
):
    inputs = [
        (1.0, 2.0, 0.0, 1),
        (2.0, 0.0, 0.0, 1),
        (None, 2.0, 0.0, 1),
        (9.0, None, 0.0, 2),
    ]
    df = create_local_table(spark, inputs, "a DOUBLE, b DOUBLE, c DOUBLE, fold INT")
    expected = [10, 20, 30, 20]
    save_model(two_levels, folder)
    assert load_model(folder) == two_levels
    assert (
        to_sorted_pandas(df.selectExpr(prediction_sql(two_levels))).iloc[:, 0].tolist()
        == expected
    )
    models_by_fold = ModelsByLabel(
        "fold",
        {1: two_levels, 2: replace_base_models(two_levels, two_levels.bases[:2])},
    )
    for max_compiled_size in (1000, 0):
        monkeypatch.setattr(scoring, "MAX_COMPILED_SIZE", max_compiled_size)
        assert (
            to_sorted_pandas(predict(df, models_by_fold))["prediction"].tolist()
            == expected
        )


def test_importances_weighted_by_split_gain_match_worked_example(spark, two_levels):
    assert two_levels.weights == {"line": 0.75, "step": 0.25, "idle": 0}
    assert set(replace(two_levels, importances={}).weights.values()) == {0}
    log = ModelLog.of(
        spark, [(model, 1.0, 1.0) for model in (*two_levels.bases, two_levels)]
    )
    scores = to_sorted_pandas(log.ensemble_scores(), "feature")
    assert scores["total"].tolist() == [0.75 * 2, 0.75 * -0.5 + 0.25 * 1, 0.25 * 0.5]
    assert scores["score"].tolist() == pytest.approx([1, 0, 0.25 / 1.625])


def test_tree_metalearner_learns_nonlinear_target_without_leakage(spark, folder):
    df = make_skewed_curves(spark, "if(t + 3 * size > 5, 100D, 0D)")
    with cached_for_training(df, ROLES, ["fold_no"]) as cached_df:
        search = ModelSearch.on_folds(cached_df, ROLES, folder, refit=False)
        search.run(ridge_candidates([0.01]), metalearners=["linear", "boosted"])
        rmse_by_model = {result.model_id: result.rmse for result in search.results}
        assert (
            rmse_by_model["ensemble_all_boosted"] < 0.6 * rmse_by_model["ensemble_all"]
        )
        assert search.leader.model.bases == (
            search.trainer.fit(ridge_candidates([0.01])[0]),
        )

        oof = search.out_of_fold()
        corrupted_target = F.expr("if(fold_no = 3, id, y)")
        corrupted_oof = replace(oof, rows=oof.rows.withColumn("y", corrupted_target))
        [fold_metalearners] = corrupted_oof.metalearners(
            "boosted", {"all": ["ridge_1"]}, [3]
        ).values()
        assert fold_metalearners[3] == search.leader.fold_models[3].metalearner
