"""Tests for search budgets, restarts and isolation of training data from held-out data."""

import threading
import time
from itertools import islice

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from curvefold.models.trees import TreeInput
from curvefold.operators.candidates import (
    FAMILIES,
    Candidate,
    random_candidates,
    ridge_candidates,
)
from curvefold.operators.importance import MODELS_SCHEMA, VARIABLES_SCHEMA, ModelLog
from curvefold.operators.search import SearchBudget, ModelSearch
from curvefold.operators.training import Trainer, cached_for_training
from curvefold.plans import limits
from curvefold.plans.bounded import create_local_table
from curvefold.roles import Roles
from tests.support import session_settings

ROLES = Roles(("id",), "batch", ("t", "size"), "y", "t")
SMALL_TREE_CANDIDATES = [
    Candidate("forest", "forest", {"numTrees": 3, "maxDepth": 3, "seed": 1}),
    Candidate("boosted", "boosted", {"maxIter": 2, "maxDepth": 2, "seed": 1}),
]


@pytest.fixture
def rows(spark):
    return spark.range(300).selectExpr(
        "id",
        "id DIV 10 AS batch",
        "int(batch % 3 + 1) AS fold_no",
        "double(id % 10) AS t",
        "if(id % 17 = 0, NULL, sin(batch)) AS size",
        "100 * t / (t + 3 + 2 * sin(batch)) + cos(id) AS y",
    )


@pytest.fixture
def cached(rows):
    with cached_for_training(rows, ROLES, ["fold_no"]) as cached_df:
        yield cached_df


def test_random_candidates_are_reproducible_and_unique():
    candidates, same_seed, other_seed = (
        list(islice(random_candidates(seed), 300)) for seed in (1, 1, 2)
    )
    assert candidates == same_seed != other_seed
    for family in ("forest", "boosted"):
        sampled = [
            params
            for _, candidate_family, params in candidates
            if candidate_family == family
        ]
        assert all(len({params[name] for params in sampled}) > 5 for name in sampled[0])
    assert len({(family, str(params)) for _, family, params in candidates}) == len(
        candidates
    )
    assert {candidate.family for candidate in candidates[:3]} == {
        "linear",
        "forest",
        "boosted",
    }


@pytest.mark.parametrize(
    "candidate",
    [*SMALL_TREE_CANDIDATES, next(random_candidates(1))],
    ids=lambda candidate: candidate.family,
)
def test_fit_is_independent_of_held_out_values_and_partitioning(
    rows, cached, candidate
):
    corrupted_df = rows.withColumns(
        {
            name: F.expr(f"if(fold_no = 2, -50 * id, {name})")
            for name in ("t", "size", "y")
        }
    )
    with cached_for_training(
        corrupted_df.repartition(5), ROLES, ["fold_no"]
    ) as cached_corrupted_df:
        assert Trainer(cached_corrupted_df, ROLES, "fold_no").fit(
            candidate, 2
        ) == Trainer(cached, ROLES, "fold_no").fit(candidate, 2)


def test_restart_refits_only_uncommitted_candidates(cached, folder, monkeypatch):
    candidates = ridge_candidates([10, 1, 0.1])
    uninterrupted = ModelSearch.on_folds(cached, ROLES, folder / "uninterrupted").run(
        candidates
    )
    ModelSearch.on_folds(cached, ROLES, folder).run(
        candidates, SearchBudget(max_models=1)
    )
    # Simulate a partial write from an interrupted run; the truncated JSON is synthetic.
    (folder / "candidates" / "ridge_2" / "v000001").write_bytes(
        "model.json", b'{"model_id": "ri'
    )

    fitted_ids, original_fit = set(), Trainer.fit
    monkeypatch.setattr(
        Trainer,
        "fit",
        lambda self, candidate, part: fitted_ids.add(candidate.model_id)
        or original_fit(self, candidate, part),
    )
    resumed = ModelSearch.on_folds(cached, ROLES, folder).run(candidates)
    assert fitted_ids == {"ridge_2", "ridge_3"}
    assert [(result.model, result.errors) for result in resumed.results] == [
        (result.model, result.errors) for result in uninterrupted.results
    ]


def test_rejects_folder_from_search_on_different_data(cached, folder):
    ModelSearch.on_folds(cached, ROLES, folder)
    for modified_df in (
        cached.filter("id > 0"),
        cached.withColumn("y", F.expr("if(id = 5, y + 1e-9, y)")),
    ):
        with pytest.raises(ValueError, match="other rows"):
            ModelSearch.on_folds(modified_df, ROLES, folder)


def test_cancels_fit_that_exceeds_time_budget(cached, folder):
    slow_candidate = Candidate("endless", "boosted", {"maxIter": 100_000})
    candidates = [*ridge_candidates([0.1, 1, 10]), slow_candidate]
    search = ModelSearch.on_folds(cached, ROLES, folder).run(candidates[:3])
    start_time = time.monotonic()
    search.run(candidates, SearchBudget(max_secs=3))
    assert 3 <= time.monotonic() - start_time < 30
    assert [result.model_id for result in search.results] == [
        "ridge_1",
        "ridge_2",
        "ridge_3",
    ]
    expected_note = {"stop_reason": "out_of_time", "cancelled": ["endless"]}
    assert (folder / "runs").latest_version().commit_note() == expected_note
    assert search.leaderboard().select(*expected_note).first() == (
        "out_of_time",
        "endless",
    )


def test_fits_every_family_regardless_of_time_budget(cached, folder):
    search = ModelSearch.on_folds(cached, ROLES, folder)
    search.run(random_candidates(1), SearchBudget(max_secs=0.2))
    assert sorted(result.model.family for result in search.results) == sorted(FAMILIES)
    assert search.stop_reason == "out_of_time"


def test_search_stops_only_after_patience_is_exhausted(cached, folder):
    best_penalties = [100, 200, 300, 99.9, 400, 500, 600, 0.01]
    candidates = ridge_candidates(
        penalty + offset for penalty in best_penalties for offset in range(3)
    )
    search = ModelSearch.on_folds(cached, ROLES, folder).run(
        candidates, SearchBudget(patience=3)
    )
    assert (len(search.results), search.stop_reason) == (21, "no_gain")


def test_timed_search_has_no_implicit_model_limit(cached, folder):
    linear_candidates = (
        candidate for candidate in random_candidates(1) if candidate.family == "linear"
    )
    search = ModelSearch.on_folds(cached, ROLES, folder).run(
        linear_candidates, SearchBudget(36, max_secs=600)
    )
    assert (len(search.results), search.stop_reason) == (36, "all_tried")
    with pytest.raises(ValueError, match="needs a budget"):
        search.run(random_candidates(1))


def test_cache_budget_limits_concurrent_fits_without_changing_results(
    spark, cached, folder, monkeypatch
):
    sc = spark.sparkContext
    original_fit = TreeInput.fit
    active_monitors = set()
    samples = []
    expected = ModelSearch.on_folds(cached, ROLES, folder / "roomy").run(
        SMALL_TREE_CANDIDATES
    )
    shared_rdd_ids = set(sc._jsc.getPersistentRDDs().keys())

    def monitor_cache_usage() -> None:
        while active_monitors:
            storage_info = sc._jsc.sc().getRDDStorageInfo()
            rdd_sizes = (
                rdd.memSize() + rdd.diskSize()
                for rdd in storage_info
                if rdd.id() not in shared_rdd_ids
            )
            samples.append((len(active_monitors), sum(rdd_sizes)))

    def monitored_fit(tree_input, family, params):
        assert not tree_input.vectors.storageLevel.useMemory
        monitor = threading.Thread(target=monitor_cache_usage, daemon=True)
        active_monitors.add(monitor)
        monitor.start()
        try:
            return original_fit(tree_input, family, params)
        finally:
            active_monitors.remove(monitor)

    monkeypatch.setattr(TreeInput, "fit", monitored_fit)
    with session_settings(spark, {limits.FIT_CACHE_BYTES_KEY: "200000"}):
        constrained = ModelSearch.on_folds(cached, ROLES, folder).run(
            SMALL_TREE_CANDIDATES
        )
    peak_concurrency, peak_bytes = map(max, zip(*samples))
    assert (expected.trainer.n_slots, peak_concurrency) == (
        12,
        2,
    ) and 0 < peak_bytes <= 200_000
    assert constrained.results == expected.results


def test_fit_is_independent_of_core_count(spark, monkeypatch):
    roles = Roles(("id",), None, tuple(f"x{i}" for i in range(60)), "y")
    feature_exprs = (f"sin(id * {i + 1}) AS x{i}" for i in range(60))
    df = spark.range(32_000).selectExpr("id", *feature_exprs, "x1 * x2 + x3 AS y")
    models = []
    for n_cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        with cached_for_training(
            df.withColumn("part", F.lit(0)), roles, ["part"]
        ) as cached_df:
            models.append(
                Trainer(cached_df, roles, "part").fit(SMALL_TREE_CANDIDATES[0])
            )
    two_core_nodes, four_core_nodes = (
        [node[:2] for tree in model.trees for node in tree.values()] for model in models
    )
    assert two_core_nodes == [
        (feature, pytest.approx(value)) for feature, value in four_core_nodes
    ]


def test_models_without_features_predict_the_mean(rows, folder):
    roles = ROLES.with_features([])
    with cached_for_training(rows, roles, ["fold_no"]) as cached_df:
        search = (
            ModelSearch.on_folds(cached_df, roles, folder)
            .run(random_candidates(1), SearchBudget(max_models=3))
            .add_ensembles()
        )
    mean = rows.agg(F.avg("y")).first()[0]
    assert [result.model.flat.intercept for result in search.results] == pytest.approx(
        [mean] * 5
    )


@pytest.mark.parametrize(
    ("weighting", "signed_linear", "scores"),
    [
        ("meta", True, {"t": 1, "a": 0, "b": 0.375839, "c": 0.208054}),
        ("meta", False, {"t": 1, "a": 0.561798, "b": 0.224719, "c": 0}),
        ("rmse", True, {"t": 1, "a": 0.38, "b": 0.22, "c": 0}),
    ],
)
def test_aggregated_importances_match_worked_example(
    spark, weighting, signed_linear, scores
):
    models = [
        (name, 1, name, None, error, 9.0)
        for name, error in (("boosted", 4.0), ("forest", 5.0), ("linear", 10.0))
    ]
    variables_by_model = {
        "boosted": {
            "t": (10.0, None),
            "a": (5.0, None),
            "b": (1.0, None),
            "c": (0.0, None),
        },
        "forest": {"t": (1.0, None), "a": (0.2, None), "b": (0.4, None)},
        "linear": {
            "t": (10.0, 2.0),
            "a": (20.0, -3.0),
            "b": (4.0, 0.5),
            "c": (1.0, 0.1),
            "Intercept": (None, 50.0),
        },
        "stack": {"boosted": (1.0, 0.5), "forest": (1.0, 0.3), "linear": (1.0, 0.2)},
    }
    log = ModelLog(
        create_local_table(
            spark,
            [*models, ("stack", 1, "ensemble", "linear", 3.0, 8.0)],
            MODELS_SCHEMA,
        ),
        create_local_table(
            spark,
            [
                (model_id, name, *values)
                for model_id, variables in variables_by_model.items()
                for name, values in variables.items()
            ],
            VARIABLES_SCHEMA,
        ),
        signed_linear,
    )
    assert dict(
        log.leader_scores(weighting).select("feature", "score").collect()
    ) == pytest.approx(scores, abs=1e-6)


def test_totals_within_rounding_error_are_ranked_by_name(spark):
    models = [(name, 1, "linear", None, 1.0, 9.0) for name in ("one", "two")]
    coefficients = {
        "one": {"a": 0.3, "b": 0.1, "low": 0.0, "top": 1.0},
        "two": {"b": 0.2},
        "stack": {"one": 1.0, "two": 1.0},
    }
    variables = [
        (model_id, name, 1.0, value)
        for model_id, terms in coefficients.items()
        for name, value in terms.items()
    ]
    log = ModelLog(
        create_local_table(
            spark,
            [*models, ("stack", 1, "ensemble", "linear", 1.0, 8.0)],
            MODELS_SCHEMA,
        ),
        create_local_table(spark, variables, VARIABLES_SCHEMA),
    )
    ranks = dict(
        log.selected_features(0.01).select("feature", "feature_rank").collect()
    )
    assert ranks == {"top": 1, "a": 2, "b": 3}


def test_search_recovers_from_lost_cache_blocks(spark, cached, folder, monkeypatch):
    expected = (
        ModelSearch.on_folds(cached, ROLES, folder / "calm")
        .run(SMALL_TREE_CANDIDATES)
        .results
    )
    sc = spark.sparkContext
    original_fit = TreeInput.fit

    def evict_blocks_and_fit(tree_input, family, params):
        for rdd_id in sc._jsc.getPersistentRDDs().keys():
            sc._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_fit(tree_input, family, params)

    monkeypatch.setattr(TreeInput, "fit", evict_blocks_and_fit)
    assert (
        ModelSearch.on_folds(cached, ROLES, folder).run(SMALL_TREE_CANDIDATES).results
        == expected
    )
