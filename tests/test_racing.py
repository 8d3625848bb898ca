"""Tests for paired comparisons, racing over folds, stopping rules and cost estimates."""

import math
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from curvefold.models.model import Model
from curvefold.models.trees import TreeInput
from curvefold.operators.candidates import Candidate, ridge_candidates
from curvefold.operators.costs import CostModel
from curvefold.operators.racing import PairedErrors, RaceConfig
from curvefold.operators.search import SearchBudget, ModelSearch, search_and_stack
from curvefold.operators.training import Trainer, cached_for_training
from curvefold.plans.bounded import create_local_table
from curvefold.roles import Roles
from curvefold.sources.model_store import load_model
from tests.support import to_sorted_pandas

ROLES = Roles(("id",), "batch", ("t", "size"), "y", "t")
SCORED_SCHEMA = "id INT, batch INT, y DOUBLE, predictions ARRAY<DOUBLE>"


def make_forest_candidate(depth: int, n_trees: int = 2) -> Candidate:
    params = {
        "numTrees": n_trees,
        "maxDepth": depth,
        "featureSubsetStrategy": "all",
        "seed": 1,
    }
    return Candidate(f"forest_{depth}_{n_trees}", "forest", params)


CANDIDATES = [
    *ridge_candidates([0.01, 3, 100]),
    make_forest_candidate(0),
    make_forest_candidate(5),
    make_forest_candidate(5, n_trees=3),
]


@pytest.fixture
def rows(spark):
    return spark.range(1600).selectExpr(
        "id",
        "id DIV 10 AS batch",
        "int(batch % 8 + 1) AS fold_no",
        "double(id % 10) AS t",
        "sin(batch) AS size",
        "100 * t / (t + 3 + 2 * size) + 5 * cos(7 * batch) + cos(id) AS y",
    )


@pytest.fixture
def cached(rows):
    with cached_for_training(rows, ROLES, ["fold_no"]) as table:
        yield table


@pytest.fixture
def fits(monkeypatch) -> list[tuple[str, int | None]]:
    """Record the model_id and held-out fold of every Trainer.fit call."""
    calls, original_fit = [], Trainer.fit

    def record_fit(trainer: Trainer, candidate: Candidate, part: int | None) -> Model:
        calls.append((candidate.model_id, part))
        return original_fit(trainer, candidate, part)

    monkeypatch.setattr(Trainer, "fit", record_fit)
    return calls


def test_paired_errors_match_hand_computed_values(spark):
    # Per-group squared errors are 4, 1 + 9 and 4 for one model, and 1, 1 + 1 and 3 * 3 for the
    # other. The differences are 3, 8 and -5, or 1.5 per row, leaving residuals of 1.5, 5 and -6.5.
    records = [(1, [2.0, 1.0]), (2, [1.0, -1.0]), (2, [3.0, 1.0]), (3, [-2.0, 3.0])]
    scored_df = create_local_table(
        spark,
        [(i, group, 0.0, preds) for i, (group, preds) in enumerate(records)],
        SCORED_SCHEMA,
    )
    paired = PairedErrors.of(scored_df, "predictions", ["one", "other"], ROLES)
    assert (paired.mse("one"), paired.mse("other")) == (4.5, 3)
    assert paired.best(paired.model_ids) == "other"
    std_error = math.sqrt((1.5**2 + 5**2 + 6.5**2) * 3 / 2) / 4
    assert paired.gap("one", "other") == pytest.approx((1.5, std_error))
    single_group = PairedErrors.of(
        scored_df.where("batch = 2"), "predictions", ["one", "other"], ROLES
    )
    assert single_group.gap("one", "other").exceeds(0) and not single_group.gap(
        "one", "other"
    ).exceeds(0.1)


def test_standard_error_matches_cluster_bootstrap(spark):
    rng = np.random.default_rng(1)
    batch = np.repeat(np.arange(400), rng.integers(1, 20, 400))
    predictions = rng.normal(0, [3, 3.2], (400, 2))[batch] + rng.normal(
        size=(len(batch), 2)
    )
    records = zip(
        range(len(batch)), batch.tolist(), [0.0] * len(batch), predictions.tolist()
    )
    paired = PairedErrors.of(
        create_local_table(spark, records, SCORED_SCHEMA), "predictions", "ab", ROLES
    )
    group_totals = (
        pd.Series(predictions**2 @ [1, -1])
        .groupby(batch)
        .agg(["sum", "size"])
        .to_numpy()
    )
    resampled = group_totals[rng.integers(400, size=(4000, 400))].sum(axis=1)
    assert paired.gap("a", "b").std_error == pytest.approx(
        np.divide(*resampled.T).std(), rel=0.05
    )


def test_race_finds_same_leader_as_full_cross_validation_with_fewer_fits(
    cached, folder, fits
):
    full_search = ModelSearch.on_folds(cached, ROLES, folder / "full").run(CANDIDATES)
    fits.clear()
    racing_search = ModelSearch.on_folds(cached, ROLES, folder, refit=False)
    racing_search.run(CANDIDATES, SearchBudget(race=RaceConfig())).refit_leader()
    assert racing_search.leader == full_search.leader

    leaderboard = to_sorted_pandas(racing_search.standings()).set_index("model_id")
    eliminated = leaderboard.query("status == 'stopped'")
    assert set(eliminated.index) >= {"ridge_2", "ridge_3", "forest_0_2"}
    assert (
        eliminated["model_rank"].isna().all()
        and eliminated["beaten_by"].str.contains("forest_5").all()
    )
    assert (eliminated["n_rows"] == 200 * eliminated["n_folds"]).all() and eliminated[
        "n_folds"
    ].max() <= 4
    cv_fit_counts = Counter(model_id for model_id, fold in fits if fold is not None)
    assert cv_fit_counts == leaderboard["n_folds"].to_dict()
    assert [model_id for model_id, fold in fits if fold is None] == [
        full_search.leader.model_id
    ]


def test_resumed_race_skips_finished_and_stopped_candidates(cached, folder, fits):
    candidates = ridge_candidates([0.01, 0.02, 50])
    budget = SearchBudget(race=RaceConfig())
    initial = ModelSearch.on_folds(cached, ROLES, folder).run(candidates, budget)
    fits.clear()
    resumed = ModelSearch.on_folds(cached, ROLES, folder).run(candidates, budget)
    assert not fits and "ridge_3" in resumed.unfinished == initial.unfinished
    assert len(resumed.run(candidates).results) == 3


def test_ensemble_leader_refits_only_base_models_with_nonzero_weight(
    rows, folder, fits
):
    constant = Candidate("constant", "boosted", {"maxDepth": 0, "maxIter": 1})
    candidates = [*ridge_candidates([0.01]), make_forest_candidate(2), constant]
    eager_model = search_and_stack(
        rows, ROLES, candidates, SearchBudget(), folder / "eager"
    ).leader.model
    fits.clear()
    search_and_stack(rows, ROLES, candidates, SearchBudget(race=RaceConfig()), folder)
    assert {model_id for model_id, fold in fits if fold is None} == {
        "ridge_1",
        "forest_2_2",
    }
    saved_model = load_model(folder / "model")
    matrix = to_sorted_pandas(rows.select("t", "size")).to_numpy()
    assert len(saved_model.bases) == 2 and saved_model.predict(matrix) == pytest.approx(
        eager_model.predict(matrix)
    )


@pytest.mark.parametrize(("min_gain", "n_results"), [(0.0, 12), (1.0, 9)])
def test_search_stops_early_on_insignificant_gains(cached, folder, min_gain, n_results):
    # Each generation improves slightly on the last, but by far less than the between-group noise.
    candidates = ridge_candidates(
        np.repeat([0.0050, 0.0049, 0.0048, 0.0047], 3).tolist()
    )
    search = ModelSearch.on_folds(cached, ROLES, folder)
    search.run(candidates, SearchBudget(patience=2, min_gain=min_gain))
    assert len(search.results) == n_results


def test_cost_estimates_extrapolate_from_recorded_fit_times():
    costs = CostModel(n_rows=10**6)
    assert costs.estimate(make_forest_candidate(5)) == 0
    params = {"maxIter": 99, "maxDepth": 3}
    costs.record(Model("m", "boosted", (), trees=({},) * 10, params=params), secs=8.0)
    costs.record(
        Model("m", "forest", (), params=make_forest_candidate(5).params), secs=1.0
    )
    assert (
        costs.estimate(Candidate("m", "boosted", {"maxIter": 30, "maxDepth": 7})) == 48
    )
    assert costs.estimate(make_forest_candidate(5, n_trees=20)) == pytest.approx(10)


def test_search_skips_candidate_that_would_exceed_time_budget(cached, folder, fits):
    candidates = [
        make_forest_candidate(2),
        *ridge_candidates([1, 2, 3, 4]),
        make_forest_candidate(12, n_trees=50_000),
    ]
    search = ModelSearch.on_folds(cached, ROLES, folder).run(
        candidates, SearchBudget(max_secs=300)
    )
    assert (
        to_sorted_pandas(search.standings()).set_index("model_id")["status"][
            "forest_12_50000"
        ]
        == "skipped"
    )
    assert len(search.results) == len({model_id for model_id, _ in fits}) == 5
    assert not search.timing.over_budget


def test_search_reserves_time_for_stacking_and_refit(cached, folder, monkeypatch):
    model = Trainer(cached, ROLES, "fold_no").fit(make_forest_candidate(1))
    monkeypatch.setattr(TreeInput, "fit", lambda *_: time.sleep(2) or model)
    candidates = (
        make_forest_candidate(1)._replace(model_id=f"forest_{i}") for i in range(10**6)
    )
    search = ModelSearch.on_folds(cached, ROLES, folder, refit=False)
    search.run(candidates, SearchBudget(max_secs=16), metalearners=["linear"])
    assert search.stop_reason == "out_of_time" and len(search.singles) > 3
    assert (
        len(search.results) == len(search.singles) + 2 and not search.timing.over_budget
    )
    assert (folder / "runs").latest_version().read_json(
        "timing.json"
    ) == search.timing._asdict()


def test_recorded_fit_overrides_assumed_rate_for_its_family_only():
    costs = CostModel(n_rows=1000)
    costs.assume({"boosted": 5.0, "linear": 3.0})
    boosted = Candidate("m", "boosted", {"maxIter": 10, "maxDepth": 3})
    assert costs.estimate(boosted) == 5 * 10 * 4
    costs.record(
        Model("m", "boosted", (), trees=({},) * 10, params=boosted.params), secs=8.0
    )
    assert costs.rates == {"boosted": 0.2, "linear": 3.0}


def test_resumed_search_reuses_timings_from_previous_run(cached, folder, fits):
    candidates = [
        make_forest_candidate(2),
        *ridge_candidates([1, 2, 3, 4]),
        make_forest_candidate(12, n_trees=50_000),
    ]
    initial = ModelSearch.on_folds(cached, ROLES, folder).run(candidates[:3])
    fits.clear()
    resumed = ModelSearch.on_folds(cached, ROLES, folder)
    assert resumed._closing_secs(["linear"]) == pytest.approx(
        initial._closing_secs(["linear"])
    )
    resumed.run(candidates, SearchBudget(max_secs=120))
    assert resumed.unfinished["forest_12_50000"].status == "skipped"
    assert {model_id for model_id, _ in fits} == {"ridge_3", "ridge_4"}


def test_candidates_queued_for_same_slots_share_remaining_time_budget(cached, folder):
    search = ModelSearch.on_folds(cached, ROLES, folder, refit=False)
    search.trainer.n_slots = len(search.held_out)
    search.trainer.costs.assume({"linear": 100.0})
    candidates = ridge_candidates([1, 2, 3])
    assert search._affordable(candidates, time.monotonic() + 250) == candidates[:2]
    assert search.unfinished["ridge_3"].status == "skipped"
