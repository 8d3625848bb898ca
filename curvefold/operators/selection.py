"""Feature selection based on the feature importances of a tuned model.

The split with the lowest holdout error is kept, and the selected features are later validated on
the same rows. Both choices make the reported errors somewhat optimistic; every trial is logged so
that the variance across splits can be assessed.
"""

import time
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.models.model import ENSEMBLE, LINEAR, Model
from curvefold.models.scoring import predictions_by_model
from curvefold.models.stacking import ALL_MODELS, BEST_OF_FAMILY, stack
from curvefold.operators.candidates import Candidate, random_candidates
from curvefold.operators.features import require_features, with_forced_features
from curvefold.operators.folds import TRAIN, assign_folds
from curvefold.operators.importance import BY_METALEARNER, ModelLog, rank_scores
from curvefold.operators.metrics import regression_metrics
from curvefold.operators.search import SearchBudget, ModelSearch
from curvefold.operators.splits import Split, draw_splits
from curvefold.operators.training import (
    FEATURES_COLUMN,
    cached_for_training,
    with_folds,
)
from curvefold.plans.bounded import create_local_table
from curvefold.plans.concurrency import run_concurrently
from curvefold.plans.skew import repartition_small_scan
from curvefold.roles import Roles
from curvefold.sources.folders import Folder
from curvefold.sources.model_store import save_model
from curvefold.sources.text_sets import write_split

_TRIALS_SCHEMA = (
    "trial_no INT, random_state BIGINT, n_train_groups BIGINT, n_test_groups BIGINT, "
    "n_test_rows BIGINT, model_id STRING, rmse DOUBLE, is_best BOOLEAN"
)
_RANKING_SCHEMA = "feature STRING, score DOUBLE, feature_rank INT, selected BOOLEAN"


@dataclass(frozen=True)
class SelectionSettings:
    """Configuration for feature selection.

    Attributes:
        n_trials: Maximum number of splits to try, each with its own seed and ``short_search``.
        stop_rmse: Stop trying splits once the holdout RMSE is at most this, in target units.
        long_search: Budget for continuing the best trial's search.
        inner_folds: If 0, feature scores come from the best single model. If 2 or more, the best
            model of each family is stacked using that many folds of the training set, and scores
            come from the ensemble, using ``weighting`` and ``signed_linear`` as in ``ModelLog``.
        compete: With inner folds, also stack all models, and take feature scores from the single
            model or ensemble with the lowest holdout error.
        threshold: Features are selected only if their score is strictly above this value.
        include: Features that are always kept and listed first, regardless of score.
        metalearner: Model family of the stacking metalearner: linear or boosted trees.
        stack_trials: With inner folds, also evaluate ensembles in every short search.
    """

    seed: int = 1
    n_trials: int = 6
    test_share: float = 0.3
    stop_rmse: float = 15.0
    short_search: SearchBudget = SearchBudget(max_models=3)
    long_search: SearchBudget = SearchBudget(max_models=6)
    inner_folds: int = 0
    compete: bool = False
    weighting: str = BY_METALEARNER
    signed_linear: bool = True
    threshold: float = 0.01
    include: tuple[str, ...] = ()
    metalearner: str = LINEAR
    stack_trials: bool = False

    def __post_init__(self) -> None:
        if self.stack_trials and not self.inner_folds:
            raise ValueError("Stacking in the trials needs inner folds")


@dataclass(frozen=True)
class Trial:
    """A train/test split and its model search."""

    split: Split
    search: ModelSearch

    @classmethod
    def start(
        cls, cached_df: DataFrame, roles: Roles, split: Split, folder: Folder
    ) -> "Trial":
        """Create a new trial and save its split and seed to the folder."""
        return cls(
            split,
            ModelSearch.on_holdout(cached_df, roles, split.side, folder, asdict(split)),
        )

    @classmethod
    def reopen(cls, cached_df: DataFrame, roles: Roles, folder: Folder) -> "Trial":
        """Load a saved trial. Rerunning it reuses completed candidates without refitting."""
        return cls.start(
            cached_df, roles, Split(**folder.read_json("setup.json")["origin"]), folder
        )

    def run(self, budget: SearchBudget) -> "Trial":
        """Continue the search with random candidates generated from the trial's seed."""
        self.search.run(random_candidates(self.split.random_state), budget)
        return self

    def stack(self, cached_df: DataFrame, settings: SelectionSettings) -> list[Model]:
        """Build, rank and return ensembles, fitting metalearners on folds of the training set.

        This runs after the search with no time limit; its duration is added to the search's timing.
        """
        start_time = time.monotonic()
        timing = self.search.timing
        members = self.search.ensemble_members()
        roles = self.search.trainer.roles
        kinds = [ALL_MODELS, BEST_OF_FAMILY] if settings.compete else [BEST_OF_FAMILY]
        models = {result.model_id: result.model for result in self.search.singles}
        base_models = {
            model_id: models[model_id] for kind in kinds for model_id in members[kind]
        }
        train_df = cached_df.filter(self.split.side == TRAIN)
        folds_df = with_folds(
            train_df, assign_folds(train_df, roles, settings.inner_folds)
        )
        cv_search = ModelSearch.on_folds(
            folds_df, roles, self.search.folder / "inner_folds", refit=False
        )
        predictions = cv_search.run(
            list(map(Candidate.of, base_models.values()))
        ).out_of_fold()
        selected_members = {kind: members[kind] for kind in kinds}
        metalearners = predictions.metalearners(
            settings.metalearner, selected_members, [None]
        )
        ensembles = [
            stack(kind, by_fold[None], base_models)
            for kind, by_fold in metalearners.items()
        ]
        self.search.add_fitted(ensembles)
        self.search.timing = timing.extended(time.monotonic() - start_time)
        return ensembles

    @property
    def short_standings(self) -> DataFrame:
        """The ``standings`` saved by ``search_splits`` at the end of the short search."""
        return self.search.folder.read_table("leaderboard")


class TrialResults(NamedTuple):
    """The completed trials, the best trial (earliest on ties), and the saved trial log."""

    tried: list[Trial]
    best: Trial
    log: DataFrame


def search_splits(
    cached_df: DataFrame, roles: Roles, settings: SelectionSettings, folder: Folder
) -> TrialResults:
    """Run a short search on each split in turn, stopping early once ``stop_rmse`` is reached.

    Writes the ``trials`` log and ``best_split.json`` to the folder, plus one subfolder per trial
    containing its candidates and ``leaderboard``.
    """
    splits = draw_splits(
        cached_df, roles.group, settings.n_trials, settings.test_share, settings.seed
    )
    trials = []
    for split in splits:
        trial = Trial.start(cached_df, roles, split, folder / f"trial_{split.trial_no}")
        trials.append(trial.run(settings.short_search))
        if settings.stack_trials:
            trial.stack(cached_df, settings)
        trial.search.folder.write_table("leaderboard", trial.search.standings())
        if trial.search.leader.rmse <= settings.stop_rmse:
            break
    best_trial = min(trials, key=lambda trial: trial.search.leader.rmse)
    log_rows = []
    for trial in trials:
        split, leader = trial.split, trial.search.leader
        sizes = split.n_train_groups, split.n_test_groups, leader.errors.n_rows
        outcome = leader.model_id, leader.rmse, trial is best_trial
        log_rows.append((split.trial_no, split.random_state, *sizes, *outcome))
    folder.write_json("best_split.json", asdict(best_trial.split))
    log_df = folder.write_table(
        "trials", create_local_table(folder.spark, log_rows, _TRIALS_SCHEMA)
    )
    return TrialResults(trials, best_trial, log_df)


@dataclass(frozen=True)
class SelectionResult:
    """The result of feature selection.

    Attributes:
        roles: Column roles listing the forced features, then the selected ones by descending score.
        ranking: One row per feature: score, feature_rank and selected.
        log: Model log of the ensembles and their base models, or None if stacking was not used.
    """

    roles: Roles
    ranking: DataFrame
    model: Model
    holdout_rmse: float
    trials: TrialResults
    log: ModelLog | None


def _build_model_log(
    ensembles: list[Model],
    cached_df: DataFrame,
    roles: Roles,
    trial: Trial,
    signed_linear: bool,
) -> ModelLog:
    """Build the log of the ensembles and their base models, with training and holdout RMSE."""
    models = {
        model.model_id: model
        for ensemble in ensembles
        for model in (*ensemble.bases, ensemble)
    }
    train_df = cached_df.filter(trial.split.side == TRAIN)
    scored_df = predictions_by_model(train_df, models, [roles.target], FEATURES_COLUMN)
    train_rmse = dict(
        regression_metrics(scored_df, roles.target, ["model_id"], "rmse").collect()
    )
    results = (result for result in trial.search.results if result.model_id in models)
    entries = [
        (result.model, train_rmse[result.model_id], result.rmse) for result in results
    ]
    return ModelLog.of(cached_df.sparkSession, entries, signed_linear)


def write_ranking(
    scores: Mapping[str, float], threshold: float, folder: Folder
) -> tuple[DataFrame, list[str]]:
    """Write the ``ranking`` table and return it with the selected features by descending score."""
    ranked = rank_scores(scores, threshold)
    ranking_df = folder.write_table(
        "ranking", create_local_table(folder.spark, ranked, _RANKING_SCHEMA)
    )
    return ranking_df, [entry.feature for entry in ranked if entry.selected]


def select_features(
    df: DataFrame,
    roles: Roles,
    settings: SelectionSettings,
    folder: Folder,
    n_rows: int | None = None,
) -> SelectionResult:
    """Select important features from a DataFrame of usable rows. Pass ``n_rows`` if it is known.

    Writes to the folder the ``trials``, the best ``split`` as text, a ``leaderboard`` of the top
    ten models (all models with ``compete``), the ``model`` used for scoring, and the ``ranking``.
    """
    require_features(roles, settings.include)
    spark, model_log = df.sparkSession, None
    with cached_for_training(df, roles, n_rows=n_rows) as cached_df:
        trials = search_splits(cached_df, roles, settings, folder)
        trial = trials.best
        split_df = trial.split.attach(repartition_small_scan(df, roles.keys))
        run_concurrently(
            spark,
            [
                lambda: trial.run(settings.long_search),
                lambda: write_split(split_df, roles, folder / "split"),
            ],
        )
        if settings.inner_folds:
            ensembles = trial.stack(cached_df, settings)
            model_log = _build_model_log(
                ensembles, cached_df, roles, trial, settings.signed_linear
            )
    eligible_results = trial.search.results
    if settings.inner_folds and not settings.compete:
        eligible_results = [
            result for result in eligible_results if result.model.family == ENSEMBLE
        ]
    model = eligible_results[0].model
    rmse = eligible_results[0].rmse
    if model.family == ENSEMBLE:
        ensemble_scores_df = model_log.ensemble_scores(settings.weighting)
        model_scores_df = ensemble_scores_df.filter(
            F.col("ensemble_id") == model.model_id
        )
        scores = dict(model_scores_df.select("feature", "score").collect())
    else:
        scores = model.scaled_importances
    save_model(model, folder / "model")
    folder.write_table(
        "leaderboard", trial.search.leaderboard(None if settings.compete else 10)
    )
    ranking_df, selected = write_ranking(scores, settings.threshold, folder)
    return SelectionResult(
        with_forced_features(roles, selected, settings.include),
        ranking_df,
        model,
        rmse,
        trials,
        model_log,
    )
