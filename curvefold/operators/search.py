"""Model search with holdout or cross-validation, supporting racing, stacking, budgets and resuming.

Candidates and their folds are fitted concurrently, each as a separate sequence of Spark jobs. Each
candidate is checkpointed to the search folder as soon as it finishes, and a search that reuses the
folder resumes from those checkpoints. It also loads the recorded fit times, so it can plan its time
budget before fitting any models.
"""

import json
import math
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence, Sized
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, islice
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.models.model import BOOSTED, ENSEMBLE, LINEAR, Model
from curvefold.models.scoring import (
    ModelsByLabel,
    predictions_by_model,
    with_prediction_array,
)
from curvefold.models.stacking import ensemble_members, replace_base_models, stack
from curvefold.operators.candidates import FAMILIES, Candidate
from curvefold.operators.folds import FOLD, TEST
from curvefold.operators.metalearners import (
    PREDICTIONS_COLUMN,
    TREE_METALEARNER,
    OutOfFoldPredictions,
)
from curvefold.operators.metrics import regression_metrics
from curvefold.operators.racing import PairedErrors, RaceConfig
from curvefold.operators.results import (
    ALL_TRIED,
    CANCELLED,
    FINISHED,
    NO_GAIN,
    OUT_OF_TIME,
    SKIPPED,
    STOPPED,
    HoldoutMetrics,
    Result,
    Timing,
    Unfinished,
)
from curvefold.operators.training import FEATURES_COLUMN, Trainer, cached_for_training
from curvefold.plans.bounded import create_local_table
from curvefold.plans.concurrency import run_concurrently
from curvefold.roles import Roles
from curvefold.sources.folders import Folder
from curvefold.sources.model_store import save_model

HELD_OUT_COLUMN = "_held_out"

_RANKED_MODEL_SCHEMA = "model_rank INT, model_id STRING, family STRING, params STRING"
_LEADERBOARD_SCHEMA = (
    f"{_RANKED_MODEL_SCHEMA}, n_rows BIGINT, mse DOUBLE, mae DOUBLE, rmse DOUBLE, reused BOOLEAN, "
    "stop_reason STRING, cancelled STRING"
)
_STANDINGS_SCHEMA = (
    f"{_RANKED_MODEL_SCHEMA}, status STRING, n_folds INT, n_rows BIGINT, rmse DOUBLE, beaten_by STRING, "
    "n_trees INT, refitted BOOLEAN, stop_reason STRING, budget_secs DOUBLE, elapsed_secs DOUBLE, "
    "overrun_secs DOUBLE, over_budget BOOLEAN"
)

# Maps model_id -> held-out fold -> model trained without that fold.
type _Fits = Mapping[str, Mapping[int, Model]]


@dataclass(frozen=True)
class SearchBudget:
    """Stopping criteria. A search ends when any limit is reached or no candidates remain.

    Attributes:
        max_models: Maximum number of candidates, including those finished by a previous run.
        max_secs: Time limit, including setup and stacking. A candidate is skipped if recorded fit
            times predict that it will miss the deadline, and cancelled if it actually does, so
            results may vary between runs. The first generation (one model per family) always
            runs to completion, and any overrun is reported in the search's ``timing``.
        patience: Stop after this many consecutive generations without improvement.
        min_gain: The error must drop by more than this many paired standard errors since the last
            improvement to count as a new one, so small drops accumulate. With 0, any drop counts.
        race: In cross-validation, prune candidates that are clearly worse on the first few folds.
    """

    max_models: int | None = None
    max_secs: float | None = None
    patience: int | None = None
    min_gain: float = 1.0
    race: RaceConfig | None = None


def _describe_model(model: Model | Candidate) -> tuple[str, str, str]:
    return model.model_id, model.family, json.dumps(model.params, sort_keys=True)


class ModelSearch:
    """Incrementally evaluates and ranks models on a DataFrame from ``cached_for_training``.

    After a run, ``stop_reason`` records why it ended and ``timing`` how long it took. Both are also
    saved under ``runs`` in the folder. ``unfinished`` holds the candidates without a result.
    """

    def __init__(
        self,
        trainer: Trainer,
        held_out: Sequence[int],
        refit: bool,
        folder: Folder,
        origin: Mapping[str, Any] | None,
    ):
        self.trainer = trainer
        self.held_out = list(held_out)
        self.refit = refit
        self.folder = folder
        self.stop_reason: str | None = None
        self.timing = Timing.of(None, 0.0)
        self.unfinished: dict[str, Unfinished] = {}
        self._results: dict[str, Result] = {}
        self._refitted: set[str] = set()
        self._scoring_secs: dict[str, float] = {}
        self._claim_folder(origin)
        self._recall_costs()

    @classmethod
    def on_holdout(
        cls,
        df: DataFrame,
        roles: Roles,
        split_col: Column,
        folder: Folder,
        origin: Mapping[str, Any] | None = None,
    ) -> "ModelSearch":
        """Create a search that trains where ``split_col`` is 'train' and ranks on the 'test' rows.

        The ``origin`` metadata, such as the split and its seed, is stored with the search.
        """
        trainer = Trainer(
            df.withColumn(HELD_OUT_COLUMN, (split_col == TEST).cast("int")),
            roles,
            HELD_OUT_COLUMN,
        )
        return cls(trainer, [1], False, folder, origin)

    @classmethod
    def on_folds(
        cls, df: DataFrame, roles: Roles, folder: Folder, refit: bool = True
    ) -> "ModelSearch":
        """Create a search that ranks by pooled out-of-fold error, using the fold_no column.

        With ``refit`` every candidate is also fitted on all rows; see ``refit_leader`` otherwise.
        """
        trainer = Trainer(df, roles, FOLD)
        return cls(trainer, list(trainer.parts), refit, folder, None)

    def _claim_folder(self, origin: Mapping[str, Any] | None) -> None:
        """Save the search setup, or validate that it matches the one already in the folder."""
        setup = {
            "origin": origin,
            "features": self.trainer.roles.features,
            "target": self.trainer.roles.target,
            "held_out": self.held_out,
            "refit": self.refit,
            "checksum": self.trainer.checksum,
        }
        if not (self.folder / "setup.json").exists():
            self.folder.write_json("setup.json", setup)
        elif self.folder.read_json("setup.json") != json.loads(json.dumps(setup)):
            raise ValueError(
                f"{self.folder.path} holds a search over other rows or features"
            )

    def _recall_costs(self) -> None:
        if (costs_folder := self.folder / "costs").has_version():
            costs = costs_folder.latest_version().read_json("costs.json")
            self.trainer.costs.assume(costs["rates"])
            self._scoring_secs = costs["scoring_secs"]

    def _save_costs(self) -> None:
        costs = {"rates": self.trainer.costs.rates, "scoring_secs": self._scoring_secs}
        with (self.folder / "costs").new_version() as version:
            version.write_json("costs.json", costs)

    def _rows_of(self, folds: Sequence[int]) -> DataFrame:
        return self.trainer.rows.filter(F.col(self.trainer.label).isin(*folds))

    def _predictions(self, fits: _Fits) -> DataFrame:
        fold_col = self.trainer.label
        roles = self.trainer.roles
        selectors = {
            model_id: ModelsByLabel(fold_col, models)
            for model_id, models in fits.items()
        }
        holdout_df = self._rows_of(self.held_out)
        keep_cols = [*roles.report_columns, fold_col]
        return predictions_by_model(
            holdout_df, selectors, keep_cols, FEATURES_COLUMN
        ).drop(HELD_OUT_COLUMN)

    def _side_by_side(self, fits: _Fits, folds: Sequence[int]) -> DataFrame:
        fold_col = self.trainer.label
        selectors = [
            ModelsByLabel(fold_col, {fold: models[fold] for fold in folds})
            for models in fits.values()
        ]
        return with_prediction_array(
            self._rows_of(folds), PREDICTIONS_COLUMN, selectors, FEATURES_COLUMN
        )

    def _paired(self, fits: _Fits, folds: Sequence[int]) -> PairedErrors:
        scored_df = self._side_by_side(fits, folds)
        return PairedErrors.of(
            scored_df, PREDICTIONS_COLUMN, list(fits), self.trainer.roles
        )

    def _errors(self, fits: _Fits) -> dict[str, HoldoutMetrics]:
        scored_df = self._predictions(fits)
        target = self.trainer.roles.target
        metrics_df = regression_metrics(
            scored_df, target, ["model_id"], *HoldoutMetrics._fields
        )
        return {
            model_id: HoldoutMetrics(*metrics)
            for model_id, *metrics in metrics_df.collect()
        }

    def _checkpoint(self, model_id: str) -> Folder:
        return self.folder / "candidates" / model_id

    def _recall(self, candidate: Candidate, race: RaceConfig | None) -> bool:
        """Restore any checkpoint for the candidate and return whether it already has an outcome."""
        model_id = candidate.model_id
        stopped_folder = self.folder / STOPPED / candidate.model_id
        if model_id not in self._results and self._checkpoint(model_id).has_version():
            saved_result = Result.load(self._checkpoint(model_id))
            if Candidate.of(saved_result.model) == candidate:
                self._results[model_id] = saved_result
        if race and model_id not in self._results and stopped_folder.has_version():
            if (stopped := Unfinished.load(stopped_folder)).candidate == candidate:
                self.unfinished[model_id] = stopped
        return model_id in self._results or model_id in self.unfinished

    def _extend(
        self, fits: _Fits, holdout_folds: Sequence, candidate: Candidate
    ) -> dict[int, Model]:
        """Return the candidate's fold models, fitting any that are missing for ``holdout_folds``."""
        fold_models = dict(fits.get(candidate.model_id, {}))
        missing_folds = [fold for fold in holdout_folds if fold not in fold_models]
        tasks = (partial(self.trainer.fit, candidate, fold) for fold in missing_folds)
        return fold_models | dict(
            zip(missing_folds, run_concurrently(self.folder.spark, tasks))
        )

    def _finish(self, fits: _Fits, candidate: Candidate) -> Result:
        fold_models = self._extend(
            fits, [*self.held_out, None] if self.refit else self.held_out, candidate
        )
        model = fold_models.pop(None) if self.refit else fold_models[self.held_out[0]]
        start_time = time.monotonic()
        [metrics] = self._errors({model.model_id: fold_models}).values()
        self._scoring_secs[model.model_id] = time.monotonic() - start_time
        result = Result(model, fold_models, metrics)
        result.save(self._checkpoint(model.model_id))
        return result

    def _in_time[Done](
        self,
        step: Callable[[Candidate], Done],
        candidates: Sequence[Candidate],
        deadline: float | None,
    ) -> dict[str, Done]:
        """Run ``step`` for all candidates concurrently, cancelling any that miss the deadline."""
        tasks = (partial(step, candidate) for candidate in candidates)
        completed = {}
        for candidate, outcome in zip(
            candidates, run_concurrently(self.folder.spark, tasks, deadline)
        ):
            if outcome is None:
                self.unfinished[candidate.model_id] = Unfinished(candidate, CANCELLED)
            else:
                completed[candidate.model_id] = outcome
        return completed

    def _first_of_families(self, candidates: Sequence[Candidate]) -> list[list[str]]:
        """Return candidate IDs for each family without a result. One per family must finish."""
        finished_families = {result.model.family for result in self.singles}
        ids_by_family = defaultdict(list)
        for candidate in candidates:
            ids_by_family[candidate.family].append(candidate.model_id)
        return [
            model_ids
            for family, model_ids in ids_by_family.items()
            if family not in finished_families
        ]

    def _survivors(
        self,
        candidates: Sequence[Candidate],
        fits: _Fits,
        folds: Sequence[int],
        race: RaceConfig,
    ) -> list[Candidate]:
        """Prune candidates clearly worse on ``folds`` than the best candidate or current leader."""
        leader_fits = {
            result.model_id: result.fold_models for result in self.singles[:1]
        }
        paired_errors = self._paired({**leader_fits, **fits}, folds)
        best_id = paired_errors.best(paired_errors.model_ids)
        exempt_ids = set(map(paired_errors.best, self._first_of_families(candidates)))
        for candidate in candidates:
            model_id = candidate.model_id
            if model_id not in exempt_ids and paired_errors.gap(
                model_id, best_id
            ).exceeds(race.n_errors):
                progress = (
                    len(folds),
                    paired_errors.n_rows,
                    math.sqrt(paired_errors.mse(model_id)),
                )
                self.unfinished[model_id] = Unfinished(
                    candidate, STOPPED, *progress, best_id
                )
                self.unfinished[model_id].save(self.folder / STOPPED / model_id)
        return [
            candidate
            for candidate in candidates
            if candidate.model_id not in self.unfinished
        ]

    def _run_together(
        self,
        candidates: Sequence[Candidate],
        race: RaceConfig | None,
        deadline: float | None = None,
    ) -> None:
        if not candidates:
            return
        fits = {}
        for stage_folds in race.stages(self.held_out) if race else ():
            if len(candidates) == len(self._first_of_families(candidates)):
                break
            fits = self._in_time(
                partial(self._extend, fits, stage_folds), candidates, deadline
            )
            candidates = [
                candidate for candidate in candidates if candidate.model_id in fits
            ]
            candidates = candidates and self._survivors(
                candidates, fits, stage_folds, race
            )
        self._results |= self._in_time(
            partial(self._finish, fits), candidates, deadline
        )
        self._save_costs()

    def _is_gain(self, previous_best: Result | None, min_gain: float) -> bool:
        """Return whether the best base model is significantly better than ``previous_best``."""
        current_best = self.singles[0]
        if previous_best is None or previous_best.model_id == current_best.model_id:
            return previous_best is None
        fits = {
            result.model_id: result.fold_models
            for result in (previous_best, current_best)
        }
        return self._paired(fits, self.held_out).gap(*fits).exceeds(min_gain)

    def _closing_secs(self, metalearners: Sequence[str]) -> float:
        """Estimate the seconds needed to stack the current results and refit the leader."""
        if not metalearners:
            return 0.0
        # Stacking scores all models twice, but in shared passes rather than one pass per model.
        scoring_secs = self._scoring_secs.values()
        stacking_secs = len(metalearners) * (
            sum(scoring_secs) + max(scoring_secs, default=0.0)
        )
        if BOOSTED in metalearners:
            stacking_secs += 2 * self.trainer.estimate(
                TREE_METALEARNER, len(self.held_out) + 1
            )
        refit_secs = (
            self.trainer.estimate(Candidate.of(result.model)) for result in self.singles
        )
        return (
            stacking_secs
            if self.refit
            else stacking_secs + max(refit_secs, default=0.0)
        )

    def _affordable(
        self, candidates: Sequence[Candidate], deadline: float
    ) -> list[Candidate]:
        """Select, cheapest first, the candidates that can meet the deadline on shared task slots."""
        remaining_secs = deadline - time.monotonic()
        n_fits = len(self.held_out) + self.refit
        for candidate in sorted(candidates, key=self.trainer.estimate):
            if self.trainer.estimate(candidate, n_fits) >= remaining_secs:
                self.unfinished[candidate.model_id] = Unfinished(candidate, SKIPPED)
            else:
                remaining_secs -= (
                    self.trainer.estimate(candidate) * n_fits / self.trainer.n_slots
                )
        return [
            candidate
            for candidate in candidates
            if candidate.model_id not in self.unfinished
        ]

    def _run_generations(
        self,
        candidates: Iterable[Candidate],
        budget: SearchBudget,
        deadline_fn: Callable[[], float] | None,
    ) -> str:
        """Evaluate candidates one generation at a time and return the stop reason."""
        previous_best, n_without_gain = None, 0
        for index, generation in enumerate(batched(candidates, len(FAMILIES))):
            pending = [
                candidate
                for candidate in generation
                if not self._recall(candidate, budget.race)
            ]
            if pending and n_without_gain == budget.patience:
                return NO_GAIN
            deadline = deadline_fn() if deadline_fn and index else None
            selected = (
                pending if deadline is None else self._affordable(pending, deadline)
            )
            self._run_together(selected, budget.race, deadline)
            # Later generations tend to cost more, so stop once most of a generation is skipped.
            if self.cancelled or 2 * len(selected) < len(pending):
                return OUT_OF_TIME
            if self._is_gain(previous_best, budget.min_gain):
                previous_best, n_without_gain = self.singles[0], 0
            elif pending:
                n_without_gain += 1
        return ALL_TRIED

    def run(
        self,
        candidates: Iterable[Candidate],
        budget: SearchBudget = SearchBudget(),
        metalearners: Sequence[str] = (),
    ) -> "ModelSearch":
        """Evaluate the candidates in order, skipping those already on the leaderboard.

        Args:
            metalearners: Metalearner families to stack with. If given, time is reserved to add
                their ensembles and refit the leader after the candidates are evaluated.
        """
        use_generations = budget.max_secs is not None or budget.patience is not None
        if not (
            use_generations
            or budget.max_models is not None
            or isinstance(candidates, Sized)
        ):
            raise ValueError("A search over endless candidates needs a budget")
        start_time = time.monotonic() - (
            0.0 if self.stop_reason else self.trainer.setup_secs
        )
        limited_candidates, self.unfinished = islice(candidates, budget.max_models), {}

        def compute_deadline() -> float:
            return start_time + budget.max_secs - self._closing_secs(metalearners)

        if use_generations:
            deadline_fn = None if budget.max_secs is None else compute_deadline
            self.stop_reason = self._run_generations(
                limited_candidates, budget, deadline_fn
            )
        else:
            pending = [
                candidate
                for candidate in limited_candidates
                if not self._recall(candidate, budget.race)
            ]
            self._run_together(pending, budget.race)
            self.stop_reason = ALL_TRIED
        for family in metalearners:
            self.add_ensembles(family)
        if metalearners:
            self.refit_leader()
        self.timing = Timing.of(budget.max_secs, time.monotonic() - start_time)
        metadata = {"stop_reason": self.stop_reason, "cancelled": self.cancelled}
        with (self.folder / "runs").new_version(metadata) as version:
            version.write_json("timing.json", self.timing._asdict())
        return self

    def out_of_fold(self) -> OutOfFoldPredictions:
        """Return the base models' out-of-fold predictions, used to train metalearners."""
        if len(self.held_out) < 2:
            raise ValueError("Stacking needs out-of-fold predictions; search on folds")
        fits = {result.model_id: result.fold_models for result in self.singles}
        scored_df = self._side_by_side(fits, self.held_out).drop(FEATURES_COLUMN)
        return OutOfFoldPredictions(
            scored_df, list(fits), self.trainer.roles, self.trainer.label
        )

    def ensemble_members(self) -> dict[str, list[str]]:
        """Return the base model IDs for each kind of ensemble."""
        rmse_by_id = {result.model_id: result.rmse for result in self.singles}
        return ensemble_members([result.model for result in self.singles], rmse_by_id)

    def add_ensembles(self, metalearner: str = LINEAR) -> "ModelSearch":
        """Add all-models and best-of-family ensembles, scoring their metalearners out of fold."""
        members = self.ensemble_members()
        holdout_folds = [None, *self.held_out]
        fits: dict[str, dict[int | None, Model]] = defaultdict(dict)
        metalearners = self.out_of_fold().metalearners(
            metalearner, members, holdout_folds
        )
        for kind, by_fold in metalearners.items():
            for fold, meta_model in by_fold.items():
                base_models = {
                    result.model_id: result.fold_models.get(fold, result.model)
                    for result in self.singles
                }
                ensemble = stack(kind, meta_model, base_models)
                fits[ensemble.model_id][fold] = ensemble
        final_models = {
            model_id: fold_models.pop(None) for model_id, fold_models in fits.items()
        }
        return self._enter(final_models, fits)

    def add_fitted(self, models: Iterable[Model]) -> "ModelSearch":
        """Rank pretrained models. They must not have been trained on any held-out rows."""
        models_by_id = {model.model_id: model for model in models}
        fits = {
            model_id: dict.fromkeys(self.held_out, model)
            for model_id, model in models_by_id.items()
        }
        return self._enter(models_by_id, fits)

    def _enter(self, models: Mapping[str, Model], fits: _Fits) -> "ModelSearch":
        for model_id, metrics in self._errors(fits).items():
            self._results[model_id] = Result(models[model_id], fits[model_id], metrics)
            self._results[model_id].save(self._checkpoint(model_id))
            self._refitted.discard(model_id)
        return self

    def refit_leader(self) -> "ModelSearch":
        """Refit the leader on all rows. For an ensemble, refit only base models with nonzero weight."""
        if self.refit:
            return self
        leader = self.leader.model
        weighted_ids = [
            base.model_id for base in leader.bases if leader.weights[base.model_id]
        ]
        required_ids = weighted_ids if leader.family == ENSEMBLE else [leader.model_id]
        to_refit = (
            self._results[model_id].model
            for model_id in required_ids
            if model_id not in self._refitted
        )
        tasks = (
            partial(self.trainer.fit, Candidate.of(model), None) for model in to_refit
        )
        for model in run_concurrently(self.folder.spark, tasks):
            self._take_refit(model)
        if leader.family == ENSEMBLE:
            self._take_refit(
                replace_base_models(
                    leader, [self._results[model_id].model for model_id in required_ids]
                )
            )
        return self

    def _take_refit(self, model: Model) -> None:
        self._results[model.model_id] = replace(
            self._results[model.model_id], model=model
        )
        self._refitted.add(model.model_id)

    @property
    def results(self) -> list[Result]:
        """The evaluated models sorted by ascending RMSE, with ties broken by model_id."""
        return sorted(
            self._results.values(), key=lambda result: (result.rmse, result.model_id)
        )

    @property
    def singles(self) -> list[Result]:
        """The base model ``results``, excluding ensembles."""
        return [result for result in self.results if result.model.family != ENSEMBLE]

    @property
    def leader(self) -> Result:
        """The best model so far."""
        return self.results[0]

    @property
    def cancelled(self) -> list[str]:
        """IDs of the candidates cancelled at the last run's deadline."""
        return [
            model_id
            for model_id, entry in self.unfinished.items()
            if entry.status == CANCELLED
        ]

    def leaderboard(self, top_n: int | None = None) -> DataFrame:
        """Return each model's model_rank, model_id, family, params, n_rows, mse, mae, rmse and reused.

        Every row also includes the last run's stop_reason and comma-separated cancelled model IDs.
        """
        run_status = self.stop_reason, ",".join(self.cancelled)
        entries = [
            (
                rank,
                *_describe_model(result.model),
                *result.errors,
                result.rmse,
                result.reused,
                *run_status,
            )
            for rank, result in enumerate(self.results[:top_n], start=1)
        ]
        return create_local_table(self.folder.spark, entries, _LEADERBOARD_SCHEMA)

    def standings(self) -> DataFrame:
        """Return the status of every model and candidate, with the last run's stop_reason and timing.

        Only 'finished' models have model_rank and n_trees, and can be ``refitted`` on all rows. A
        'stopped' candidate has its rmse over the n_folds evaluated, and the winner in ``beaten_by``.
        """
        entries = []
        for rank, result in enumerate(self.results, start=1):
            progress = (
                FINISHED,
                len(self.held_out),
                result.errors.n_rows,
                result.rmse,
                None,
            )
            fit_info = (
                len(result.model.trees),
                self.refit or result.model_id in self._refitted,
            )
            entries.append((rank, *_describe_model(result.model), *progress, *fit_info))
        for candidate, *progress in self.unfinished.values():
            entries.append((None, *_describe_model(candidate), *progress, None, False))
        rows = [(*entry, self.stop_reason, *self.timing) for entry in entries]
        return create_local_table(self.folder.spark, rows, _STANDINGS_SCHEMA)

    def predictions(self) -> DataFrame:
        """Return every model's held-out predictions, with the report columns and the fold, if any."""
        return self._predictions(
            {result.model_id: result.fold_models for result in self.results}
        )


class SearchResult(NamedTuple):
    """The best model and saved output tables of a completed cross-validated search."""

    leader: Result
    leaderboard: DataFrame
    standings: DataFrame
    predictions: DataFrame


def search_and_stack(
    df: DataFrame,
    roles: Roles,
    candidates: Iterable[Candidate],
    budget: SearchBudget,
    folder: Folder,
    n_rows: int | None = None,
    metalearners: Sequence[str] = (LINEAR,),
) -> SearchResult:
    """Cross-validate the candidates and two ensembles per metalearner, using the fold_no column.

    Writes each candidate with its fold models to the folder, plus the ``leaderboard``, all candidate
    ``standings``, all out-of-fold ``predictions``, and the leader refitted on all rows as ``model``.
    Racing refits only the models the leader needs. Otherwise all refits run alongside the fold fits.
    """
    with cached_for_training(df, roles, [FOLD], n_rows) as cached_df:
        search = ModelSearch.on_folds(
            cached_df, roles, folder, refit=budget.race is None
        )
        search.run(candidates, budget, metalearners).refit_leader()
        tables = {
            "leaderboard": search.leaderboard(),
            "standings": search.standings(),
            "predictions": search.predictions(),
        }
        write_tasks = (
            partial(folder.write_table, name, table) for name, table in tables.items()
        )
        saved_tables = run_concurrently(folder.spark, write_tasks)
    save_model(search.leader.model, folder / "model")
    return SearchResult(search.leader, *saved_tables)
