"""Gradient boosting with early stopping on validation groups.

MLlib's boosting stops at the first round without improvement, which on a few hundred groups is
mostly noise, and it cannot resume a fit. Here MLlib fits one round at a time to the residuals, so
a run can tolerate several rounds without improvement and record its error history.

A round may be a small forest. Its trees need the same passes over the data as a single tree, and
their average is stable enough for a larger step, so the same error takes fewer rounds and passes.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import chain
from typing import Any, NamedTuple

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import named
from curvefold.models import binned_trees
from curvefold.models.model import BOOSTED, FOREST, Model
from curvefold.models.scoring import with_prediction_array
from curvefold.models.trees import VALIDATION_SHARE, TreeInput, with_defaults
from curvefold.plans.bounded import create_local_table
from curvefold.plans.workspace import checkpointed

# Boosting parameters in addition to MLlib's: the number of consecutive rounds without improvement
# before stopping, and the number of trees averaged per round.
PATIENCE = "patience"
TREES_PER_ROUND = "treesPerRound"

# As in MLlib, each step follows the gradient, which is twice the residual. validationTol is the
# relative error reduction that an improvement must exceed.
_DEFAULTS = {
    TREES_PER_ROUND: 1,
    VALIDATION_SHARE: 0.2,
    "stepSize": 0.1,
    "validationTol": 0.001,
    "featureSubsetStrategy": "all",
    "seed": 0,
}
_RUN_LEVEL_PARAMS = {
    PATIENCE,
    TREES_PER_ROUND,
    VALIDATION_SHARE,
    "stepSize",
    "validationTol",
    "maxIter",
}

# Checkpoint the residuals at this interval to limit how many rounds a pass has to re-evaluate.
_ROUNDS_PER_CHECKPOINT = 8

_HISTORY_SCHEMA = (
    "round_no INT, train_rmse DOUBLE, validation_rmse DOUBLE, kept BOOLEAN"
)


class BoostingRound(NamedTuple):
    """One round's contribution to the model and the resulting errors. Round 0 is the mean target."""

    step: Model
    train_rmse: float
    validation_rmse: float | None


def _errors(rows: DataFrame) -> tuple[float, float | None]:
    squared_errors = (
        F.when(F.col("validates") == flag, F.col("label") ** 2)
        for flag in (False, True)
    )
    return tuple(
        rows.agg(*(F.sqrt(F.avg(column)) for column in squared_errors)).first()
    )


def _get_forest_params(round_no: int, params: Mapping[str, Any]) -> dict[str, Any]:
    tree_params = {
        name: value for name, value in params.items() if name not in _RUN_LEVEL_PARAMS
    }
    seed = params["seed"] + (round_no << 32)
    return tree_params | {
        "numTrees": params[TREES_PER_ROUND],
        "bootstrap": False,
        "seed": seed,
    }


def _iter_binned_rounds(
    given: TreeInput, params: Mapping[str, Any]
) -> Iterator[BoostingRound]:
    """Yield rounds like ``_iter_rounds`` for a large table, binning it once for all rounds."""
    is_validation = given.validation_side(params[VALIDATION_SHARE], params["seed"])
    mean = float(given.moments.centre[-1])
    rate = 2 * params["stepSize"] / params[TREES_PER_ROUND]
    with given.binned(params, is_validation, mean) as rows:

        def evaluate_round(step: Model) -> BoostingRound:
            return BoostingRound(step, *(mse and math.sqrt(mse) for mse in rows.mse()))

        yield evaluate_round(Model(BOOSTED, BOOSTED, given.features, mean))
        for round_no in range(1, params["maxIter"] + 1):
            trees = binned_trees.grow_trees(rows, _get_forest_params(round_no, params))
            rows.subtract(trees, rate)
            weighted = [(tree, rate) for tree in trees]
            yield evaluate_round(
                binned_trees.trees_to_model(FOREST, weighted, rows, given.inputs)
            )


def _iter_rounds(
    given: TreeInput, params: Mapping[str, Any]
) -> Iterator[BoostingRound]:
    """Yield the baseline round, then lazily fit and yield up to maxIter boosting rounds."""
    is_validation = given.validation_side(params[VALIDATION_SHARE], params["seed"])
    mean = float(given.moments.centre[-1])
    rate = 2 * params["stepSize"]
    rows = given.vectors.select(
        "features",
        (F.col("label") - mean).alias("label"),
        (F.lit(False) if is_validation is None else is_validation).alias("validates"),
    )
    yield BoostingRound(Model(BOOSTED, BOOSTED, given.features, mean), *_errors(rows))
    if not given.moments.deviations[:-1].any():
        return
    for round_no in range(1, params["maxIter"] + 1):
        settings = given.settings(FOREST, _get_forest_params(round_no, params))
        fitted = RandomForestRegressor(**settings).fit(rows.filter(~F.col("validates")))
        residual = F.col("label") - rate * F.col("prediction")
        rows = fitted.transform(rows).withColumn("label", residual).drop("prediction")
        if round_no % _ROUNDS_PER_CHECKPOINT == 0:
            rows = checkpointed(rows)
        yield BoostingRound(given.converted(FOREST, fitted, rate), *_errors(rows))


def apply_early_stopping(
    rounds: Iterable[BoostingRound], patience: int, tolerance: float
) -> tuple[list[BoostingRound], int]:
    """Return the rounds up to ``patience`` past the best round, and the best round's number.

    Improvement is measured against the best round so far, so small reductions can accumulate to
    exceed the tolerance. Without validation rows, every round counts as an improvement.
    """
    history, best_round = [], 0
    for round_no, current in enumerate(rounds):
        history.append(current)
        error = current.validation_rmse
        if (
            error is None
            or error < (1 - tolerance) * history[best_round].validation_rmse
        ):
            best_round = round_no
        if round_no - best_round >= patience:
            break
    return history, best_round


@dataclass(frozen=True)
class BoostingRun:
    """All fitted ``rounds``, of which the final model keeps those up to ``best_round``."""

    rounds: Sequence[BoostingRound]
    best_round: int
    params: Mapping[str, Any]

    @property
    def model(self) -> Model:
        """The sum of the retained rounds. Only their splits contribute to feature importances."""
        baseline, *steps = (
            result.step for result in self.rounds[: self.best_round + 1]
        )
        gains = sum((Counter(step.importances) for step in steps), Counter())
        trees = tuple(chain.from_iterable(step.trees for step in steps))
        return replace(
            baseline, trees=trees, importances=dict(gains), params=self.params
        )

    def history(self, held_out: DataFrame, target: str) -> DataFrame:
        """Return train_rmse, validation_rmse, kept and test_rmse for each round_no.

        test_rmse is the error on ``held_out`` had boosting stopped at that round, or null if there
        are no held-out rows. It is computed for all rounds in a single pass.
        """
        scored_df = with_prediction_array(
            held_out, "_steps", [result.step for result in self.rounds]
        )
        residuals = F.aggregate(
            "_steps",
            F.array(named(target).cast("double")),
            lambda acc, step: F.array_append(acc, F.element_at(acc, -1) - step),
        )
        test_errors_df = (
            scored_df.select(F.posexplode(F.slice(residuals, 2, len(self.rounds))))
            .groupBy(F.col("pos").alias("round_no"))
            .agg(F.sqrt(F.avg(F.col("col") ** 2)).alias("test_rmse"))
        )
        records = [
            (
                round_no,
                result.train_rmse,
                result.validation_rmse,
                round_no <= self.best_round,
            )
            for round_no, result in enumerate(self.rounds)
        ]
        history_df = create_local_table(held_out.sparkSession, records, _HISTORY_SCHEMA)
        return history_df.join(test_errors_df, "round_no", "left")


def boost(given: TreeInput, params: Mapping[str, Any]) -> BoostingRun:
    """Boost until the validation error has not improved for ``patience`` rounds, or to maxIter.

    Validation groups are excluded from tree fitting. If there are too few groups for a validation
    split, all rounds are kept. The remaining ``params`` are MLlib's tree parameters.
    """
    settings = _DEFAULTS | with_defaults(params)
    if settings[PATIENCE] < 1:
        raise ValueError("The patience must be at least one round")
    params_supported = (
        settings.keys() - _RUN_LEVEL_PARAMS <= binned_trees.DEFAULTS.keys()
    )
    use_binned = (
        given.is_large and params_supported and given.moments.deviations[:-1].any()
    )
    with closing(
        (_iter_binned_rounds if use_binned else _iter_rounds)(given, settings)
    ) as rounds:
        history, best_round = apply_early_stopping(
            rounds, settings[PATIENCE], settings["validationTol"]
        )
    return BoostingRun(history, best_round, params)
