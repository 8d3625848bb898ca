"""Metalearner training for stacked ensembles, using base models' out-of-fold predictions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.models.model import BOOSTED, LINEAR, Model
from curvefold.models.moments import (
    compute_moments_by_label,
    total,
    leave_one_out_moments,
)
from curvefold.models.stacking import fit_metalearner
from curvefold.operators.candidates import Candidate
from curvefold.operators.training import Trainer, cached_for_training
from curvefold.plans.concurrency import run_concurrently
from curvefold.plans.workspace import checkpointed
from curvefold.roles import Roles

PREDICTIONS_COLUMN = "_predictions"

# The base models capture most of the signal, so a few shallow trees with fine bins are enough.
TREE_METALEARNER = Candidate(
    "metalearner",
    BOOSTED,
    {
        "maxIter": 8,
        "maxDepth": 3,
        "stepSize": 0.3,
        "maxBins": 64,
        "minInstancesPerNode": 10,
        "minWeightFractionPerNode": 0.02,
        "seed": 1,
    },
)

# Metalearners keyed by held-out fold. The key None maps to the one trained on all folds.
type ByFold = dict[int | None, Model]


@dataclass(frozen=True)
class OutOfFoldPredictions:
    """``rows`` with a fold column named by ``label`` and a prediction array in ``model_ids`` order."""

    rows: DataFrame
    model_ids: Sequence[str]
    roles: Roles
    label: str

    def metalearners(
        self,
        family: str,
        members: Mapping[str, Sequence[str]],
        holdout_folds: Sequence[int | None],
    ) -> dict[str, ByFold]:
        """Fit a metalearner on each ensemble type's members, once per held-out fold.

        Linear metalearners have non-negative weights. Boosted trees can also favour different base
        models in different ranges of the target.
        """
        if family == LINEAR:
            fold_moments = compute_moments_by_label(
                self.rows, self.label, F.col(PREDICTIONS_COLUMN), self.roles.target
            )
            train_moments = {
                None: total(fold_moments.values()),
                **leave_one_out_moments(fold_moments),
            }
            return {
                kind: {
                    fold: fit_metalearner(
                        train_moments[fold], self.model_ids, member_ids
                    )
                    for fold in holdout_folds
                }
                for kind, member_ids in members.items()
            }
        if family != BOOSTED:
            raise ValueError(
                f"A metalearner is {LINEAR!r} or {BOOSTED!r}, not {family!r}"
            )
        df = checkpointed(self.rows)
        distinct_members = set(map(tuple, members.values()))
        models_by_members = {
            member_ids: self._trees(df, member_ids, holdout_folds)
            for member_ids in distinct_members
        }
        return {
            kind: models_by_members[tuple(member_ids)]
            for kind, member_ids in members.items()
        }

    def _trees(
        self, df: DataFrame, members: Sequence[str], holdout_folds: Sequence[int | None]
    ) -> ByFold:
        roles = self.roles.with_features(members)
        feature_cols = {
            member: F.col(PREDICTIONS_COLUMN)[self.model_ids.index(member)]
            for member in members
        }
        with cached_for_training(
            df.withColumns(feature_cols), roles, [self.label]
        ) as cached_df:
            trainer = Trainer(cached_df, roles, self.label)
            fit_calls = (
                partial(trainer.fit, TREE_METALEARNER, fold) for fold in holdout_folds
            )
            return dict(
                zip(holdout_folds, run_concurrently(df.sparkSession, fit_calls))
            )
