"""Paired significance tests between models, and racing of candidates over folds.

Errors are correlated within a group, so the group is the sampling unit. Models are compared on the
same groups, which controls for per-group difficulty. Racing (Maron and Moore, 1993) validates all
candidates on a few folds first, and evaluates the remaining folds only for those not eliminated.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import double_array, named
from curvefold.models.model import Model
from curvefold.models.scoring import with_prediction_array
from curvefold.operators.folds import FOLD
from curvefold.plans.bounded import create_local_table
from curvefold.roles import Roles

_COMPARISONS_SCHEMA = (
    "n_folds INT, n_groups BIGINT, n_rows BIGINT, best_id STRING, model_id STRING, rmse DOUBLE, "
    "mse_gap DOUBLE, std_error DOUBLE, beaten BOOLEAN"
)


class MseGap(NamedTuple):
    """The difference in mean squared error between two models, with its standard error."""

    mse: float
    std_error: float

    def exceeds(self, n_std_errors: float) -> bool:
        """Return whether the gap is greater than ``n_std_errors`` standard errors."""
        return self.mse > (n_std_errors and n_std_errors * self.std_error)


@dataclass(frozen=True)
class PairedErrors:
    """Squared error statistics for several models evaluated on the same groups.

    Each group contributes a vector of every model's sum of squared errors, followed by its row count.
    ``totals`` and ``products`` are the sums of these vectors and of their outer products.
    """

    model_ids: tuple[str, ...]
    n_groups: int
    totals: np.ndarray
    products: np.ndarray

    @classmethod
    def of(
        cls,
        scored_df: DataFrame,
        predictions_column: str,
        model_ids: Sequence[str],
        roles: Roles,
    ) -> "PairedErrors":
        """Compute the statistics from an array column with one prediction per model.

        Without a group column, each row is its own group. Both aggregations are partially computed
        before their shuffle, so large groups do not cause skew.
        """
        errors = (
            F.col(predictions_column)[i] - named(roles.target)
            for i in range(len(model_ids))
        )
        sums = [
            *(F.sum(error * error) for error in errors),
            F.count("*").cast("double"),
        ]
        group_key = F.struct(*map(named, [roles.group] if roles.group else roles.keys))
        group_sums_df = scored_df.groupBy(group_key).agg(F.array(*sums).alias("sums"))
        index_pairs = combinations_with_replacement(range(len(sums)), 2)
        n_groups, totals, upper_triangle = group_sums_df.select(
            F.count("*"),
            double_array([f"coalesce(sum(sums[{i}]), 0)" for i in range(len(sums))]),
            double_array(
                [f"coalesce(sum(sums[{i}] * sums[{j}]), 0)" for i, j in index_pairs]
            ),
        ).first()
        products = np.zeros((len(sums), len(sums)))
        products[np.triu_indices(len(sums))] = upper_triangle
        return cls(
            tuple(model_ids),
            n_groups,
            np.array(totals),
            products + np.triu(products, 1).T,
        )

    def __add__(self, other: "PairedErrors") -> "PairedErrors":
        """Merge the statistics of both sets of groups, keeping only the models in ``other``."""
        indices = [*map(self.model_ids.index, other.model_ids), -1]
        return PairedErrors(
            other.model_ids,
            self.n_groups + other.n_groups,
            self.totals[indices] + other.totals,
            self.products[np.ix_(indices, indices)] + other.products,
        )

    @property
    def n_rows(self) -> int:
        """The number of rows on which the models are compared."""
        return round(self.totals[-1])

    def mse(self, model_id: str) -> float:
        """Return a model's mean squared error, pooled over all rows."""
        return float(self.totals[self.model_ids.index(model_id)] / self.n_rows)

    def best(self, model_ids: Collection[str]) -> str:
        """Return the id of the model with the lowest MSE, breaking ties by id."""
        return min(sorted(model_ids), key=self.mse)

    def gap(self, model_id: str, baseline_id: str) -> MseGap:
        """Return a model's MSE minus the baseline's, with the paired standard error.

        Variance cannot be estimated from a single group, so the standard error is then infinite.
        """
        mse_diff = self.mse(model_id) - self.mse(baseline_id)
        if self.n_groups < 2:
            return MseGap(mse_diff, math.inf)
        # A group's residual is its difference in summed squared error minus mse_diff * its row count.
        contrast = np.array(
            [*((m == model_id) - (m == baseline_id) for m in self.model_ids), -mse_diff]
        )
        sum_squares = max(contrast @ self.products @ contrast, 0.0)
        return MseGap(
            mse_diff,
            math.sqrt(sum_squares * self.n_groups / (self.n_groups - 1)) / self.n_rows,
        )


@dataclass(frozen=True)
class RaceConfig:
    """The comparison schedule and elimination threshold of a race.

    Attributes:
        first_folds: The number of folds before the first comparison. It then doubles at each stage,
            up to half of all folds, after which elimination would save little work.
        n_errors: Eliminate candidates that trail the best by more than this many paired standard
            errors.
    """

    first_folds: int = 2
    n_errors: float = 2.0

    def __post_init__(self) -> None:
        if self.first_folds < 1 or self.n_errors < 0:
            raise ValueError(
                "A race needs at least one fold, and a margin that is not negative"
            )

    def stages(self, folds: Sequence[int]) -> Iterator[Sequence[int]]:
        """Yield the cumulative folds evaluated at each comparison."""
        n_folds = self.first_folds
        while 2 * n_folds <= len(folds):
            yield folds[:n_folds]
            n_folds *= 2


def race_fitted_models(
    df: DataFrame,
    roles: Roles,
    models: Mapping[str, Model],
    folds: Sequence[int],
    race_config: RaceConfig = RaceConfig(),
) -> DataFrame:
    """Race pre-fitted models over the fold_no column, which must not split a group across folds.

    Each fold is scored once, by the models not yet eliminated. Models that are never ``beaten`` are
    statistically indistinguishable from the best, even on all folds.

    Returns:
        One row per comparison and model_id, with the cumulative n_folds, n_groups and n_rows, the
        best_id so far, the model's rmse, its mse_gap to the best, and that gap's std_error
        (infinite for a single group). Comparisons are skipped until at least one row is scored.
    """
    active_models = dict(models)
    cumulative_errors = None
    records = []
    for previous_folds, stage_folds in pairwise(
        [(), *race_config.stages(folds), folds]
    ):
        new_folds_df = df.filter(F.col(FOLD).isin(*stage_folds[len(previous_folds) :]))
        scored_df = with_prediction_array(
            new_folds_df, "_predictions", list(active_models.values())
        )
        new_errors = PairedErrors.of(
            scored_df, "_predictions", list(active_models), roles
        )
        cumulative_errors = (
            new_errors if cumulative_errors is None else cumulative_errors + new_errors
        )
        if not (active_models and cumulative_errors.n_groups):
            continue
        best_id = cumulative_errors.best(active_models)
        comparison = (
            len(stage_folds),
            cumulative_errors.n_groups,
            cumulative_errors.n_rows,
            best_id,
        )
        for model_id in cumulative_errors.model_ids:
            gap = cumulative_errors.gap(model_id, best_id)
            rmse = math.sqrt(cumulative_errors.mse(model_id))
            if is_eliminated := gap.exceeds(race_config.n_errors):
                del active_models[model_id]
            records.append((*comparison, model_id, rmse, *gap, is_eliminated))
    return create_local_table(df.sparkSession, records, _COMPARISONS_SCHEMA)
