"""Training time estimates for candidates, based on the timings of completed fits."""

import math
import threading
from collections import Counter
from collections.abc import Mapping
from typing import Any

from curvefold.models.boosting import PATIENCE, TREES_PER_ROUND
from curvefold.models.model import BOOSTED, FOREST, Model
from curvefold.models.trees import with_defaults
from curvefold.operators.candidates import Candidate

# Evaluating one bin of one node as a split costs about as much as aggregating this many rows.
_ROWS_PER_BIN = 8


class CostModel:
    """Tracks seconds per unit of work by model family, for one table and cluster under real load."""

    def __init__(self, n_rows: int) -> None:
        self._n_rows = n_rows
        self._lock = threading.Lock()
        self._secs, self._work = Counter(), Counter()
        self._assumed: dict[str, float] = {}

    @property
    def rates(self) -> dict[str, float]:
        """Seconds per unit of work by family: measured if available, otherwise assumed."""
        with self._lock:
            measured_rates = {
                family: self._secs[family] / work
                for family, work in (+self._work).items()
            }
        return self._assumed | measured_rates

    def assume(self, rates: Mapping[str, float]) -> None:
        """Use an earlier run's ``rates`` as defaults. Measurements override them, as clusters vary."""
        self._assumed = dict(rates)

    def _work_of(
        self, family: str, params: Mapping[str, Any], n_rounds: float = math.inf
    ) -> float:
        """Estimate the work units for one fit. Boosting makes one pass per level per round. A forest
        grows its trees together, so its cost comes from row aggregation and node histograms.
        """
        if family not in (FOREST, BOOSTED):
            return 1.0
        params = with_defaults(params)
        if family == BOOSTED:
            return min(n_rounds, params["maxIter"]) * (params["maxDepth"] + 1)
        n_bins = params["maxBins"] << params["maxDepth"]
        return params["numTrees"] * (
            self._n_rows * params["maxDepth"] + _ROWS_PER_BIN * n_bins
        )

    def record(self, model: Model, secs: float) -> None:
        """Record a completed fit. With early stopping, only the rounds actually run are counted."""
        n_retained_rounds = len(model.trees) // model.params.get(TREES_PER_ROUND, 1)
        n_rounds = n_retained_rounds + model.params.get(PATIENCE, 0) or math.inf
        with self._lock:
            self._secs[model.family] += secs
            self._work[model.family] += self._work_of(
                model.family, model.params, n_rounds
            )

    def estimate(self, candidate: Candidate) -> float:
        """Estimate the seconds for one fit without early stopping, or 0 if its family has no rate."""
        _, family, params = candidate
        return self.rates.get(family, 0.0) * self._work_of(family, params)
