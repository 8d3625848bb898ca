"""Candidate results and run metadata recorded by a model search."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from curvefold.models.model import Model
from curvefold.operators.candidates import Candidate
from curvefold.sources.folders import Folder
from curvefold.sources.model_store import model_from_dict, model_to_dict

# Stop reasons for a run.
ALL_TRIED = "all_tried"
OUT_OF_TIME = "out_of_time"
NO_GAIN = "no_gain"

# Candidate statuses: fully validated, eliminated in a race, cancelled at the deadline,
# or never started because its estimated runtime exceeded the remaining budget.
FINISHED = "finished"
STOPPED = "stopped"
CANCELLED = "cancelled"
SKIPPED = "skipped"


class HoldoutMetrics(NamedTuple):
    """A model's error metrics, pooled over all held-out rows."""

    n_rows: int
    mse: float
    mae: float


@dataclass(frozen=True)
class Result:
    """A validated model with its fold models and holdout metrics.

    Attributes:
        model: The model refitted on all rows if available, otherwise the first fold model.
        fold_models: Maps each held-out fold to the model trained without it.
        reused: Whether the result was loaded from a checkpoint instead of being fitted.
    """

    model: Model
    fold_models: Mapping[int, Model]
    errors: HoldoutMetrics
    reused: bool = False

    @classmethod
    def load(cls, folder: Folder) -> "Result":
        """Load the latest saved result of a single (non-ensemble) model from a folder."""
        version = folder.latest_version()
        model_dicts = version.read_json("fold_models.json")
        return cls(
            model=model_from_dict(version.read_json("model.json")),
            fold_models={
                int(fold): model_from_dict(data) for fold, data in model_dicts.items()
            },
            errors=HoldoutMetrics(**version.read_json("errors.json")),
            reused=True,
        )

    def save(self, folder: Folder) -> None:
        """Commit the result as a new version. An ensemble's base models are saved separately."""
        model_dicts = {
            fold: model_to_dict(model) for fold, model in self.fold_models.items()
        }
        with folder.new_version() as version:
            version.write_json("model.json", model_to_dict(self.model))
            version.write_json("fold_models.json", model_dicts)
            version.write_json("errors.json", self.errors._asdict())

    @property
    def model_id(self) -> str:
        """The model's identifier on the leaderboard."""
        return self.model.model_id

    @property
    def rmse(self) -> float:
        """The holdout RMSE, used to rank models."""
        return math.sqrt(self.errors.mse)


class Unfinished(NamedTuple):
    """A candidate without a result. If eliminated in a race, it has its RMSE on the folds evaluated."""

    candidate: Candidate
    status: str
    n_folds: int = 0
    n_rows: int | None = None
    rmse: float | None = None
    beaten_by: str | None = None

    @classmethod
    def load(cls, folder: Folder) -> "Unfinished":
        """Load the latest saved record from a folder."""
        metadata = folder.latest_version().commit_note()
        return cls(**metadata | {"candidate": Candidate(*metadata["candidate"])})

    def save(self, folder: Folder) -> None:
        """Commit the record as the metadata of a new version."""
        with folder.new_version(self._asdict()):
            return


class Timing(NamedTuple):
    """A run's elapsed time compared with its time budget."""

    budget_secs: float | None
    elapsed_secs: float
    overrun_secs: float
    over_budget: bool

    @classmethod
    def of(cls, budget_secs: float | None, elapsed_secs: float) -> "Timing":
        """Compute the timing of a run. The overrun is zero if there is no budget."""
        overrun_secs = (
            0.0 if budget_secs is None else max(elapsed_secs - budget_secs, 0.0)
        )
        return cls(budget_secs, elapsed_secs, overrun_secs, overrun_secs > 0)

    def extended(self, extra_secs: float) -> "Timing":
        """Return a new timing with ``extra_secs`` added to the elapsed time and the same budget."""
        return self.of(self.budget_secs, self.elapsed_secs + extra_secs)
