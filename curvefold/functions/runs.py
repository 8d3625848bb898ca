"""Run-length encoding for the columns of a batch whose values change at the same rows.

Group-level columns are constant across the rows of a curve and make up most of a wide table.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Runs:
    """A partially run-length encoded matrix, indexed by column and then row.

    A *run* is a sequence of consecutive rows with equal values in all encoded columns.

    Attributes:
        steady: Boolean mask of the run-length encoded columns.
        by_run: The encoded columns, with one value per run.
        by_row: The remaining columns, with one value per row.
    """

    steady: np.ndarray
    lengths: np.ndarray
    by_run: np.ndarray
    by_row: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> "Runs":
        """Encode the least frequently changing columns, choosing how many to maximize compression."""
        n_columns, n_rows = columns.shape
        changes = np.ones(columns.shape, bool)
        changes[:, 1:] = columns[:, 1:] != columns[:, :-1]
        order = np.argsort(list(map(np.count_nonzero, changes)), stable=True)
        is_run_start = np.zeros(n_rows, bool)
        savings = [0]
        for n_encoded, column in enumerate(order, start=1):
            is_run_start |= changes[column]
            savings.append(n_encoded * (n_rows - np.count_nonzero(is_run_start)))
        is_encoded = np.isin(np.arange(n_columns), order[: np.argmax(savings)])
        run_starts = np.flatnonzero(
            changes[is_encoded].any(axis=0) | (np.arange(n_rows) == 0)
        )
        by_run = columns[:, run_starts][is_encoded]
        return cls(
            is_encoded, np.diff(run_starts, append=n_rows), by_run, columns[~is_encoded]
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The decoded shape, as (n_columns, n_rows)."""
        return len(self.steady), self.by_row.shape[1]

    @cached_property
    def run_numbers(self) -> np.ndarray:
        """The run index of each row."""
        return np.arange(len(self.lengths)).repeat(self.lengths)

    def __getitem__(self, column: int) -> np.ndarray:
        """Return a decoded column, with one value per row."""
        n_encoded_before = np.count_nonzero(self.steady[:column])
        if self.steady[column]:
            return self.by_run[n_encoded_before].take(self.run_numbers)
        return self.by_row[column - n_encoded_before]
