"""Column roles of a study table: keys, group, features, target and time."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from curvefold.functions.columns import is_finite, named


@dataclass(frozen=True)
class Roles:
    """The column names that operators use for each role.

    Attributes:
        keys: The unique row key. Also used to break ties and to spread the rows of a large group.
        group: The sampling unit. A group is never split between the training and test sets.
        features: The model's input columns.
        target: The column to predict.
        time: The time axis of a group's curve. It may also be a feature.
    """

    keys: tuple[str, ...]
    group: str | None
    features: tuple[str, ...]
    target: str
    time: str | None = None

    @classmethod
    def by_position(
        cls,
        columns: Sequence[str],
        keys: Sequence[str],
        group: str | None = None,
        target: str | None = None,
        time: str | None = None,
    ) -> "Roles":
        """Infer roles from column order: by default group first, then features, target last."""
        non_key_columns = [name for name in columns if name not in keys]
        if len(non_key_columns) < 2:
            raise ValueError("A study table needs a group column and a target column")
        group, target = group or non_key_columns[0], target or non_key_columns[-1]
        missing_columns = [
            name
            for name in (group, target, time)
            if name and name not in non_key_columns
        ]
        if missing_columns:
            raise ValueError(f"The table lacks the columns {missing_columns}")
        features = tuple(
            name for name in non_key_columns if name not in (group, target)
        )
        return cls(tuple(keys), group, features, target, time)

    def with_features(self, features: Iterable[str]) -> "Roles":
        """Return a copy with the given feature columns."""
        return replace(self, features=tuple(features))

    @property
    def identity(self) -> list[str]:
        """The key columns and the group column."""
        return [name for name in (*self.keys, self.group) if name]

    @property
    def report_columns(self) -> list[str]:
        """The columns that reports include alongside a prediction."""
        return [
            name for name in (*self.keys, self.group, self.time, self.target) if name
        ]

    @property
    def table_columns(self) -> list[str]:
        """The column order of a stored study table: keys, group, features, target."""
        return [
            name
            for name in (*self.keys, self.group, *self.features, self.target)
            if name
        ]

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a finite target and, if configured, a finite time and a group."""
        condition = is_finite(self.target)
        if self.time:
            condition &= is_finite(self.time)
        if self.group:
            condition &= named(self.group).isNotNull()
        return df.filter(condition)
