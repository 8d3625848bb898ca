"""The attributions table that explainers produce and reports consume."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import (
    array_literal,
    double_array,
    finite,
    finite_sql,
    named,
    pack_columns,
)
from curvefold.plans.workspace import checkpointed
from curvefold.roles import Roles
from curvefold.sources.folders import Folder

VALUES = "feature_values"
ATTRIBUTIONS = "attributions"


@dataclass(frozen=True)
class Attributions:
    """Per-feature contributions to each row's prediction, relative to the base value.

    ``rows`` has one row per explained record: its keys and group, base_value, and the arrays
    feature_values and attributions. Both arrays follow the order of ``roles.features`` and use
    null for missing values. This layout is much smaller than long format (one row per feature)
    and lets most reports avoid a shuffle.
    """

    rows: DataFrame
    roles: Roles

    @classmethod
    def align(
        cls, stored_df: DataFrame, measurements_df: DataFrame, roles: Roles
    ) -> "Attributions":
        """Join stored attributions (keys, base_value, contributions) to their measurements.

        Stored rows are deduplicated by key, and those without a matching measurement are dropped.
        """
        contribution_exprs = [
            finite_sql(f"get(contributions, {position})")
            for position in range(len(roles.features))
        ]
        cleaned_df = stored_df.select(
            *roles.keys,
            finite("base_value"),
            double_array(contribution_exprs).alias(ATTRIBUTIONS),
        )
        deduplicated_df = cleaned_df.dropDuplicates(list(roles.keys))
        features_df = measurements_df.select(
            *map(named, roles.identity), pack_columns(roles.features).alias(VALUES)
        )
        # Force a sort-merge join: both sides grow with the data, but their compressed file sizes
        # can make them look small enough to broadcast.
        return cls(
            features_df.join(deduplicated_df.hint("merge"), list(roles.keys)), roles
        )

    @property
    def feature_names(self) -> Column:
        """The feature names as an array literal."""
        return array_literal(self.roles.features, "ARRAY<STRING>")

    def by_feature(self, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Explode to one row per non-null attribution.

        The output columns are ``keep_cols``, position, feature, feature_value and attribution.
        """
        # Use the outer variant: for a plain explode, Catalyst infers a filter that would evaluate
        # the array twice.
        explode_expr = F.posexplode_outer(ATTRIBUTIONS).alias("position", "attribution")
        exploded_df = self.rows.select("*", explode_expr)
        return exploded_df.filter(F.col("attribution").isNotNull()).select(
            *map(named, keep_cols),
            "position",
            self.feature_names[F.col("position")].alias("feature"),
            F.col(VALUES)[F.col("position")].alias("feature_value"),
            "attribution",
        )

    def with_rows(self, df: DataFrame) -> "Attributions":
        """Return a copy with the same roles and different rows, such as a filtered subset."""
        return replace(self, rows=df)

    def known(self) -> "Attributions":
        """Filter to rows with at least one non-null attribution."""
        return self.with_rows(self.rows.filter(F.array_max(ATTRIBUTIONS).isNotNull()))

    def checkpointed(self) -> "Attributions":
        """Checkpoint the rows to avoid recomputation in reports that read them several times."""
        return self.with_rows(checkpointed(self.rows))

    def stored(self, folder: Folder, name: str, model_id: str) -> "Attributions":
        """Write a table keyed by model and row, and return attributions backed by that table."""
        return self.with_rows(
            folder.write_table(
                name, self.rows.select(F.lit(model_id).alias("model_id"), "*")
            )
        )
