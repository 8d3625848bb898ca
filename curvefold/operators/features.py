"""Column selection, alignment and imputation for study tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import (
    array_literal,
    double_sql,
    finite_sql,
    pack_columns,
    quoted,
)
from curvefold.plans.bounded import global_rank
from curvefold.roles import Roles

# With more averages than this in one aggregation, Spark's generated code is much slower than
# exploding to one row per value.
_MAX_AGGREGATES = 50


def require_features(roles: Roles, names: Sequence[str]) -> None:
    """Raise a ValueError unless all the names are features of the table."""
    if missing := [name for name in names if name not in roles.features]:
        raise ValueError(f"The table lacks the features {missing}")


def with_forced_features(
    roles: Roles, selected: Sequence[str], include: Sequence[str] = ()
) -> Roles:
    """Return roles with the forced features followed by the selected ones, deduplicated."""
    features = list(dict.fromkeys([*include, *selected]))
    require_features(roles, features)
    return roles.with_features(features)


def select_role_columns(df: DataFrame, roles: Roles, *extra_cols: str) -> DataFrame:
    """Select the key, group, feature and target columns in that order, then any extra columns."""
    return df.selectExpr(
        *map(quoted, dict.fromkeys([*roles.table_columns, *extra_cols]))
    )


def add_missing_feature_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a null column for each feature that is not in the DataFrame."""
    existing = {name.lower() for name in df.columns}
    missing = (name for name in features if name.lower() not in existing)
    return df.selectExpr("*", *(f"double(NULL) AS {quoted(name)}" for name in missing))


def join_by_key(df: DataFrame, other_df: DataFrame, roles: Roles) -> DataFrame:
    """Inner join separately stored labels or predictions on the key columns."""
    duplicate_cols = [
        name
        for name in other_df.columns
        if name in df.columns and name not in roles.keys
    ]
    return df.join(other_df.drop(*duplicate_cols), list(roles.keys))


def feature_means(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return the mean of each feature's finite values, or 0 if it has none."""
    if len(features) > _MAX_AGGREGATES:
        means_df = (
            df.select(F.posexplode_outer(pack_columns(features)))
            .groupBy("pos")
            .avg("col")
        )
        means_by_index = dict(means_df.collect())
        return {
            name: means_by_index.get(index) or 0.0
            for index, name in enumerate(features)
        }
    mean_exprs = [f"coalesce(avg({finite_sql(quoted(name))}), 0D)" for name in features]
    return dict(zip(features, df.selectExpr(*mean_exprs).first())) if mean_exprs else {}


def fill_missing(df: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    """Cast the given columns to double and replace null or non-finite values with fill values."""
    exprs = {name: quoted(name) for name in df.columns}
    exprs |= {
        name: f"coalesce({finite_sql(quoted(name))}, {double_sql(fill_value)})"
        for name, fill_value in fill_values.items()
    }
    return df.selectExpr(*(f"{expr} AS {quoted(name)}" for name, expr in exprs.items()))


def compute_column_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute n_rows, n_finite and mean_value (of finite values) per feature in one aggregation."""
    finite_exprs = [finite_sql(quoted(name)) for name in features]
    stats_sql = ", ".join(
        f"struct(count(*) AS n_rows, count({expr}) AS n_finite, avg({expr}) AS mean_value)"
        for expr in finite_exprs
    )
    stats_by_feature = F.map_from_arrays(
        array_literal(features, "ARRAY<STRING>"), "totals"
    )
    aggregated_df = df.selectExpr(f"array({stats_sql}) AS totals")
    exploded_df = aggregated_df.select(
        F.explode(stats_by_feature).alias("feature", "totals")
    )
    return exploded_df.select("feature", "totals.*")


def head_rows(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by key with a 1-based row_no. Each task keeps only ``n`` rows."""
    return df.orderBy(*keys).limit(n).withColumn("row_no", global_rank(*keys))


def tail_rows(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` rows by key with a 1-based row_no in ascending key order."""
    return (
        df.orderBy(*map(F.desc, keys)).limit(n).withColumn("row_no", global_rank(*keys))
    )
