"""Regression metrics: overall, per group and along each group's curve."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.functions.aggregates import has_multiple_values
from curvefold.functions.columns import named
from curvefold.models.scoring import PREDICTION
from curvefold.plans.skew import number_rows
from curvefold.roles import Roles


def error_metrics(target: str, *metric_names: str) -> list[Column]:
    """Return aggregate expressions for the requested metrics, or for all metrics by default.

    The available metrics are n_rows, bias, mse, rmse, mae, max_abs_error and r2. All are partially
    aggregated before the shuffle, so large groups do not cause skew. The bias is prediction minus
    target, and r2 is null for a constant target.
    """
    error = F.col(PREDICTION) - named(target)
    mse = F.avg(error * error)
    metrics = {
        "n_rows": F.count("*"),
        "bias": F.avg(error),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "max_abs_error": F.max(F.abs(error)),
        "r2": F.when(
            has_multiple_values(target), 1 - F.try_divide(mse, F.var_pop(named(target)))
        ),
    }
    return [metrics[name].alias(name) for name in metric_names or metrics]


def rmse(target: str, prediction: str | Column = PREDICTION) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = named(prediction) - named(target)
    return F.sqrt(F.avg(error * error))


def regression_metrics(
    scored_df: DataFrame,
    target: str,
    group_by: Sequence[str | Column] = (),
    *metric_names: str
) -> DataFrame:
    """Compute ``error_metrics`` for the ``prediction`` column, overall or per group."""
    return scored_df.groupBy(*map(named, group_by)).agg(
        *error_metrics(target, *metric_names)
    )


def number_curve_points(
    df: DataFrame,
    roles: Roles,
    rmse_columns: Mapping[str, str] | None = None,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based point_no and the n_points count per group, ordering by time (if any), then keys.

    Curves are kept as rows rather than collected into arrays, so their length is not limited.

    Args:
        rmse_columns: Maps each output column to the prediction column whose per-group RMSE it holds.
        max_group_size: The row count of the largest group, if known.
    """
    rmse_columns = rmse_columns or {}
    squared_errors = {
        name: F.pow(named(column) - named(roles.target), 2)
        for name, column in rmse_columns.items()
    }
    sum_exprs = {"n_points": F.lit(1), **squared_errors}
    order_by = [name for name in (roles.time, *roles.keys) if name]
    numbered_df = number_rows(
        df, [roles.group], order_by, "point_no", sum_exprs, max_group_size
    )
    return numbered_df.withColumns(
        {name: F.sqrt(F.col(name) / F.col("n_points")) for name in rmse_columns}
    )
