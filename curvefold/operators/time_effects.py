"""Time-varying feature effects, estimated with a varying-coefficient linear model.

A feature that accelerates the first days of a curve may have no effect once the curve plateaus,
which a single coefficient cannot capture. Here each feature has one coefficient per *knot*, with
linear interpolation between knots (Hastie and Tibshirani, "Varying-Coefficient Models", 1993).
"""

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame

from curvefold.functions.columns import double_array, double_sql, quoted
from curvefold.models.linear import ElasticNet
from curvefold.models.product_terms import build_interaction_design
from curvefold.models.wide_linear import fit_design
from curvefold.operators.features import feature_means
from curvefold.operators.importance import INTERCEPT
from curvefold.plans.bounded import create_local_table
from curvefold.roles import Roles

_SCHEMA = "feature STRING, knot DOUBLE, std_coefficient DOUBLE, coefficient DOUBLE, violation DOUBLE"


def _knot_weights(time_col: str, knots: Sequence[float]) -> Column:
    """Return each knot's interpolation weight at a row's time, clamped beyond the outer knots."""
    ramps = [
        f"least(greatest(({quoted(time_col)} - {double_sql(low)}) / {double_sql(high - low)}, 0D), 1D)"
        for low, high in pairwise(knots)
    ]
    return double_array(
        [f"{left} - {right}" for left, right in pairwise(["1D", *ramps, "0D"])]
    )


def time_varying_effects(
    df: DataFrame, roles: Roles, knots: Sequence[float], learner: ElasticNet
) -> DataFrame:
    """Estimate feature effects from usable rows, returning one row per feature and knot.

    Features are mean-centred and missing values are mean-imputed, so the 'Intercept' rows give the
    average curve up to a constant. ``coefficient`` is the change in the target per unit of the
    feature, and ``violation`` is how far that term is from satisfying the optimality condition.
    """
    if not knots or any(low >= high for low, high in pairwise(knots)):
        raise ValueError("There must be at least one knot, and the knots must ascend")
    means = feature_means(df, [name for name in roles.features if name != roles.time])
    design = build_interaction_design(
        df, _knot_weights(roles.time, knots), means, roles.target
    )
    fit = fit_design(design, learner)
    term_stats = zip(fit.solution, fit.coefficients, fit.violations)
    terms = product(map(float, knots), [INTERCEPT, *means])
    rows = [
        (name, knot, *stats)
        for (knot, name), stats in zip(terms, term_stats, strict=True)
    ]
    return create_local_table(df.sparkSession, rows, _SCHEMA)
