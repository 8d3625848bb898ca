"""Aggregates that return exact results on constant input.

Merging partial means introduces floating-point error in Spark's variances, so a constant column
can show a tiny nonzero variance and an arbitrary correlation. These aggregates detect constant
input by comparing its minimum and maximum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvefold.functions.columns import named


def has_multiple_values(column: str | Column) -> Column:
    """Return whether a group has at least two distinct non-null values."""
    return F.max(named(column)) > F.min(named(column))


def sample_stddev(column: str | Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, 0 if all are equal."""
    column = named(column)
    return F.when(has_multiple_values(column), F.stddev_samp(column)).when(
        F.count(column) > 1, 0.0
    )


def correlation(left: str | Column, right: str | Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either side is constant."""
    left, right = named(left), named(right)
    both_vary = has_multiple_values(
        F.when(right.isNotNull(), left)
    ) & has_multiple_values(F.when(left.isNotNull(), right))
    denominator = F.sqrt(F.regr_sxx(left, right)) * F.sqrt(F.regr_syy(left, right))
    return F.when(both_vary, F.try_divide(F.regr_sxy(left, right), denominator))
