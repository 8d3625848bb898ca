"""Column expressions for numeric data with missing values.

A value is *missing* if it is null, NaN or infinite. Expressions over hundreds of columns are
built as a single SQL string, which takes one JVM call instead of several per column.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def named(column: str | Column) -> Column:
    """Resolve a column by its literal name, without treating dots as struct field access."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def double_sql(value: float) -> str:
    """Format a finite double as a SQL literal that round-trips exactly."""
    return f"{float(value)!r}D"


def finite_sql(value: str) -> str:
    """Build SQL that casts a numeric expression to double, with null for missing values."""
    return f"if(abs(double({value})) < double('Infinity'), double({value}), NULL)"


def finite(name: str) -> Column:
    """Cast a column to double, keeping its name and replacing missing values with null."""
    return F.expr(f"{finite_sql(quoted(name))} AS {quoted(name)}")


def is_finite(column: str | Column) -> Column:
    """Test for finite values with a range predicate that can be pushed down to a Parquet scan."""
    value = named(column)
    return (value > -math.inf) & (value < math.inf)


def double_array(exprs: Sequence[str]) -> Column:
    """Build an array from double-typed SQL expressions, preserving the type when it is empty."""
    return F.expr(
        f"array({', '.join(exprs)})" if exprs else "CAST(array() AS ARRAY<DOUBLE>)"
    )


def pack_columns(names: Sequence[str]) -> Column:
    """Pack columns into a single array of doubles, with null for missing values.

    One array is much cheaper to cache, shuffle and convert to Arrow than hundreds of columns.
    """
    return double_array([finite_sql(quoted(name)) for name in names])


def is_binary_column(df: DataFrame, packed_column: str) -> bool:
    """Return whether a packed column is binary (see ``arrays.to_bytes``) rather than an array."""
    return isinstance(df.schema[packed_column].dataType, BinaryType)


def count_finite(names: Sequence[str]) -> Column:
    """Count the finite values in each row across the given columns."""
    flags = [
        f"if(abs(double({quoted(name)})) < double('Infinity'), 1, 0)" for name in names
    ]
    return F.expr(sum_sql(flags or ["0"]))


def sum_sql(terms: Sequence[str]) -> str:
    """Build SQL that sums expressions pairwise, to keep the expression tree shallow."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({sum_sql(terms[:middle])} + {sum_sql(terms[middle:])})"


def array_literal(value: Sequence, data_type: str | ArrayType) -> Column:
    """Build an array literal of any length from JSON, which Catalyst constant-folds."""
    return F.from_json(F.lit(json.dumps(list(value))), data_type)


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(named(numerator), named(denominator)), F.lit(0.0))


def minmax_scale(value: str | Column, low: str | Column, high: str | Column) -> Column:
    """Scale a value from [low, high] to [0, 1], returning 1 if the bounds are equal."""
    value = named(value)
    low = named(low)
    high = named(high)
    return F.when(high > low, (value - low) / (high - low)).otherwise(1.0)
