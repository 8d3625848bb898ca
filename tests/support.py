"""Helpers for comparing tables."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RELATIVE_ERROR, ABSOLUTE_ERROR = 1e-8, 1e-9


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so rounding error does not affect the order."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )

    def sort_key(row: tuple) -> list:
        return [(row[i] is None, row[i]) for i in column_order]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_ERROR, abs_tol=ABSOLUTE_ERROR
        )
    return actual == expected


def assert_same_table(
    result_df: DataFrame, expected: pa.Table, allow_empty: bool = False
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    assert allow_empty or expected.num_rows > 0
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorting by the given columns, if any."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def assert_matches_pandas(
    result_df: DataFrame,
    expected: pd.DataFrame,
    sort_keys: Sequence[str],
    error: float = 1e-7,
) -> None:
    """Assert that each result column matches the pandas column of the same name."""
    sorted_expected = expected[result_df.columns].sort_values(
        list(sort_keys), ignore_index=True
    )
    assert len(sorted_expected) > 0
    pd.testing.assert_frame_equal(
        to_sorted_pandas(result_df, *sort_keys),
        sorted_expected,
        check_dtype=False,
        rtol=error,
        atol=error,
    )


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, replacing non-finite floats with NaN."""
    pdf = pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")
    return pdf.apply(
        lambda column: (
            column.where(np.isfinite(column)) if column.dtype == float else column
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
