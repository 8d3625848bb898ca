"""Jobs that profile and preview the measurement table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.functions.columns import finite
from curvefold.jobs import tables
from curvefold.jobs.tables import CORE_ROLES, FORMULATION, ROW_ID, TARGET, TIME
from curvefold.operators.features import head_rows, tail_rows
from curvefold.operators.metrics import number_curve_points
from curvefold.operators.profile import describe


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for every column except the row id."""
    return describe(tables.read(spark, data_dir, "release_points").drop(ROW_ID))


def describe_columns_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute summary statistics in fewer passes, using observed values as approximate quartiles."""
    return describe(
        tables.read(spark, data_dir, "release_points").drop(ROW_ID),
        rank_error=rank_error,
    )


def head_tail_rows(
    spark: SparkSession, data_dir: str, n_head: int = 15, n_tail: int = 5
) -> DataFrame:
    """Preview the first and the last measurements by row id."""
    points_df = tables.read(spark, data_dir, "release_points").select(
        ROW_ID, FORMULATION, finite(TIME), finite(TARGET)
    )
    head_df = head_rows(points_df, [ROW_ID], n_head).select(
        F.lit("head").alias("edge"), "row_no", *points_df.columns
    )
    tail_df = tail_rows(points_df, [ROW_ID], n_tail).select(
        F.lit("tail").alias("edge"), "row_no", *points_df.columns
    )
    return head_df.union(tail_df)


def group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each formulation's observed release curve, with points numbered in time order."""
    points_df = tables.load_usable_points(spark, data_dir).select(
        *CORE_ROLES.report_columns
    )
    return number_curve_points(points_df, CORE_ROLES).select(
        FORMULATION, "point_no", "n_points", ROW_ID, TIME, TARGET
    )
