"""Streaming jobs that process deliveries from external laboratories.

Each job processes all available files and returns its output table. Rerunning with the same
``output`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from curvefold.jobs import tables
from curvefold.jobs.tables import CORE_FEATURES, CORE_ROLES, RMSE_LIMIT, TARGET
from curvefold.plans import limits
from curvefold.plans.workspace import resolve_output_folder
from curvefold.streaming import monitors
from curvefold.streaming.group_errors import GroupErrorMonitor


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tables.table_path(spark, data_dir, "incoming_points")
    # Split a large backlog into several micro-batches so that an interruption loses little work.
    max_files = limits.get_max_tasks(spark)
    return monitors.read_deliveries(
        spark, path, tables.SCHEMAS["incoming_points"], max_files
    )


def stream_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each delivery exactly once with the saved leader model, and append it to a table."""
    folder = resolve_output_folder(spark, output, "stream_predict")
    scored_df = monitors.score_distinct_deliveries(
        _read_delivery_stream(spark, data_dir),
        tables.load_saved_leader(spark, data_dir),
        CORE_ROLES,
    )
    monitors.append_to_table(scored_df, folder).awaitTermination()
    return monitors.read_appended(folder, scored_df.schema)


def stream_group_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the saved leader model's error per formulation, retracting superseded rows."""
    folder = resolve_output_folder(spark, output, "stream_group_error")
    monitor = GroupErrorMonitor(
        _read_delivery_stream(spark, data_dir),
        tables.load_saved_leader(spark, data_dir),
        CORE_ROLES,
        folder,
    )
    monitor.start().awaitTermination()
    return monitor.read()


def stream_daily_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the saved leader model's error by measurement date, flagging days over RMSE_LIMIT."""
    leader_model = tables.load_saved_leader(spark, data_dir)
    errors_df = monitors.daily_errors(
        _read_delivery_stream(spark, data_dir),
        leader_model,
        CORE_ROLES,
        "measured_at",
        RMSE_LIMIT,
    )
    query, table = monitors.start_upsert_stream(
        errors_df,
        ["measured_day"],
        resolve_output_folder(spark, output, "stream_daily_error"),
    )
    query.awaitTermination()
    return table.read()


def stream_describe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running statistics of the delivered features and targets."""
    stats_df = monitors.running_statistics(
        _read_delivery_stream(spark, data_dir), [*CORE_FEATURES, TARGET]
    )
    query, table = monitors.start_upsert_stream(
        stats_df,
        ["column_name"],
        resolve_output_folder(spark, output, "stream_describe"),
    )
    query.awaitTermination()
    return table.read()
