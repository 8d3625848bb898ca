"""Streaming queries over measurement deliveries: predictions, daily errors and running statistics.

Deliveries may be duplicated and may arrive weeks late. No watermark is set, since it would drop
late data, so all IDs seen so far are kept in Spark's RocksDB state store. Each query checkpoints
next to its output, so restarting it on the same folder neither loses nor duplicates a delivery.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curvefold.functions.aggregates import sample_stddev
from curvefold.functions.columns import (
    array_literal,
    finite,
    is_finite,
    named,
    pack_columns,
)
from curvefold.models.model import Model
from curvefold.models.scoring import PREDICTION, predict
from curvefold.operators.metrics import error_metrics
from curvefold.plans.workspace import is_local_session, ship_package
from curvefold.roles import Roles
from curvefold.sources.folders import Folder
from curvefold.sources.study_table import DELIVERY_ID
from curvefold.streaming.upsert_table import UpsertTable

# State store defaults, applied to a query unless the session already sets them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_deliveries(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream from a single Parquet file or from a folder of incoming Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source treats a plain path as a folder, but a glob can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def start(
    writer: DataStreamWriter, folder: Folder, interval: str | None = None
) -> StreamingQuery:
    """Start a query, triggered every ``interval`` or with ``availableNow`` if omitted."""
    conf = folder.spark.conf
    settings = dict(STATE_SETTINGS)
    if is_local_session(folder.spark):
        # Every partition opens a state store, and Spark's default of 200 is meant for clusters.
        settings["spark.sql.shuffle.partitions"] = str(
            folder.spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if conf.get(key, None) is None]
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    try:
        for key in unset_keys:
            conf.set(key, settings[key])
        return triggered_writer.option(
            "checkpointLocation", (folder / "progress").path
        ).start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch[DELIVERY_ID].to_numpy(), return_index=True)[1])


def deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by delivery_id.

    Streaming ``dropDuplicates`` has no map-side combine, so all copies of a frequently resent
    delivery would be shuffled to one task. Deduplicating each Arrow batch first limits this skew.
    """
    ship_package(deliveries_df.sparkSession)
    batch_deduped_df = deliveries_df.mapInArrow(
        _deduplicate_within_batches, deliveries_df.schema
    )
    return batch_deduped_df.dropDuplicates([DELIVERY_ID])


def score_distinct_deliveries(
    deliveries_df: DataFrame,
    model: Model,
    roles: Roles,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Score and deduplicate deliveries. Scoring comes first so only narrow rows are shuffled."""
    columns = [
        DELIVERY_ID,
        *map(named, roles.identity),
        finite(roles.time),
        finite(roles.target),
        *extra_columns,
        PREDICTION,
    ]
    return deduplicate_deliveries(predict(deliveries_df, model).select(*columns))


def daily_errors(
    deliveries_df: DataFrame,
    model: Model,
    roles: Roles,
    measured_at: str,
    rmse_limit: float,
) -> DataFrame:
    """Compute error metrics per UTC measurement day and flag days above ``rmse_limit``."""
    valid_df = deliveries_df.filter(
        named(measured_at).isNotNull() & is_finite(roles.target)
    )
    # Derive the day from epoch time, because casting to a date would use the session time zone.
    micros = F.unix_micros(named(measured_at))
    micros_per_day = F.lit(86_400_000_000)
    day_start_micros = micros - F.pmod(micros, micros_per_day)
    day = F.date_from_unix_date((day_start_micros / micros_per_day).cast("int"))
    return (
        score_distinct_deliveries(valid_df, model, roles, [measured_at])
        .groupBy(day.alias("measured_day"))
        .agg(
            F.count("*").alias("n_deliveries"),
            *error_metrics(roles.target, "rmse", "mae"),
        )
        .withColumn("over_limit", F.col("rmse") > rmse_limit)
    )


def running_statistics(deliveries_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-column finite/missing counts and summary statistics over distinct deliveries."""
    deduped_df = deduplicate_deliveries(
        deliveries_df.select(DELIVERY_ID, pack_columns(columns).alias("values"))
    )
    stats_df = (
        deduped_df.select(F.posexplode("values").alias("position", "value"))
        .groupBy("position")
        .agg(
            F.count("value").alias("n"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.avg("value").alias("mean_value"),
            sample_stddev("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    column_name = array_literal(columns, "ARRAY<STRING>")[F.col("position")]
    return stats_df.select(column_name.alias("column_name"), *stats_df.columns[1:])


def append_to_table(
    stream_df: DataFrame, folder: Folder, interval: str | None = None
) -> StreamingQuery:
    """Append a stream's rows to the Parquet table ``folder / "table"``."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", (folder / "table").path
    )
    return start(writer, folder, interval)


def read_appended(folder: Folder, schema: StructType) -> DataFrame:
    """Read the rows that ``append_to_table`` has committed so far."""
    return folder.spark.read.schema(schema).parquet((folder / "table").literal_path)


def start_upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: Folder,
    interval: str | None = None,
) -> tuple[StreamingQuery, UpsertTable]:
    """Start a query that upserts the updated rows of a streaming aggregation into a table."""
    table = UpsertTable(folder / "table", aggregated_df.schema, keys)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(writer, folder, interval), table
