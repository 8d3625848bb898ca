"""Incrementally maintain per-group prediction errors as measurements and corrections arrive.

A correction can update a value, retract it or move it to another group. Streaming aggregations do
not support retractions, and subtracting from running sums would neither restore a maximum nor undo
the precision loss caused by a very large error. Instead, a ledger table partitioned by row key
holds the latest delivery for each row, and each group stores partial sums per ledger partition. A
micro-batch recomputes only the affected partitions, regardless of how much history a group has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curvefold.functions.columns import finite, named
from curvefold.models.model import Model
from curvefold.models.scoring import PREDICTION, predict
from curvefold.roles import Roles
from curvefold.sources.folders import Folder
from curvefold.sources.partitioned import PartitionedTable
from curvefold.sources.study_table import DELIVERY_ID, latest_per_key
from curvefold.streaming.monitors import start
from curvefold.streaming.upsert_table import BATCH_ID

_GROUPS_PER_ROW_SPAN = 8
_PARTIAL_SUMS_TYPE = (
    "STRUCT<part: BIGINT, n: BIGINT, squares: DOUBLE, magnitudes: DOUBLE, last: BIGINT>"
)


def _is_among(column: str, values: list[int]) -> Column:
    return F.expr(f"{column} IN ({', '.join(map(str, values))})" if values else "false")


class GroupErrorMonitor:
    """Maintains the ``ledger`` and ``errors`` tables from a stream of deliveries.

    Args:
        span: The number of consecutive row keys per ledger partition.
    """

    def __init__(
        self,
        deliveries_df: DataFrame,
        model: Model,
        roles: Roles,
        folder: Folder,
        span: int = 8192,
    ):
        self.roles, self.folder = roles, folder
        self._scored = predict(deliveries_df, model).select(
            *roles.keys,
            DELIVERY_ID,
            named(roles.group).alias("group"),
            (F.col(PREDICTION) - finite(roles.target)).alias("error"),
        )
        group_type = self._scored.schema["group"].dataType.simpleString()
        ledger_schema = StructType.fromDDL(
            f"{self._scored.schema.toNullable().toDDL()}, {BATCH_ID} BIGINT, "
            f"replaced_group {group_type}"
        )
        errors_schema = StructType.fromDDL(
            f"group {group_type}, n_rows BIGINT, rmse DOUBLE, mae DOUBLE, last_delivery_id BIGINT, "
            f"sums ARRAY<{_PARTIAL_SUMS_TYPE}>"
        )
        group_span = max(1, span // _GROUPS_PER_ROW_SPAN)
        self.ledger = PartitionedTable(
            folder / "ledger", ledger_schema, roles.keys[0], span
        )
        self.errors = PartitionedTable(
            folder / "errors", errors_schema, "group", group_span
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggered every ``interval`` or with ``availableNow`` if omitted."""
        return start(
            self._scored.writeStream.foreachBatch(self.apply), self.folder, interval
        )

    def read(self) -> DataFrame:
        """Return n_rows, rmse, mae and last_delivery_id for each group that has valid rows."""
        return (
            self.errors.read().drop("sums").withColumnRenamed("group", self.roles.group)
        )

    def apply(self, scored_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently: a replay makes only the missing commits."""
        if self.ledger.note().get(BATCH_ID, -1) < batch_id:
            try:
                self._update_ledger(scored_df.persist(), batch_id)
            finally:
                scored_df.unpersist()
        if self.errors.note().get(BATCH_ID, -1) < batch_id:
            self._update_errors(batch_id)

    def _update_ledger(self, scored_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest delivery per key, recording its batch ID and previous group."""
        keys = list(self.roles.keys)
        partitions = self.ledger.partitions_of(scored_df)
        existing_df = self.ledger.read(partitions)
        previous_df = existing_df.selectExpr(
            *keys, f"{DELIVERY_ID} AS replaced_id", "group AS replaced_group"
        )
        updates_df = (
            latest_per_key(scored_df, keys, DELIVERY_ID)
            .join(previous_df, keys, "left")
            .filter(f"replaced_id IS NULL OR replaced_id < {DELIVERY_ID}")
            .withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        )
        merged_df = latest_per_key(
            existing_df.unionByName(updates_df.drop("replaced_id")), keys, DELIVERY_ID
        )
        repartitioned_df = merged_df.repartition(self.ledger.partition)
        self.ledger.rewrite(partitions, repartitioned_df, {BATCH_ID: batch_id})

    def _update_errors(self, batch_id: int) -> None:
        """Reaggregate the rewritten ledger partitions into the affected ``errors`` partitions."""
        ledger_partitions = self.ledger.note()["rewritten"]
        ledger_df = self.ledger.read(ledger_partitions)
        affected_groups_df = ledger_df.filter(F.col(BATCH_ID) == batch_id).select(
            F.explode(F.array_compact(F.array("group", "replaced_group"))).alias(
                "group"
            )
        )
        error_partitions = self.errors.partitions_of(affected_groups_df)

        new_sums_df = (
            ledger_df.withColumns(
                {"part": self.ledger.partition, "home": self.errors.partition}
            )
            .filter(_is_among("home", error_partitions))
            .dropna(subset=["group", "error"])
            .groupBy("group", "part")
            .agg(
                F.count("*").alias("n"),
                F.sum(F.col("error") * F.col("error")).alias("squares"),
                F.sum(F.abs("error")).alias("magnitudes"),
                F.max(DELIVERY_ID).alias("last"),
            )
        )
        existing_sums_df = self.errors.read(error_partitions).select(
            "group", F.inline("sums")
        )
        sums_df = existing_sums_df.filter(
            ~_is_among("part", ledger_partitions)
        ).unionByName(new_sums_df)
        errors_df = sums_df.groupBy("group").agg(
            F.sum("n").alias("n_rows"),
            F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"),
            (F.sum("magnitudes") / F.sum("n")).alias("mae"),
            F.max("last").alias("last_delivery_id"),
            F.collect_list(F.struct(*sums_df.columns[1:])).alias("sums"),
        )
        repartitioned_df = errors_df.repartition(self.errors.partition)
        self.errors.rewrite(error_partitions, repartitioned_df, {BATCH_ID: batch_id})
