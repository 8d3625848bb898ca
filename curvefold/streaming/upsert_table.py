"""A keyed Parquet table with exactly-once upserts from streaming micro-batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from curvefold.plans.bounded import create_local_table
from curvefold.sources.folders import Folder
from curvefold.sources.study_table import latest_per_key

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: micro-batches commit changed rows and reads take the latest per key.

    Every ``compact_every`` batches the table is compacted into a full snapshot, which bounds the
    number of versions that a reader has to open.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    compact_every: int = 20

    def _live_versions(self) -> list[Folder]:
        live_versions = []
        for version in self.folder.versions():
            live_versions.append(version)
            if version.commit_note()["is_whole"]:
                break
        return live_versions

    def _entries(self, versions: Sequence[Folder]) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH_ID, LongType())])
        if not versions:
            return create_local_table(self.folder.spark, [], schema.toDDL())
        return self.folder.spark.read.schema(schema).parquet(
            *((version / "rows").literal_path for version in versions)
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        live_versions = self._live_versions()
        entries_df = self._entries(live_versions)
        latest_df = (
            latest_per_key(entries_df, self.keys, BATCH_ID)
            if len(live_versions) > 1
            else entries_df
        )
        return latest_df.drop(BATCH_ID)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when replayed after a restart."""
        return (
            self.folder.has_version()
            and self.folder.latest_version().commit_note()[BATCH_ID] >= batch_id
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch that has one row per key. Usable as a ``foreachBatch`` callback."""
        if self.has_batch(batch_id):
            # A stateful plan commits its state only when executed, so a replay must still run it.
            updates_df.write.format("noop").mode("append").save()
            return
        live_versions = self._live_versions()
        output_df = updates_df.select(
            *self.schema.names, F.lit(batch_id).cast("bigint").alias(BATCH_ID)
        )
        if should_compact := len(live_versions) >= self.compact_every:
            output_df = latest_per_key(
                self._entries(live_versions).union(output_df), self.keys, BATCH_ID
            )
        metadata = {BATCH_ID: batch_id, "is_whole": should_compact or not live_versions}
        with self.folder.new_version(metadata) as version:
            version.write_table("rows", output_df)
