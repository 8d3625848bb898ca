"""Streams must reach the same final state regardless of batching, duplicates or interruptions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curvefold.jobs import monitoring_sql, tables
from curvefold.models.model import Model
from curvefold.roles import Roles
from curvefold.sources.partitioned import PartitionedTable
from curvefold.streaming.group_errors import GroupErrorMonitor
from curvefold.streaming.monitors import (
    append_to_table,
    start_upsert_stream,
    read_deliveries,
    running_statistics,
)
from curvefold.streaming.upsert_table import UpsertTable
from tests.support import assert_same_table, run_sql


class Inbox:
    """A study directory that receives deliveries from `odd_dir` one Parquet file at a time."""

    def __init__(self, odd_dir: str, root: Path):
        self.path = str(root)
        self.files = root / "incoming_points.parquet"
        self.deliveries = pq.read_table(Path(odd_dir) / "incoming_points.parquet")
        self.files.mkdir(parents=True)
        for table_path in Path(odd_dir).glob("saved_*.parquet"):
            (root / table_path.name).write_bytes(table_path.read_bytes())

    def deliver(self, start: int, stop: int | None) -> None:
        staging_path = self.files / "_draft"
        pq.write_table(self.deliveries[start:stop], staging_path)
        staging_path.rename(self.files / f"from-{start}-to-{stop}.parquet")


@pytest.fixture
def inbox(odd_dir, tmp_path) -> Inbox:
    return Inbox(odd_dir, tmp_path / "study")


def _inject_next_batch_failure(monkeypatch) -> None:
    """Fail the next batch right after its first commit, or mid-write if Spark handles the commit."""

    def fail_after(commit):
        def commit_and_fail(*args):
            commit(*args)
            raise RuntimeError("stopped for the test")

        return commit_and_fail

    def append_with_partial_failure(stream, folder):
        should_write = F.spark_partition_id() < 5
        return append_to_table(
            stream.filter(F.assert_true(should_write).isNull()), folder
        )

    monkeypatch.setattr(UpsertTable, "upsert", fail_after(UpsertTable.upsert))
    monkeypatch.setattr(
        PartitionedTable, "rewrite", fail_after(PartitionedTable.rewrite)
    )
    monkeypatch.setattr(
        "curvefold.streaming.monitors.append_to_table", append_with_partial_failure
    )


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_retracts_superseded_rows_across_batches_and_partitions(
    spark, odd_dir, inbox, folder, order
):
    inbox.deliveries = inbox.deliveries.sort_by([("delivery_id", order)])
    n_rows = len(inbox.deliveries)
    batch_boundaries = [0, 60, n_rows - 20, n_rows - 3, n_rows - 1, n_rows]
    for start, stop in zip(batch_boundaries, batch_boundaries[1:]):
        inbox.deliver(start, stop)
    stream = read_deliveries(
        spark,
        str(inbox.files),
        tables.SCHEMAS["incoming_points"],
        max_files_per_batch=1,
    )
    monitor = GroupErrorMonitor(
        stream,
        tables.load_saved_leader(spark, odd_dir),
        tables.CORE_ROLES,
        folder,
        span=64,
    )
    monitor.start().awaitTermination()
    assert len(list(monitor.errors.folder.versions())) == 5
    assert_same_table(
        monitor.read(), run_sql(monitoring_sql.FORMULATION_ERRORS, odd_dir)
    )


def test_rows_read_for_single_row_batch_do_not_grow_with_history(
    spark, folder, monkeypatch
):
    def count_rows_read(n_deliveries: int) -> int:
        history_df = spark.range(n_deliveries).selectExpr(
            "id AS row_id",
            "id AS delivery_id",
            "if(id % 3 = 0, 0, 1 + id DIV 10) AS group",
            "2D AS error",
        )
        roles = Roles(("row_id",), "group", (), "error")
        model = Model("m", "linear", ())
        monitor = GroupErrorMonitor(
            history_df, model, roles, folder / str(n_deliveries), span=1000
        )
        monitor.apply(history_df, 0)
        row_counts = []
        original_read = PartitionedTable.read

        def read_and_count(table, partitions):
            row_counts.append(original_read(table, partitions).count())
            return original_read(table, partitions)

        with monkeypatch.context() as patch:
            patch.setattr(PartitionedTable, "read", read_and_count)
            correction = {
                "delivery_id": F.lit(10**6).cast("bigint"),
                "error": F.lit(-5.0),
            }
            monitor.apply(history_df.filter("row_id = 3").withColumns(correction), 1)
        n_rows = n_deliveries // 3
        expected = (0, n_rows, (4 + 21 / n_rows) ** 0.5, 2 + 3 / n_rows, 10**6)
        assert tuple(monitor.read().filter("group = 0").first()) == pytest.approx(
            expected
        )
        return sum(row_counts)

    assert count_rows_read(30_000) == count_rows_read(3000) < 2200


def test_upsert_table_keeps_latest_rows_across_compactions(spark, folder):
    batches = [spark.range(i, i + 2).withColumn("value", F.lit(i)) for i in range(4)]
    table = UpsertTable(folder, batches[0].schema, ["id"], compact_every=2)
    for batch_id, batch in enumerate(batches):
        table.upsert(batch, batch_id)
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}


def test_running_stream_updates_table_and_uses_rocksdb_state_store(
    spark, inbox, folder
):
    stream = read_deliveries(spark, str(inbox.files), tables.SCHEMAS["incoming_points"])
    statistics = running_statistics(stream, [*tables.CORE_FEATURES, tables.TARGET])
    query, table = start_upsert_stream(
        statistics, ["column_name"], folder, interval="100 milliseconds"
    )
    try:
        for start, stop in ((0, 40), (20, None)):
            inbox.deliver(start, stop)
            query.processAllAvailable()
            assert_same_table(
                table.read(), run_sql(monitoring_sql.DELIVERY_STATISTICS, inbox.path)
            )
        assert (
            "rocksdbSstFileSize"
            in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()
