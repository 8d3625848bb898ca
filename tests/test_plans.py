"""Tests for skew-resistant windows and joins, bounded collection, concurrency and checkpoints."""

import math
import operator
import time
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from curvefold.plans import limits
from curvefold.plans.bounded import collect_in_parts, reduce_batches
from curvefold.plans.concurrency import run_concurrently
from curvefold.plans.skew import (
    JoinSide,
    skew_join,
    lookup_join,
    measure_table_bytes,
    number_rows,
    with_group_totals,
)
from curvefold.plans.workspace import checkpointed, get_shared_folder
from curvefold.sources.folders import Folder
from tests.support import assert_same_table, get_physical_plan, session_settings

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share a hot key and a sixth have a null key.

    Most values are tied, and some are edge cases: -0.0, null, NaN and -inf.
    """
    settings = {
        limits.SLICE_ROWS_KEY: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        yield spark.range(N_ROWS).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 > 1 THEN string(id % 400) END "
            "AS `the.key`",
            "array(0D, -0D, 0D, 1.5D, NULL, double('NaN'), double('-inf'), "
            "sin(id))[int(id % 11 % 8)] AS value",
        )


def _max_partition_fraction(df) -> float:
    return df.rdd.glom().map(len).max() / N_ROWS


@pytest.mark.parametrize("keys", [["the.key"], []])
def test_number_rows_matches_window_function(skewed, keys):
    window = Window.partitionBy(*(f"`{key}`" for key in keys))
    expected_df = skewed.select(
        "*",
        F.row_number().over(window.orderBy("value", "id")).cast("bigint").alias("n"),
        F.sum("id").over(window).alias("sum"),
    )
    numbered_df = number_rows(skewed, keys, ["value", "id"], "n", {"sum": F.col("id")})
    assert_same_table(numbered_df.drop("value"), expected_df.drop("value").toArrow())
    assert (
        _max_partition_fraction(numbered_df)
        < 0.25
        < _max_partition_fraction(expected_df)
    )


def test_group_totals_match_window_function(skewed):
    expected_df = skewed.withColumn(
        "top", F.max("id").over(Window.partitionBy("`the.key`"))
    )
    totals_df = with_group_totals(skewed, ["the.key"], {"top": F.max("id")})
    assert_same_table(totals_df.drop("value"), expected_df.drop("value").toArrow())
    assert (
        _max_partition_fraction(totals_df) < 0.25 < _max_partition_fraction(expected_df)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(skewed, how):
    df = skewed.drop("value")
    lookup_df = df.groupBy("`the.key`").count().filter("count != 10")
    joined_df = lookup_join(df, lookup_df, ["the.key"], ["id"], how)
    expected_df = df.join(lookup_df, "the.key", how)
    assert_same_table(joined_df, expected_df.toArrow())
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        _max_partition_fraction(joined_df) < 0.25 < _max_partition_fraction(expected_df)
    )


def test_lookup_is_broadcast_only_if_size_is_known_and_within_limit(spark, skewed):
    lookup_df = skewed.groupBy("`the.key`").count()
    limit = limits.broadcast_bytes(spark)
    plans = [
        get_physical_plan(
            lookup_join(skewed, lookup_df, ["the.key"], ["id"], lookup_bytes=size)
        )
        for size in (limit, limit + 1, None)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False, False]


def test_skew_join_matches_plain_join_with_hot_keys_on_both_sides(spark, skewed):
    left_df = spark.range(500).selectExpr(
        "id AS a",
        "CASE WHEN id < 150 THEN 0 WHEN id < 300 THEN 1 ELSE id % 50 END AS key",
    )
    right_df = spark.range(400).selectExpr(
        "id AS b",
        "CASE WHEN id < 110 THEN 0 WHEN id < 330 THEN 2 ELSE id % 50 END AS key",
    )
    joined_df = skew_join(JoinSide(left_df, ["a"]), JoinSide(right_df, ["b"]), ["key"])
    assert_same_table(joined_df, left_df.join(right_df, "key").toArrow())


def test_table_size_includes_nested_values(spark):
    nested_expr = "struct(array(repeat('x', 1000), NULL) AS texts, array(1, 2) AS numbers) AS value"
    assert measure_table_bytes(spark.range(3).selectExpr(nested_expr)) == 3 * (
        40 + 8 + 16 + 1016 + 16
    )


def test_reduce_batches_merges_summaries_by_tree_reduction(spark):
    def sum_ids(batch):
        return int(batch["id"].to_numpy().sum())

    assert reduce_batches(
        spark.range(0, 50_000, 1, 40), sum_ids, operator.add, fan_in=3
    ) == math.comb(50_000, 2)
    assert reduce_batches(spark.range(0), sum_ids, operator.add) is None


def test_reduce_batches_preserves_input_partitions(spark):
    def get_partition_ids(batch):
        return {TaskContext.get().partitionId()}

    n_partitions = 3 * limits.get_max_tasks(spark)
    partition_ids = reduce_batches(
        spark.range(0, 5000, 1, n_partitions), get_partition_ids, operator.or_
    )
    assert partition_ids == set(range(n_partitions))


def test_table_over_broadcast_limit_is_collected_in_parts(spark):
    with session_settings(spark, {limits.BROADCAST_BYTES_KEY: "2000"}):
        parts = [
            part["id"].to_pylist()
            for part in collect_in_parts(spark.range(1000), row_bytes=8)
        ]
    assert len(parts) == 4 and max(map(len, parts)) < 320
    assert sorted(value for part in parts for value in part) == list(range(1000))


def _make_long_running_action(spark):
    return lambda: spark.range(0, 10**15, 1, 1).agg(F.max(F.xxhash64("id"))).first()


def test_deadline_cancels_running_jobs_and_keeps_finished_results(spark):
    assert run_concurrently(
        spark, [lambda: "done", _make_long_running_action(spark)], time.monotonic() + 1
    ) == [
        "done",
        None,
    ]


def test_failure_cancels_concurrent_calls(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [_make_long_running_action(spark), lambda: 1 / 0])


def test_checkpoints_are_written_to_configured_directory(spark):
    shared_folder = get_shared_folder(spark)
    names_before = shared_folder.names()
    assert checkpointed(spark.range(5)).count() == 5
    assert Folder(spark, spark.conf.get("spark.checkpoint.dir")).contains(
        shared_folder.path
    )
    # Spark may clean up older checkpoints at any time, so count only new entries.
    assert len(set(shared_folder.names()).difference(names_before)) == 1


def test_cluster_session_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_salted_join_avoids_salt_column_name_collisions(spark, large_table_plans):
    df = spark.range(40).selectExpr("0L AS key", "id", "'own' AS _salt")
    lookup_df = spark.range(2).selectExpr("id AS key", "'looked up' AS _SALT_")
    joined_df = lookup_join(df, lookup_df, ["key"], ["id"])
    assert sorted(joined_df.collect()) == [
        (0, i, "own", "looked up") for i in range(40)
    ]
