"""Tests for profiling a table read in small Arrow batches."""

import operator

import pytest
from curvefold.plans.bounded import reduce_batches
from tests.support import session_settings

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}


def test_small_batches_are_coalesced_to_target_size_without_losing_rows(spark):
    df = spark.range(0, 95, numPartitions=1)
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        ids_per_batch = reduce_batches(
            df, lambda batch: [batch["id"].to_pylist()], operator.add, batch_bytes=300
        )
    assert list(map(len, ids_per_batch)) == [40, 40, 15] and sum(
        ids_per_batch, []
    ) == list(range(95))
