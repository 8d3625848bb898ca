"""SHA-256 digests of arbitrarily large groups of ids."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import named
from curvefold.plans.workspace import ship_package

EMPTY_DIGEST = hashlib.sha256().hexdigest()

_CHUNK_BITS = 10
_ROWS_PER_BATCH = 10_000


def _iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    chunks = (
        row for x in batches for row in zip(x["key"].to_pylist(), x["ids"].to_pylist())
    )
    for key, group in groupby(chunks, itemgetter(0)):
        digest = hashlib.sha256(next(group)[1].encode())
        for _, ids in group:
            digest.update(f",{ids}".encode())
        yield key, digest.hexdigest()


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batched(_iter_digests(batches), _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(pa.array, zip(*rows))), ["key", "sha256"])


def compute_id_digests(df: DataFrame, key_column: str, id_column: str) -> DataFrame:
    """Return the ``sha256`` of each string key's distinct integer ids, ascending, comma-separated.

    The hash must be computed sequentially, so id ranges are first sorted and concatenated in
    parallel. One task then streams each group's ranges through the hash without buffering them.
    """
    ids = df.select(named(key_column), named(id_column).cast("bigint")).toDF(
        "key", "id"
    )
    concatenated_ids = F.array_join(
        F.sort_array(F.collect_set("id")).cast("ARRAY<STRING>"), ","
    )
    chunk = F.shiftright("id", _CHUNK_BITS).alias("chunk")
    chunks = ids.groupBy("key", chunk).agg(concatenated_ids.alias("ids"))
    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "chunk")
    ship_package(df.sparkSession)
    return sorted_chunks.mapInArrow(_digest_batches, "key STRING, sha256 STRING").toDF(
        key_column, "sha256"
    )
