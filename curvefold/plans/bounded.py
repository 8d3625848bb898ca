"""Transfer bounded-size results between the executors and the driver."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curvefold.plans import limits
from curvefold.plans.workspace import checkpointed, ship_package

_FAN_IN = 32
_SIZE_BYTES = 8


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def global_rank(*order_by: str | Column) -> Column:
    """Return a 1-based global rank. Only for small tables, such as one row per feature or model."""
    return F.row_number().over(Window.orderBy(*order_by))


def pack(summary: object) -> bytes:
    """Pickle and compress a value, with a size prefix so it can be decompressed into one buffer."""
    pickled = pickle.dumps(summary)
    return len(pickled).to_bytes(_SIZE_BYTES) + pa.compress(
        pickled, "lz4", asbytes=True
    )


def unpack(packed: bytes):
    """Deserialise a value produced by ``pack``."""
    size = int.from_bytes(packed[:_SIZE_BYTES])
    payload = memoryview(packed)[_SIZE_BYTES:]
    return pickle.loads(pa.decompress(payload, size, "lz4"))


def _coalesce_by_bytes(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for first in batches:
        buffered, buffered_bytes = [first], first.nbytes
        while buffered_bytes < min_bytes and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            buffered_bytes += batch.nbytes
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def reduce_batches[Summary](
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    fan_in: int = _FAN_IN,
    batch_bytes: int = 0,
) -> Summary | None:
    """Reduce a DataFrame to one mergeable, bounded-size summary, or None if it is empty.

    The input is not repartitioned: each task merges the summaries of its own Arrow batches. A tree
    reduction then merges the partial results, so that no task or driver receives more than about
    ``fan_in`` of them. If merging is expensive, set ``batch_bytes`` to coalesce smaller batches to
    that size first.
    """
    ship_package(df.sparkSession)

    def merge_and_pack(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch({"summary": [pack(reduce(merge, summaries, first))]})

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        coalesced = _coalesce_by_bytes(batches, batch_bytes) if batch_bytes else batches
        return merge_and_pack(summarise(batch) for batch in coalesced if batch.num_rows)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_pack(
            unpack(cell.as_py()) for batch in batches for cell in batch["summary"]
        )

    partial_df = df.mapInArrow(summarise_partition, "summary BINARY")
    # Counting partitions runs any upstream shuffle. Only an action on this exact plan reuses it.
    n_tasks = partial_df.rdd.getNumPartitions()
    if n_tasks > fan_in:
        partial_df = checkpointed(partial_df)
    while n_tasks > fan_in:
        n_tasks = math.ceil(n_tasks / fan_in)
        partial_df = partial_df.repartition(n_tasks).mapInArrow(
            merge_partials, "summary BINARY"
        )
    collected = partial_df.collect()
    return (
        reduce(merge, (unpack(row.summary) for row in collected)) if collected else None
    )


def reduce_by_key[Key, Summary](
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], dict[Key, Summary]],
    max_keys: float = math.inf,
    batch_bytes: int = 0,
) -> dict[Key, Summary]:
    """Run ``reduce_batches`` for a bounded number of keys, merging per-key summaries with ``+``.

    Set ``max_keys`` when the keys come from the data; the job fails if the limit is exceeded.
    """

    def check_key_count(summaries: dict[Key, Summary]) -> dict[Key, Summary]:
        if len(summaries) > max_keys:
            raise ValueError(
                f"The rows fall into more than {max_keys} folds or other parts"
            )
        return summaries

    def merge(
        left: dict[Key, Summary], right: dict[Key, Summary]
    ) -> dict[Key, Summary]:
        combined = {key: left[key] + right[key] for key in left.keys() & right.keys()}
        return check_key_count(left | right | combined)

    merged = reduce_batches(
        df,
        lambda batch: check_key_count(summarise(batch)),
        merge,
        batch_bytes=batch_bytes,
    )
    return merged or {}


def collect_at_most(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return None if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_in_parts(df: DataFrame, row_bytes: int) -> Iterator[pa.Table]:
    """Collect a bounded-size summary table in chunks that are each small enough to broadcast.

    There is usually one chunk. Computations that are additive over rows make one pass per chunk.
    """
    max_rows = max(1, limits.broadcast_bytes(df.sparkSession) // row_bytes)
    if (table := collect_at_most(df, max_rows)) is not None:
        yield table
        return
    hashed_df = checkpointed(
        df.withColumn("_draw", F.xxhash64(F.monotonically_increasing_id()))
    )
    n_chunks = math.ceil(hashed_df.count() / max_rows)
    for chunk in range(n_chunks):
        yield hashed_df.where(F.pmod("_draw", F.lit(n_chunks)) == chunk).drop(
            "_draw"
        ).toArrow()
