"""Count-based language models, and text scoring against count tables of any size.

A count table grows with the corpus, so it is never broadcast, and a join with one row per byte or
word of every text would be many times the size of the corpus. Instead, texts are hash-partitioned
into *blocks*. Each block looks up its distinct keys once in the table's *shards* and scores its
texts from the results. Even the most frequent key is therefore looked up only once per block.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import named
from curvefold.llm import ragged
from curvefold.llm.frames import deduplicate_by_id
from curvefold.plans import limits
from curvefold.plans.workspace import checkpointed, ship_package

BLOCK_BYTES = 32 << 20
KEYS_PER_SHARD = 1 << 19

_SLICE_BYTES = 4 << 20
_KEYS_PER_BATCH = 1 << 20

# Each lookup group (the "desk" column) serves this many blocks' worth of keys from one shard. With
# more blocks, the shards are replicated and each replica is a separate lookup group.
_BLOCKS_PER_LOOKUP = 4

# Cap partitions at this multiple of the usual task limit; beyond it, a task handles several blocks.
_TASK_MULTIPLE = 8


class KeyExtractor(Protocol):
    """Tokenises texts into the keys to be counted."""

    key_type: str

    def keys(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the concatenated keys, at least one per text, and the per-text offsets."""

    def routes(self, keys: pa.Array) -> np.ndarray:
        """Return a 64-bit routing hash per key. Keys with the same hash go to the same shard."""


class CountScorer(Protocol):
    """Converts counts to scores. ``columns`` maps each output column to its SQL type."""

    columns: dict[str, str]

    def evaluate(
        self, model_keys: pa.Array, counts: np.ndarray, query_keys: pa.Array
    ) -> np.ndarray:
        """Return a value per query key, given all model keys sharing a routing hash with any."""

    def summarise(self, values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Aggregate per-key values into the output columns for each text."""


@dataclass(frozen=True)
class CountModel:
    """A fitted model. ``counts`` is a materialised (key, route, n) table with ``n_keys`` rows."""

    counts: DataFrame
    n_keys: int
    keying: KeyExtractor
    coder: CountScorer


def _slice_texts(texts: Iterable[pa.Array]) -> Iterator[pa.Array]:
    return (
        chunk[rows]
        for chunk in texts
        for rows in ragged.text_slices(chunk, _SLICE_BYTES)
    )


def _routing_hashes(extractor: KeyExtractor, keys: pa.Array) -> np.ndarray:
    return (extractor.routes(keys) >> 33).astype(np.int32)


def _repartition_round_robin(
    df: DataFrame, group_column: str, n_groups: int
) -> DataFrame:
    """Partition equal-sized, numbered groups round-robin, which causes less skew than hashing."""
    max_partitions = _TASK_MULTIPLE * limits.get_max_tasks(df.sparkSession)
    return df.repartitionById(min(n_groups, max_partitions), group_column)


def count_keys(
    documents: DataFrame, extractor: KeyExtractor, text_column: str = "text"
) -> DataFrame:
    """Count every key in the untruncated texts and return a checkpointed (key, route, n) table."""
    ship_package(documents.sparkSession)

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _slice_texts(batch["text"] for batch in batches):
            yield pa.RecordBatch.from_struct_array(
                pc.value_counts(extractor.keys(chunk)[0])
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in ragged.coalesce_batches(count_slices(batches), _KEYS_PER_BATCH):
            summed = buffered.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            keys, counts = (
                summed[name].combine_chunks() for name in ("values", "counts_sum")
            )
            yield pa.record_batch(
                {"key": keys, "route": _routing_hashes(extractor, keys), "n": counts}
            )

    texts = documents.select(named(text_column).alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, f"key {extractor.key_type}, route INT, n BIGINT"
    )
    # Tasks have already pre-aggregated their counts, so repartition first to avoid a redundant
    # map-side aggregation.
    by_key = partial_counts.repartition("key").groupBy("key", "route")
    return checkpointed(by_key.agg(F.sum("n").alias("n")))


def update_counts(
    model: CountModel,
    added: DataFrame | None,
    removed: DataFrame | None,
    text_column: str = "text",
) -> DataFrame:
    """Return the model's counts plus those of ``added`` and minus those of ``removed``."""
    count_dfs = [model.counts]
    for documents, sign in ((added, 1), (removed, -1)):
        if documents is not None:
            counts = count_keys(documents, model.keying, text_column)
            count_dfs.append(counts.withColumn("n", sign * F.col("n")))
    by_key = reduce(DataFrame.unionByName, count_dfs).groupBy("key", "route")
    updated_counts = checkpointed(by_key.agg(F.sum("n").alias("n")).filter("n != 0"))
    if removed is not None and not updated_counts.filter("n < 0").isEmpty():
        raise ValueError("Only texts that the model has learned can be withdrawn")
    return updated_counts


def _lookup_block_keys(
    blocks: DataFrame, n_blocks: int, model: CountModel
) -> DataFrame:
    """Return each block's distinct ``keys`` and their ``values``, one row per (block, shard)."""
    extractor, scorer = model.keying, model.coder
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(model.n_keys / KEYS_PER_SHARD), min(parallelism, n_blocks))
    n_replicas = math.ceil(n_blocks / (_BLOCKS_PER_LOOKUP * n_shards))

    def build_requests(texts: pa.Table) -> pa.Table:
        block_id = texts["block"][0].as_py()
        key_chunks = (
            pc.unique(extractor.keys(chunk)[0])
            for chunk in _slice_texts(texts["text"].chunks)
        )
        keys = pc.unique(pa.chunked_array(key_chunks))
        shard_ids = _routing_hashes(extractor, keys) % n_shards
        target_shards, sizes = np.unique(shard_ids, return_counts=True)
        keys_by_shard = keys.take(np.argsort(shard_ids, kind="stable"))
        return pa.table(
            {
                "desk": target_shards + np.int32(block_id % n_replicas * n_shards),
                "block": np.full(len(target_shards), block_id, np.int32),
                "keys": ragged.to_list_array(
                    keys_by_shard, ragged.lengths_to_offsets(sizes)
                ),
            }
        )

    def lookup_values(requests: pa.Table, shard: pa.Table) -> pa.Table:
        query_keys = pc.dictionary_encode(requests["keys"].combine_chunks().flatten())
        model_keys = shard["key"].combine_chunks()
        counts = shard["n"].to_numpy()
        values = scorer.evaluate(model_keys, counts, query_keys.dictionary)[
            query_keys.indices.to_numpy()
        ]
        offsets = ragged.lengths_to_offsets(ragged.list_lengths(requests["keys"]))
        return requests.drop("desk").append_column(
            "values", ragged.to_list_array(values, offsets)
        )

    request_schema = f"block INT, keys ARRAY<{extractor.key_type}>"
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, f"desk INT, {request_schema}"
    )
    replica_ids = F.expr(
        f"sequence(route % {n_shards}, {n_replicas * n_shards - 1}, {n_shards})"
    )
    shards = model.counts.select(F.explode(replica_ids).alias("desk"), "key", "n")
    requests, shards = (
        _repartition_round_robin(df, "desk", n_replicas * n_shards).groupBy("desk")
        for df in (requests, shards)
    )
    return requests.cogroup(shards).applyInArrow(
        lookup_values, f"{request_schema}, values ARRAY<DOUBLE>"
    )


def score_texts(
    documents: DataFrame,
    models: Sequence[CountModel],
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's id and the scores from all models, shuffling the texts only once.

    Texts are never truncated, and a null text is treated as empty. Rows with a null id are dropped,
    and rows are deduplicated by id, keeping the greatest text. Empty input gives an empty result.
    Other columns are neither read nor returned, regardless of their names. ``block_bytes`` does not
    affect the results.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(named(id_column), named(text_column)).toDF("id", "text")
    texts = deduplicate_by_id(texts, "id", "text")
    n_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 0
    )
    n_blocks = max(
        math.ceil(n_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    block_id = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    blocks = _repartition_round_robin(
        texts.withColumn("block", block_id), "block", n_blocks
    )

    extractor_scorer_pairs = [(model.keying, model.coder) for model in models]
    output_names = [name for model in models for name in model.coder.columns]
    output_types = [
        data_type for model in models for data_type in model.coder.columns.values()
    ]
    temp_names = [f"result_{i}" for i in range(len(output_names))]

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        results = []
        for i, (extractor, scorer) in enumerate(extractor_scorer_pairs):
            block_keys, values = (
                pc.list_flatten(responses[f"{x}_{i}"]) for x in ("keys", "values")
            )
            block_keys = block_keys.combine_chunks()
            values = values.to_numpy()
            chunk_scores = []
            for chunk in _slice_texts(block["text"].chunks):
                keys, offsets = extractor.keys(chunk)
                chunk_scores.append(
                    scorer.summarise(
                        values[pc.index_in(keys, block_keys).to_numpy()], offsets
                    )
                )
            results += map(np.concatenate, zip(*chunk_scores))
        return pa.table([block["id"], *results], ["id", *temp_names])

    lookup_dfs = (
        _lookup_block_keys(blocks, n_blocks, model).toDF(
            "block", f"keys_{i}", f"values_{i}"
        )
        for i, model in enumerate(models)
    )
    responses = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), lookup_dfs
    )
    fields = zip(
        ["id", *temp_names], [texts.schema["id"].dataType.simpleString(), *output_types]
    )
    return (
        blocks.groupBy("block")
        .cogroup(
            _repartition_round_robin(responses, "block", n_blocks).groupBy("block")
        )
        .applyInArrow(score_block, ", ".join(map(" ".join, fields)))
        .toDF(id_column, *output_names)
    )
