"""Convert documents to sets of word shingles, ordered by ascending document frequency."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.llm import ragged
from curvefold.llm.frames import with_computed_columns
from curvefold.plans import limits

_POSTINGS_PER_BATCH = 1 << 20
_MAX_HOT_SHINGLES = 1 << 20
_SAMPLED_PER_HOT_SHINGLE = 32

# Token layout: the bit length of the shingle's document frequency, then the top bits of its hash.
_HASH_BITS = 57


def frequency_level(token: Column) -> Column:
    """Extract the bit length of a token's document frequency."""
    return F.shiftright(token, _HASH_BITS)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles and the count per text."""
    lowercased = pc.ascii_lower(texts)
    data, offsets = ragged.flatten_bytes(
        ragged.wrap_texts(ragged.to_binary_array(lowercased), b"", b" ")
    )
    starts, ends = ragged.find_word_spans(data)
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)

    # Zero-pad each text so that one with fewer than `width` words yields one shingle of them all.
    padded_starts = word_offsets[:-1] + (width - 1) * np.arange(len(texts))
    word_hashes = np.zeros(len(starts) + (width - 1) * (len(texts) + 1), np.uint64)
    word_hashes[ragged.concat_ranges(padded_starts, n_words)] = ragged.hash_spans(
        data, starts, ends
    )
    window_hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for i in range(width):
        window_hashes ^= window_hashes >> 29
        window_hashes += word_hashes[i : i + len(window_hashes)]
        window_hashes *= ragged.GOLDEN_GAMMA
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = ragged.mix64(window_hashes[ragged.concat_ranges(padded_starts, counts)])

    shingle_offsets = ragged.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, shingle_offsets[1:-1]):
        text_hashes.sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[shingle_offsets[:-1][counts > 0]] = True
    return hashes[is_first], ragged.segment_sums(is_first, shingle_offsets)


def summarise_shingle_sets(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the id, shingle set ``size`` and 128-bit set ``digest`` of each (id, text) row."""

    def summarise_batch(texts: pa.Array) -> list[np.ndarray]:
        hashes, sizes = compute_shingle_sets(texts, width)
        offsets = ragged.lengths_to_offsets(sizes)
        sums = (
            ragged.segment_sums(values, offsets)
            for values in (hashes, ragged.mix64(hashes))
        )
        return [sizes, *(total.view(np.int64) for total in sums)]

    summaries_df = with_computed_columns(
        texts_df, "text", summarise_batch, "size BIGINT, high BIGINT, low BIGINT"
    )
    return summaries_df.select("id", "size", F.struct("high", "low").alias("digest"))


def _generate_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ragged.text_slices(batch["text"]):
            hashes, sizes = compute_shingle_sets(batch["text"][chunk], width)
            ids = np.repeat(batch["id"][chunk].to_numpy(), sizes)
            yield pa.record_batch({"shingle": hashes.view(np.int64), "id": ids})


class _HotShingles(NamedTuple):
    """Sorted shingles that are too frequent for a single task, with their document frequencies.

    These are estimated from a sample and affect only the execution plan.
    """

    shingles: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, texts_df: DataFrame, width: int, n_texts: int) -> "_HotShingles":
        threshold = limits.get_slice_rows(texts_df.sparkSession)
        if n_texts <= threshold:
            return cls(*np.zeros((2, 0), np.int64))
        stride = max(1, threshold // _SAMPLED_PER_HOT_SHINGLE)
        sample_df = texts_df.sample(1 / stride, seed=0)
        postings_df = sample_df.mapInArrow(
            lambda batches: _generate_postings(batches, width), "shingle LONG, id LONG"
        )
        estimates_df = postings_df.groupBy("shingle").agg(
            (F.count("*") * stride).alias("n")
        )
        hot_df = (
            estimates_df.filter(F.col("n") > threshold)
            .orderBy(F.desc("n"))
            .limit(_MAX_HOT_SHINGLES)
        )
        return cls(
            *(
                column.to_numpy()
                for column in hot_df.toArrow().sort_by("shingle").columns
            )
        )

    def frequency_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's estimated document frequency, or 0 if it is not hot."""
        if not len(self.shingles):
            return np.zeros(len(shingles), np.int64)
        indices = np.searchsorted(self.shingles[:-1], shingles)
        return self.frequencies[indices] * (self.shingles[indices] == shingles)


def _pack_by_bucket(
    postings: pa.Table, hot_shingles: _HotShingles, n_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per bucket. Ids are delta-encoded for better compression."""
    shingles = postings["shingle"].to_numpy()
    ids = postings["id"].to_numpy()
    bucket_keys = shingles.view(np.uint64).copy()
    hot_indices = np.flatnonzero(hot_shingles.frequency_of(shingles))
    bucket_keys[hot_indices] = ragged.mix64(ids[hot_indices].view(np.uint64))
    buckets = (bucket_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    buckets, ids = buckets[order], ids[order]
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    deltas = np.diff(ids, prepend=0)
    offsets = np.append(starts, len(ids))
    deltas[starts] = ids[starts]
    return pa.record_batch(
        {
            "bucket": buckets[starts].astype(np.int32),
            "shingles": ragged.to_list_array(shingles[order], offsets),
            "id_steps": ragged.to_list_array(deltas, offsets),
        }
    )


def _rank_bucket(bucket: pa.Table, hot_shingles: _HotShingles) -> pa.Table:
    """Count a bucket's shingles and return (id, token) rows for those in more than one text."""
    shingles = pc.list_flatten(bucket["shingles"]).to_numpy()
    lengths = ragged.list_lengths(bucket["id_steps"])
    prefix_sums = np.cumulative_sum(
        pc.list_flatten(bucket["id_steps"]).to_numpy(), include_initial=True
    )
    ids = prefix_sums[1:] - np.repeat(
        prefix_sums[ragged.lengths_to_offsets(lengths)[:-1]], lengths
    )

    order = np.argsort(shingles)
    shingles = shingles[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    counts = np.diff(starts, append=len(shingles))
    estimates = hot_shingles.frequency_of(shingles[starts])
    frequencies = np.repeat(np.where(estimates > 0, estimates, counts), counts)
    shared_indices = np.flatnonzero(frequencies > 1)
    levels = np.frexp(frequencies[shared_indices])[1].astype(np.uint64)
    tokens = levels << _HASH_BITS | shingles[shared_indices].view(np.uint64) >> (
        64 - _HASH_BITS
    )
    return pa.table({"id": ids[order[shared_indices]], "token": tokens.view(np.int64)})


def find_shared_tokens(
    texts_df: DataFrame, width: int, n_texts: int, n_postings: int
) -> DataFrame:
    """For each (id, text) row, return the id and sorted ``tokens`` of shingles in other texts too.

    Rarer shingles have smaller tokens. Texts with no shared shingles are omitted. Every shingle of
    every text is counted in size-bounded hash buckets; hot shingles are salted across all buckets.
    """
    hot_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _HotShingles.of(texts_df, width, n_texts)
    )
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(2 * n_postings / _POSTINGS_PER_BATCH))

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in ragged.coalesce_batches(
            _generate_postings(batches, width), _POSTINGS_PER_BATCH
        ):
            yield _pack_by_bucket(postings, hot_broadcast.value, n_buckets)

    def rank_shingles(bucket: pa.Table) -> pa.Table:
        return _rank_bucket(bucket, hot_broadcast.value)

    packed_df = texts_df.mapInArrow(
        pack_postings, "bucket INT, shingles ARRAY<BIGINT>, id_steps ARRAY<BIGINT>"
    )
    # With few, equally sized buckets, round-robin assignment balances better than hash partitioning.
    partitioned_df = packed_df.repartitionById(
        min(n_buckets, limits.get_max_tasks(texts_df.sparkSession)), "bucket"
    )
    ranked_df = partitioned_df.groupBy("bucket").applyInArrow(
        rank_shingles, "id BIGINT, token BIGINT"
    )
    return ranked_df.groupBy("id").agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    )
