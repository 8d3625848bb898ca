"""Range-partition rows into shards of nearly equal byte size using histogram sort.

Based on Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Each pass
computes exact byte counts between probe keys and narrows the search range of every splitter that
is still out of tolerance. These passes scan only keys and sizes; full rows are shuffled once.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvefold.functions.columns import array_literal, named, unique_column_name
from curvefold.plans import limits
from curvefold.plans.workspace import checkpointed
from curvefold.sources.folders import Folder

_KEY_BITS = 64
_MIN_KEY_PART = -(1 << _KEY_BITS - 1)

# Partitions within a shard only add parallelism, so their splitters can be approximate.
_PIECE_TOLERANCE = 0.25


def stored_bytes(text: str | Column) -> Column:
    """Return the UTF-8 byte length plus one for the terminator. A null text counts as 1 byte."""
    return F.coalesce(F.octet_length(named(text)), F.lit(0)).cast("bigint") + 1


def _key_to_int(key: Sequence[int]) -> int:
    """Pack a composite key of 64-bit parts into a single integer, preserving sort order."""
    return sum(
        (part - _MIN_KEY_PART) << _KEY_BITS * i for i, part in enumerate(reversed(key))
    )


def _int_to_key(packed_key: int, n_parts: int) -> list[int]:
    shifts = reversed(range(0, _KEY_BITS * n_parts, _KEY_BITS))
    return [
        (packed_key >> shift) % (1 << _KEY_BITS) + _MIN_KEY_PART for shift in shifts
    ]


def _bisect_boundaries(boundaries: Sequence[int], key: Column, n_parts: int) -> Column:
    """Count the sorted boundaries less than or equal to the key, using binary search."""
    in_range = (
        boundary for boundary in boundaries if boundary < 1 << _KEY_BITS * n_parts
    )
    keys = array_literal(
        [_int_to_key(boundary, n_parts) for boundary in in_range],
        "ARRAY<ARRAY<BIGINT>>",
    )
    steps = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length() + 1))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(keys, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)


@dataclass(frozen=True, order=True)
class Splitter:
    """A boundary key with the exact byte and row counts of all rows that sort before it."""

    key: int
    n_bytes: int
    n_rows: int


@dataclass(frozen=True)
class _KeyRange:
    """A half-open key range, from its first row's key to just past its last row's key."""

    start: Splitter
    stop: Splitter

    def nearest_end(self, target_bytes: float) -> Splitter:
        return min(
            self.start, self.stop, key=lambda end: abs(end.n_bytes - target_bytes)
        )

    def probes(self, n_bins: int) -> list[int]:
        """Return probe keys spaced evenly over the first key part that varies in this range."""
        min_key = self.start.key
        max_key = self.stop.key - 1
        shift = max((min_key ^ max_key).bit_length() - 1, 0) // _KEY_BITS * _KEY_BITS
        low = min_key >> shift
        span = (max_key >> shift) - (min_key >> shift)
        split_points = (
            {low + 1 + span * i // n_bins for i in range(n_bins)} if span else ()
        )
        return sorted(point << shift for point in split_points)


class _Histogram:
    """The non-empty bins between probe keys, computed in one pass over (key, size) rows."""

    def __init__(
        self, key_sizes_df: DataFrame, probes: Iterable[int], n_parts: int
    ) -> None:
        bin_id = _bisect_boundaries(sorted(set(probes)), F.col("key"), n_parts).alias(
            "number"
        )
        aggs = F.min("key"), F.max("key"), F.sum("size"), F.count("*")
        self.bins: list[_KeyRange] = []
        n_bytes = n_rows = 0
        for _, min_key, max_key, size, count in sorted(
            key_sizes_df.groupBy(bin_id).agg(*aggs).collect()
        ):
            start = Splitter(_key_to_int(min_key), n_bytes, n_rows)
            n_bytes, n_rows = n_bytes + size, n_rows + count
            self.bins.append(
                _KeyRange(start, Splitter(_key_to_int(max_key) + 1, n_bytes, n_rows))
            )

    def narrow(self, edges: Sequence[int], target_bytes: float) -> _KeyRange:
        """Return the range between adjacent edges where cumulative bytes reach ``target_bytes``."""
        indices = [
            bisect_left(self.bins, edge, key=lambda bin: bin.start.key)
            for edge in edges
        ]
        return next(
            _KeyRange(self.bins[start].start, self.bins[stop - 1].stop)
            for start, stop in zip(indices, indices[1:])
            if start < stop and self.bins[stop - 1].stop.n_bytes >= target_bytes
        )


@dataclass(frozen=True)
class HistogramSort:
    """Sorts rows into size-balanced shards.

    Rows with equal keys always go to the same shard, and rows that share a key prefix are kept
    together where the tolerance allows. If such a group, or one very large row, spans the whole
    tolerance window, the nearer boundary is used, which may leave a shard empty. Null key parts
    sort first, and null or negative sizes count as 0. Duplicate rows get consecutive slots, and
    empty input gives empty output. Other columns are preserved, but existing ``shard`` or ``slot``
    columns are overwritten.

    Attributes:
        tolerance: Maximum deviation of a shard's size, as a fraction of the mean shard size.
        n_bins: Number of bins each pass splits a search range into.
        piece_bytes: Shards above this size are split into partitions and sorted by multiple tasks.
            This does not affect slots.
    """

    n_shards: int = 16
    tolerance: float = 0.002
    n_bins: int = 64
    piece_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.n_shards < 1 or self.n_bins < 2 or self.piece_bytes < 1:
            raise ValueError(
                "A sort needs at least one shard, two bins and one byte in a piece"
            )

    def assign(
        self, df: DataFrame, key: Sequence[str | Column], size: str | Column
    ) -> DataFrame:
        """Add zero-based ``shard`` and ``slot`` (position in the shard) columns in ``key`` order.

        Key parts must be integers: a hash to randomise the order or to co-locate identical texts,
        followed by an id.
        """
        key_parts = (
            F.coalesce(named(part).cast("bigint"), F.lit(_MIN_KEY_PART)) for part in key
        )
        sort_key = F.array(*key_parts)
        row_size = F.greatest(named(size).cast("bigint"), F.lit(0))
        key_sizes_df = checkpointed(df.select(sort_key, row_size).toDF("key", "size"))
        starts = self._piece_starts(key_sizes_df, len(key))

        shards, slot_offsets, shard_offsets = [], [], {}
        for start, shard in starts:
            shards.append(shard)
            slot_offsets.append(
                start.n_rows - shard_offsets.setdefault(shard, start.n_rows)
            )

        sort_col = unique_column_name(df, "_order")
        partition_col = unique_column_name(df, "_piece")
        partition_id = _bisect_boundaries(
            [start.key for start, _ in starts[1:]], F.col(sort_col), len(key)
        )
        row_index = (
            F.row_number().over(Window.partitionBy(partition_col).orderBy(sort_col)) - 1
        )
        output_cols = {
            "shard": array_literal(shards, "ARRAY<INT>")[F.col(partition_col)],
            "slot": array_literal(slot_offsets, "ARRAY<BIGINT>")[F.col(partition_col)]
            + row_index,
        }
        keyed_df = df.withColumn(sort_col, sort_key).withColumn(
            partition_col, partition_id
        )
        return (
            keyed_df.repartitionById(len(starts), partition_col)
            .withColumns(output_cols)
            .drop(sort_col, partition_col)
        )

    def write(
        self,
        df: DataFrame,
        key: Sequence[str | Column],
        size: str | Column,
        folder: Folder,
    ) -> DataFrame:
        """Write the output of ``assign`` as Parquet under ``shards/shard=N``, with each file sorted
        by slot, and return the written table."""
        sharded_df = self.assign(df, key, size).sortWithinPartitions("shard", "slot")
        return folder.write_table("shards", sharded_df, ["shard"])

    def _piece_starts(
        self, key_sizes_df: DataFrame, n_parts: int
    ) -> list[tuple[Splitter, int]]:
        """Return each partition's starting splitter and shard id, in key order."""
        first_start = [(Splitter(0, 0, 0), 0)]
        initial_bins = _Histogram(key_sizes_df, [], n_parts).bins
        if not initial_bins:
            return first_start
        shard_bytes = initial_bins[0].stop.n_bytes / self.n_shards
        max_per_shard = math.ceil(
            4 * limits.get_max_tasks(key_sizes_df.sparkSession) / self.n_shards
        )
        partitions_per_shard = max(
            1, min(math.ceil(shard_bytes / self.piece_bytes), max_per_shard)
        )
        partition_bytes = shard_bytes / partitions_per_shard
        shard_bounds = [shard * shard_bytes for shard in range(1, self.n_shards)]
        inner_bounds = [
            i * partition_bytes
            for i in range(self.n_shards * partitions_per_shard)
            if i % partitions_per_shard
        ]
        targets = [
            (n_bytes, self.tolerance * shard_bytes / 2) for n_bytes in shard_bounds
        ]
        targets += [
            (n_bytes, _PIECE_TOLERANCE * partition_bytes) for n_bytes in inner_bounds
        ]

        splitters = self._find_splitters(
            key_sizes_df, n_parts, initial_bins[0], targets
        )
        # Deduplicate by rank: splitters with no rows between them are equivalent, whatever the key.
        by_rank = {splitter.n_rows: splitter for splitter in splitters}
        shard_ranks = sorted(
            splitter.n_rows for splitter in splitters[: len(shard_bounds)]
        )
        return first_start + [
            (by_rank[rank], bisect_left(shard_ranks, rank + 1))
            for rank in sorted(by_rank)
        ]

    def _find_splitters(
        self,
        key_sizes_df: DataFrame,
        n_parts: int,
        full_range: _KeyRange,
        targets: Sequence[tuple[float, float]],
    ) -> list[Splitter]:
        """Find a splitter for each (byte offset, max error) target, falling back to the nearest."""
        ranges = [full_range] * len(targets)
        while True:
            pending_edges = {
                i: [key_range.start.key, *probes, key_range.stop.key]
                for i, (key_range, (n_bytes, max_error)) in enumerate(
                    zip(ranges, targets)
                )
                if abs(key_range.nearest_end(n_bytes).n_bytes - n_bytes) > max_error
                and (probes := key_range.probes(self.n_bins))
            }
            if not pending_edges:
                return [
                    key_range.nearest_end(n_bytes)
                    for key_range, (n_bytes, _) in zip(ranges, targets)
                ]
            histogram = _Histogram(
                key_sizes_df,
                (key for edges in pending_edges.values() for key in edges),
                n_parts,
            )
            for i, edges in pending_edges.items():
                ranges[i] = histogram.narrow(edges, targets[i][0])
