"""Training rows cached as blocks of bin indices, and the passes used to grow trees on them.

MLlib caches several objects per row and four bytes per value, so a large table spills to disk and
is deserialised again on every pass. Here a value takes one byte before compression, and a value
that is constant along a curve is stored and aggregated once for all of the curve's rows.
Each task builds histograms from its own blocks, and Spark sums the partial results.
"""

import math
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions.arrays import to_matrix
from curvefold.functions.runs import Runs
from curvefold.plans.bounded import pack, unpack
from curvefold.plans.workspace import ship_package

# As in MLlib, bin edges are estimated from about this many rows, or n_bins ** 2 if that is larger.
_SAMPLE_ROWS = 10_000

# Per-row overhead of a block, in addition to one byte per feature.
BLOCK_BYTES_PER_ROW = 17

# Block size limits. Every pass is a Spark job, so much smaller tasks are not worth scheduling.
_BLOCK_ROWS, _BLOCK_BYTES = 50_000, 16 << 20

# Every task emits full histograms, so once each core has a task, partitions grow up to this size
# before more are added.
_TASK_BYTES = 512 << 20

# Materialise the residuals before a pass would have to evaluate more fitted trees than this.
_MAX_TREES_WALKED = 16

# Above this total size, partial histograms are summed with a shuffle instead of on the driver.
_MAX_COLLECTED_BYTES = 32 << 20

# Number of values compared with their bin edges at a time, chosen to fit in the CPU cache.
_VALUES_PER_CHUNK = 1 << 13

# With up to this many splits in a level, comparing whole columns is faster than a per-row lookup.
_FEW_SPLITS = 16

# Minimum rows per cell of the joint histogram for two columns to be accumulated together.
_ROWS_PER_PAIR_OF_BINS = 4


class BinSplit(NamedTuple):
    """A split that routes bins up to ``last_bin`` to node ``left``, the rest to ``left + 1``."""

    node: int
    column: int
    last_bin: int
    left: int


@dataclass
class BinnedTree:
    """A tree's splits per level, mean residual per node and split gain per column.

    A row's sample weight is the number of probabilities in ``chances`` that exceed its random draw
    for this tree. The draw depends only on the row's key and the odd ``salt``, so the fit is
    independent of row order and partitioning.
    """

    salt: int
    chances: Sequence[float]
    levels: list[list[BinSplit]] = field(default_factory=list)
    means: list[float] = field(default_factory=lambda: [0.0])
    gains: dict[int, float] = field(default_factory=dict)

    def weights(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of times each row is sampled for this tree."""
        draws = (keys * np.uint64(self.salt) >> np.uint64(33)).astype(np.uint32)
        counts = np.zeros(len(keys), np.uint8)
        for probability in self.chances:
            counts += draws < round(probability * 2**31)
        return counts

    def nodes(self, bins: np.ndarray | Runs) -> np.ndarray:
        """Return the leaf that each row reaches in the tree grown so far."""
        n_rows = bins.shape[1]
        id_type = np.min_scalar_type(len(self.means)).type
        node_ids = np.zeros(n_rows, id_type)
        columns = sorted({split.column for splits in self.levels for split in splits})
        column_bins = {column: bins[column] for column in columns}
        for splits in self.levels:
            if len(splits) <= _FEW_SPLITS:
                for node, column, last_bin, left in splits:
                    node_ids += (node_ids == node) * (
                        id_type(left - node) + (column_bins[column] > last_bin)
                    )
                continue
            lookup = np.zeros((3, len(self.means)), np.intp)
            lookup[1], lookup[2] = np.iinfo(np.intp).max, np.arange(len(self.means))
            lookup[:, [split.node for split in splits]] = np.transpose(splits)[1:]
            lookup[0] = np.searchsorted(columns, lookup[0]) * n_rows
            offset, last_bin, left = lookup.take(node_ids, axis=1)
            row_bins = np.concatenate(list(column_bins.values())).take(
                offset + np.arange(n_rows)
            )
            node_ids = (left + (row_bins > last_bin)).astype(id_type)
        return node_ids


class _Entries(NamedTuple):
    """Values to accumulate, each with its row or run index and its node's histogram offset."""

    places: np.ndarray
    starts: np.ndarray
    values: np.ndarray

    def by_run(self, run_numbers: np.ndarray) -> "_Entries":
        """Sum consecutive entries that share the same run and node."""
        runs = run_numbers.take(self.places)
        first_idx = np.flatnonzero(
            np.diff(runs, prepend=-1) | np.diff(self.starts, prepend=-1)
        )
        return _Entries(
            runs[first_idx],
            self.starts[first_idx],
            np.add.reduceat(self.values, first_idx),
        )

    def add_to(
        self, histograms: Sequence[np.ndarray], columns: np.ndarray, n_bins: int
    ) -> None:
        """Add the values to each column's histogram."""
        if not histograms:
            return
        (indices, offsets, values), size = self, len(histograms[0])
        # When rows far outnumber bin pairs, a joint histogram covers two columns per addition.
        use_pairs = len(indices) >= _ROWS_PER_PAIR_OF_BINS * size * n_bins
        n_paired = len(histograms) // 2 * 2 if use_pairs else 0
        pair_offsets = offsets * n_bins
        stride = np.min_scalar_type(n_bins**2).type(n_bins)
        for i in range(0, n_paired, 2):
            joint = np.zeros((size // n_bins, n_bins, n_bins), complex)
            pairs = columns[i] * stride + columns[i + 1]
            np.add.at(joint.ravel(), pair_offsets + pairs.take(indices), values)
            for histogram, axis in zip(histograms[i : i + 2], (2, 1)):
                histogram += joint.sum(axis=axis).ravel()
        for histogram, bins in zip(histograms[n_paired:], columns[n_paired:]):
            np.add.at(histogram, offsets + bins.take(indices), values)


class _Block(NamedTuple):
    """A block of rows, indexed by the last axis of each array."""

    bins: np.ndarray | Runs
    residuals: np.ndarray
    keys: np.ndarray
    validates: np.ndarray

    def after(self, steps: Sequence[tuple[BinnedTree, float]]) -> "_Block":
        residuals = self.residuals.copy()
        for tree, rate in steps:
            residuals -= (rate * np.array(tree.means)).take(tree.nodes(self.bins))
        return self._replace(residuals=residuals)

    def count_into(
        self, histograms: np.ndarray, tree: BinnedTree, nodes: Sequence[int]
    ) -> None:
        offsets = np.full(len(tree.means), -1)
        size = histograms.shape[-1]
        n_bins = size // len(nodes)
        offsets[nodes] = range(0, size, n_bins)
        offsets = offsets.take(tree.nodes(self.bins))
        weights = tree.weights(self.keys)
        rows = np.flatnonzero((offsets >= 0) & (weights > 0) & ~self.validates)
        values = np.empty(len(rows), complex)
        values.real = weights.take(rows)
        values.imag = values.real * self.residuals.take(rows)
        runs = self.bins if isinstance(self.bins, Runs) else Runs.of(self.bins)
        row_entries = _Entries(rows, offsets.take(rows), values)
        row_entries.add_to(
            list(compress(histograms, ~runs.steady)), runs.by_row, n_bins
        )
        run_entries = row_entries.by_run(runs.run_numbers)
        run_entries.add_to(list(compress(histograms, runs.steady)), runs.by_run, n_bins)


def compute_bin_edges(sample: np.ndarray, n_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed midway between distinct values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(midpoints) < n_bins:
        return midpoints
    cum_counts = counts.cumsum()
    steps = np.arange(1, n_bins)
    nearest = np.searchsorted(
        (cum_counts[:-1] + cum_counts[1:]) / 2, steps * len(sample) / n_bins, "right"
    )
    distinct_idx = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[distinct_idx[distinct_idx < len(midpoints)]]


def _estimate_bin_edges(
    train_df: DataFrame, fill_values: np.ndarray, n_rows: int, n_bins: int, seed: int
) -> list[np.ndarray]:
    bucket = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(n_rows))
    sample = (
        train_df.filter(bucket < max(_SAMPLE_ROWS, n_bins**2))
        .select("values")
        .toArrow()
    )
    matrix = to_matrix(sample["values"]).reshape(-1, len(fill_values))
    return [
        compute_bin_edges(column, n_bins)
        for column in np.where(np.isnan(matrix), fill_values, matrix).T
    ]


def _assign_bins(
    columns: np.ndarray, fill_values: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    bins = np.zeros(columns.shape, np.min_scalar_type(edges.shape[1]))
    chunk_size = max(1, _VALUES_PER_CHUNK // columns.shape[1])
    for chunk in (slice(i, i + chunk_size) for i in range(0, len(columns), chunk_size)):
        values = columns[chunk].copy()
        np.copyto(values, fill_values[chunk, None], where=np.isnan(values))
        above_edge = values > edges[chunk].T.copy()[:, :, None]
        above_edge.view(np.uint8).sum(axis=0, dtype=bins.dtype, out=bins[chunk])
    return bins


def _bin_batch(
    batch: pa.RecordBatch, fill_values: np.ndarray, edges: Sequence[np.ndarray]
) -> _Block:
    edge_matrix = np.full((len(edges), max(map(len, edges))), np.inf)
    for padded, column_edges in zip(edge_matrix, edges):
        padded[: len(column_edges)] = column_edges
    # Compare bit patterns so that NaNs count as equal.
    runs = Runs.of(to_matrix(batch["values"]).view(np.uint64).T)
    by_run, by_row = (
        _assign_bins(bits.view(np.float64), fill_values[mask], edge_matrix[mask])
        for bits, mask in ((runs.by_run, runs.steady), (runs.by_row, ~runs.steady))
    )
    bins = np.empty(runs.shape, by_row.dtype)
    bins[runs.steady], bins[~runs.steady] = (
        by_run.take(runs.run_numbers, axis=1),
        by_row,
    )
    keys = batch["key"].to_numpy()
    is_validation = batch["validates"].to_numpy(zero_copy_only=False)
    return _Block(
        bins, batch["label"].to_numpy().copy(), keys.astype(np.uint64), is_validation
    )


def _coalesce_blocks(blocks: Iterable[_Block], n_rows: int) -> Iterator[list[_Block]]:
    buffer = []
    for block in blocks:
        buffer.append(block)
        if sum(len(buffered.keys) for buffered in buffer) >= n_rows:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


class BinnedRows:
    """Each row's bin indices and its residual after the trees fitted so far."""

    def __init__(self, blocks: RDD[bytes], edges: Sequence[np.ndarray]):
        self.edges = edges
        self.n_bins = 1 + max(map(len, edges))
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._steps: list[tuple[BinnedTree, float]] = []

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        fill_values: np.ndarray,
        n_rows: int,
        n_bins: int,
        seed: int,
    ) -> closing["BinnedRows"]:
        """Bin rows that have ``values``, ``label``, a hashed ``key`` and a ``validates`` flag.

        The result stays cached until the ``with`` block exits. Missing values are imputed with
        their column's fill value.
        """
        ship_package(rows.sparkSession)
        edges = _estimate_bin_edges(
            rows.filter("NOT validates"), fill_values, n_rows, n_bins, seed
        )
        rows_per_task = _BLOCK_BYTES // (len(fill_values) + BLOCK_BYTES_PER_ROW)

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            binned = (
                _bin_batch(batch, fill_values, edges)
                for batch in batches
                if batch.num_rows
            )
            for group in _coalesce_blocks(binned, min(rows_per_task, _BLOCK_ROWS)):
                block = _Block(
                    *(np.concatenate(arrays, axis=-1) for arrays in zip(*group))
                )
                yield pa.record_batch(
                    {"block": [pack(block._replace(bins=Runs.of(block.bins)))]}
                )

        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_waves = math.ceil(
            n_rows * (len(fill_values) + BLOCK_BYTES_PER_ROW) / (n_cores * _TASK_BYTES)
        )
        n_partitions = min(math.ceil(n_rows / rows_per_task), n_waves * n_cores)
        blocks_df = rows.coalesce(n_partitions).mapInArrow(to_blocks, "block BINARY")
        return closing(cls(blocks_df.rdd.map(operator.itemgetter(0)), edges))

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def _current(self) -> RDD[_Block]:
        steps = list(self._steps)
        return self._blocks.map(lambda block: unpack(block).after(steps))

    def subtract(self, trees: Sequence[BinnedTree], rate: float) -> None:
        """Subtract each fitted tree's predictions, scaled by ``rate``, from the residuals."""
        self._steps += [(tree, rate) for tree in trees]
        if len(self._steps) > _MAX_TREES_WALKED:
            updated = self._current().map(pack).persist(StorageLevel.MEMORY_AND_DISK)
            previous, self._blocks, self._steps = self._blocks, updated, []
            try:
                updated.count()
            finally:
                previous.unpersist()

    def mse(self) -> tuple[float | None, float | None]:
        """Return the training and validation mean squared errors, with None for an empty set."""

        def compute_totals(block: _Block) -> np.ndarray:
            squared = block.residuals**2
            return np.array(
                [
                    np.bincount(block.validates, weights, 2)
                    for weights in (None, squared)
                ]
            )

        counts, squared_sums = self._current().map(compute_totals).sum().tolist()
        return tuple(
            sse / count if count else None for count, sse in zip(counts, squared_sums)
        )

    def histograms(
        self, trees: Sequence[BinnedTree], nodes: Mapping[int, Sequence[int]]
    ) -> dict[tuple[int, int], np.ndarray]:
        """Compute a columns-by-bins histogram for each (tree number, node) in a single pass.

        The real part counts the training rows and the imaginary part sums their residuals, so one
        addition updates both.
        """
        n_columns, n_bins = len(self.edges), self.n_bins
        requests = [
            (tree_no, trees[tree_no], node_ids) for tree_no, node_ids in nodes.items()
        ]

        def aggregate_partition(
            blocks: Iterable[_Block],
        ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
            sums = [
                np.zeros((n_columns, len(node_ids) * n_bins), complex)
                for _, _, node_ids in requests
            ]
            for block in blocks:
                for histograms, (_, tree, node_ids) in zip(sums, requests):
                    block.count_into(histograms, tree, node_ids)
            for histograms, (tree_no, _, node_ids) in zip(sums, requests):
                yield from zip(
                    ((tree_no, node) for node in node_ids),
                    np.hsplit(histograms, len(node_ids)),
                )

        partials = self._current().mapPartitions(aggregate_partition)
        n_bytes = 16 * n_columns * n_bins * sum(map(len, nodes.values()))
        if n_bytes * partials.getNumPartitions() <= _MAX_COLLECTED_BYTES:
            return partials.reduceByKeyLocally(operator.add)
        summed = partials.reduceByKey(operator.add, partials.context.defaultParallelism)
        collected = summed.collectAsMap()
        # Otherwise Spark keeps every pass's shuffle files until the driver's next GC.
        summed.cleanShuffleDependencies(blocking=True)
        return collected
