"""Train multiple models on subsets of a single cached DataFrame."""

import math
import threading
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from curvefold.functions.arrays import to_bytes, to_matrix
from curvefold.functions.columns import (
    double_array,
    is_binary_column,
    named,
    pack_columns,
    quoted,
)
from curvefold.models.binned_rows import BLOCK_BYTES_PER_ROW
from curvefold.models.boosting import PATIENCE, boost
from curvefold.models.linear import ElasticNet
from curvefold.models.model import BOOSTED, LINEAR, Model
from curvefold.models.moments import (
    MAX_MOMENT_FEATURES,
    ColumnMoments,
    Moments,
    compute_moments_by_label,
    total,
    leave_one_out_moments,
)
from curvefold.models.trees import TreeInput
from curvefold.models.wide_linear import fit_wide_with_moments
from curvefold.operators.candidates import Candidate
from curvefold.operators.costs import CostModel
from curvefold.operators.folds import FoldAssignment, split_by_fold
from curvefold.plans import limits
from curvefold.plans.settings import small_batches
from curvefold.plans.workspace import (
    get_shared_folder,
    ship_package,
    checkpoint_as_parquet,
)
from curvefold.roles import Roles

FEATURES_COLUMN = "_features"

# Feature values per partition. A tree fit runs one job per level, so small tables get few tasks.
_FEWEST_CELLS, _MOST_CELLS = 600_000, 16_000_000
_SMALL_TABLE_PARTITIONS = 8

# MLlib's cache footprint per row during a fit: one bin index per feature, plus object overhead.
_BYTES_PER_BIN, _BYTES_PER_ROW = 4, 256

# Target files per core when writing a large table, and a minimum row count to avoid small files.
_FILES_PER_CORE, _FEWEST_FILE_ROWS = 8, 20_000


def _estimate_fit_bytes(n_rows: int, roles: Roles, use_blocks: bool = False) -> int:
    if use_blocks:
        return n_rows * (len(roles.features) + BLOCK_BYTES_PER_ROW)
    return n_rows * (_BYTES_PER_BIN * len(roles.features) + _BYTES_PER_ROW)


def _stored(table: DataFrame, n_rows: int) -> DataFrame:
    n_files = _FILES_PER_CORE * table.sparkSession.sparkContext.defaultParallelism
    return checkpoint_as_parquet(table, max(n_rows // n_files, _FEWEST_FILE_ROWS))


def _materialise_for_training(
    rows: DataFrame, roles: Roles, kept: Sequence[str], n_rows: int
) -> DataFrame:
    ship_package(rows.sparkSession)

    def encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch[FEATURES_COLUMN])
            features = to_bytes(np.where(np.isfinite(matrix), matrix, np.nan))
            yield pa.record_batch({"kept": batch["kept"], FEATURES_COLUMN: features})

    # Use mapInArrow: a UDF would make Spark buffer every wide row until its result is returned.
    feature_array = double_array([f"double({quoted(name)})" for name in roles.features])
    packed_df = rows.select(
        F.struct(*map(named, kept)).alias("kept"), feature_array.alias(FEATURES_COLUMN)
    )
    schema = StructType([packed_df.schema["kept"]]).add(FEATURES_COLUMN, BinaryType())
    return _stored(
        packed_df.mapInArrow(encode_features, schema).select("kept.*", FEATURES_COLUMN),
        n_rows,
    )


@contextmanager
def cached_for_training(
    rows: DataFrame, roles: Roles, extra: Sequence[str] = (), n_rows: int | None = None
) -> Iterator[DataFrame]:
    """Cache the report columns, ``extra`` and the packed features for the duration of the context.

    MLlib's sampling depends on partition and row position, so rows are partitioned and sorted by
    key, with a partition count derived only from the table size. A seeded fit is then reproducible
    regardless of the input partitioning, the cluster, or recomputation of lost blocks.

    A large table is neither shuffled nor cached. It is written to the shared folder with each row's
    features encoded as one binary value, so later passes avoid per-value conversion. Its trees are
    trained on binned blocks, which are sampled by key and so do not depend on partitioning.
    """
    get_shared_folder(rows.sparkSession)
    n_rows = rows.count() if n_rows is None else n_rows
    if _estimate_fit_bytes(n_rows, roles) > limits.get_large_fit_bytes(
        rows.sparkSession
    ):
        with small_batches(rows.sparkSession):
            yield _materialise_for_training(
                rows, roles, [*roles.report_columns, *extra], n_rows
            )
        return
    n_cells = n_rows * len(roles.features)
    small_table_partitions = min(
        math.ceil(n_cells / _FEWEST_CELLS), _SMALL_TABLE_PARTITIONS
    )
    n_partitions = max(1, small_table_partitions, math.ceil(n_cells / _MOST_CELLS))
    key_cols = [named(key) for key in roles.keys]
    packed_df = rows.select(
        *map(named, [*roles.report_columns, *extra]),
        pack_columns(roles.features).alias(FEATURES_COLUMN),
    )
    cached_df = (
        packed_df.repartition(n_partitions, *key_cols)
        .sortWithinPartitions(*key_cols)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def with_folds(cached_df: DataFrame, folds: FoldAssignment) -> DataFrame:
    """Add a fold_no column to a DataFrame from ``cached_for_training``.

    Every fit reads the result several times. If the table is large and its fold assignment cannot
    be broadcast, the join is materialised once to avoid a shuffle on every pass.
    """
    folds_df = folds.attach(cached_df)
    needs_shuffle = folds.n_bytes > limits.broadcast_bytes(cached_df.sparkSession)
    if needs_shuffle and is_binary_column(cached_df, FEATURES_COLUMN):
        return _stored(folds_df, folds.n_rows)
    return folds_df


def _build_elastic_net(
    params: Mapping[str, float], moments: Moments | ColumnMoments
) -> ElasticNet:
    return ElasticNet(
        params.get("relative_l1", 0.0) * float(moments.deviations[-1]), params["l2"]
    )


class Trainer:
    """Fits candidates on cached rows, optionally holding out one value of the integer ``label``.

    Linear models are solved from per-label moments unless the table is too wide. All other fits
    filter and impute the shared cache, and are limited to ``n_slots`` concurrent fits so that they
    stay within executor memory.
    """

    def __init__(self, rows: DataFrame, roles: Roles, label: str):
        start_time = time.monotonic()
        self.rows = rows
        self.roles = roles
        self.label = label
        row_hash = F.xxhash64(
            *map(named, [*roles.keys, label, FEATURES_COLUMN, roles.target])
        )
        moments_cls = (
            ColumnMoments if len(roles.features) > MAX_MOMENT_FEATURES else Moments
        )
        self.parts = compute_moments_by_label(
            rows, label, F.col(FEATURES_COLUMN), roles.target, row_hash, moments_cls
        )
        self._training = {
            None: total(self.parts.values()),
            **leave_one_out_moments(self.parts),
        }
        fit_bytes = _estimate_fit_bytes(
            self._training[None].n_rows, roles, is_binary_column(rows, FEATURES_COLUMN)
        )
        max_cached_fits = limits.get_fit_cache_bytes(rows.sparkSession) // fit_bytes
        self.n_slots = max(
            1, min(max_cached_fits, limits.get_concurrent_fits(rows.sparkSession))
        )
        self._slots = threading.Semaphore(self.n_slots)
        self.costs = CostModel(self._training[None].n_rows)
        self.setup_secs = time.monotonic() - start_time

    @property
    def checksum(self) -> int:
        """A checksum of all rows, values and labels that is independent of row order."""
        return self._training[None].checksum

    def estimate(self, candidate: Candidate, n_fits: int = 1) -> float:
        """Estimate the seconds needed for ``n_fits`` fits of a candidate, based on earlier fits."""
        return self.costs.estimate(candidate) * math.ceil(n_fits / self.n_slots)

    def _moments_without(self, held_out: int | None) -> Moments | ColumnMoments:
        if held_out not in self._training:
            raise ValueError("Validation needs both training rows and held-out rows")
        return self._training[held_out]

    def _rows_without(self, held_out: int | None) -> DataFrame:
        return (
            self.rows
            if held_out is None
            else split_by_fold(self.rows, held_out, self.label)[0]
        )

    def tree_input(self, held_out: int | None = None) -> TreeInput:
        """Return the training input for tree models, excluding the ``held_out`` fold."""
        moments = self._moments_without(held_out)
        return TreeInput.of(
            self._rows_without(held_out), FEATURES_COLUMN, self.roles, moments
        )

    def fit(self, candidate: Candidate, held_out: int | None = None) -> Model:
        """Fit a candidate on all rows outside the ``held_out`` fold. This method is thread-safe."""
        moments = self._moments_without(held_out)
        model_id, family, params = candidate
        if family == LINEAR and isinstance(moments, Moments):
            model = _build_elastic_net(params, moments).fit(
                moments, self.roles.features
            )
            return model.named(model_id, params)
        with self._slots:
            start_time = time.monotonic()
            if family == LINEAR:
                train_df = self._rows_without(held_out)
                learner = _build_elastic_net(params, moments)
                fit_result = fit_wide_with_moments(
                    train_df,
                    F.col(FEATURES_COLUMN),
                    self.roles.target,
                    learner,
                    moments,
                )
                model = fit_result.model(self.roles.features)
            elif family == BOOSTED and PATIENCE in params:
                model = boost(self.tree_input(held_out), params).model
            else:
                model = self.tree_input(held_out).fit(family, params)
            self.costs.record(model, time.monotonic() - start_time)
        return model.named(model_id, params)
