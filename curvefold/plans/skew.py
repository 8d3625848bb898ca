"""Skew-aware window functions and joins.

Each operator first checks for *skewed* groups. If there are none, it runs a plain window or join.
Otherwise only the skewed groups are split across tasks, and the result is identical row for row.
Callers that know an upper bound on group size can pass it as ``at_most``; if it is within the
slice size, the job that counts the groups is skipped.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from curvefold.functions.columns import named, quoted, sum_sql, unique_column_name
from curvefold.plans import limits

_ROW_OVERHEAD_BYTES = 40
_SAMPLES_PER_SLICE = 16

# Slices are hash-partitioned, so the load is balanced only with several slices per task.
_SLICES_PER_TASK = 4

# Approximate cap on the skewed-group rows sorted by one task, regardless of group size.
_MAX_SORTED_ROWS = 1_000_000


@dataclass(frozen=True)
class _SkewedGroups:
    """Row counts for a bounded number of skewed groups, indexed by the hash of their keys."""

    spark: SparkSession
    digest_sql: str
    sizes: Mapping[int, int]

    @property
    def digest(self) -> Column:
        return F.expr(self.digest_sql)

    def _is_among(self, digests: Iterable[int]) -> str:
        return f"{self.digest_sql} IN ({', '.join(f'{digest}L' for digest in digests)})"

    @property
    def holds(self) -> Column:
        return F.expr(self._is_among(self.sizes))

    @property
    def n_slices(self) -> Column:
        """The slice count for a row's group, rounded up to a power of two to limit CASE branches."""
        digests_by_count = defaultdict(list)
        for digest, size in self.sizes.items():
            digests_by_count[1 << (size // self.rows_per_slice).bit_length()].append(
                digest
            )
        cases = " ".join(
            f"WHEN {self._is_among(digests)} THEN {count}L"
            for count, digests in digests_by_count.items()
        )
        return F.expr(f"CASE {cases} ELSE 1L END")

    @cached_property
    def rows_per_slice(self) -> int:
        rows_per_task = max(
            limits.get_slice_rows(self.spark),
            sum(self.sizes.values()) / limits.get_max_tasks(self.spark),
        )
        return math.ceil(rows_per_task / _SLICES_PER_TASK)


def _find_skewed_groups(
    df: DataFrame, keys: Sequence[str], at_most: int | None
) -> _SkewedGroups | None:
    """Return the largest groups that exceed the slice size, or None if there are none.

    At most ``get_max_tasks`` groups are returned. Any other group then has less than
    1 / ``get_max_tasks`` of the rows, which is a reasonable load for one task. Without keys, the
    whole table is treated as one skewed group.
    """
    spark = df.sparkSession
    if not keys:
        return _SkewedGroups(
            spark, "0L", {0: df.count() if at_most is None else at_most}
        )
    if at_most is not None and at_most <= limits.get_slice_rows(spark):
        return None
    digest_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    counts_df = df.selectExpr(f"{digest_sql} AS digest").groupBy("digest").count()
    largest_df = counts_df.filter(
        F.col("count") > limits.get_slice_rows(spark)
    ).orderBy(F.desc("count"))
    skewed_sizes = dict(largest_df.limit(limits.get_max_tasks(spark)).collect())
    return _SkewedGroups(spark, digest_sql, skewed_sizes) if skewed_sizes else None


def _group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a struct for null-safe joins, matching how windows group nulls."""
    return F.struct(*map(named, keys)) if keys else F.lit(0)


def _slice_number(
    df: DataFrame, skewed: _SkewedGroups, order_by: Sequence[str | Column]
) -> Column:
    """Return an expression that range-partitions skewed groups into similarly sized slices.

    The range bounds are sampled once and embedded as literals, so a row's slice is deterministic
    across re-evaluations and task retries.
    """
    sort_cols = (skewed.digest, *map(named, order_by))
    sort_key = F.struct(*(col.alias(f"part_{i}") for i, col in enumerate(sort_cols)))
    sort_keys_df = df.filter(skewed.holds).select(sort_key.alias("place"))
    rows_per_slice = min(skewed.rows_per_slice, _MAX_SORTED_ROWS // _SLICES_PER_TASK)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    fraction = stride / rows_per_slice
    quantiles = F.filter(
        F.sort_array(F.collect_list("place")), lambda _, i: (i + 1) % stride == 0
    )
    bounds_json, n_bounds = (
        sort_keys_df.sample(fraction, seed=0)
        .agg(F.to_json(quantiles), F.size(quantiles))
        .first()
    )
    bounds = F.from_json(
        F.lit(bounds_json), ArrayType(sort_keys_df.schema["place"].dataType)
    )
    steps = F.lit(
        [1 << power for power in reversed(range(max(n_bounds, 1).bit_length()))]
    )

    def binary_search(key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) <= key, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return F.when(skewed.holds, F.transform(F.array(sort_key), binary_search)[0])


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
    sums: Mapping[str, Column] | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, using one shuffle regardless of group size.

    Args:
        keys: Grouping columns. If empty, rows are numbered across the whole table.
        order_by: Values to sort by, ascending. Negate a numeric value to sort it descending.
        output_col: Name of the new BIGINT column.
        sums: Additional output columns, each the sum of an expression over the whole group.
    """
    sums = sums or {}
    skewed = _find_skewed_groups(df, keys, at_most)
    if skewed is None:
        window = Window.partitionBy(*map(named, keys))
        row_number = (
            F.row_number().over(window.orderBy(*map(named, order_by))).cast("bigint")
        )
        totals = {name: F.sum(expr).over(window) for name, expr in sums.items()}
        return df.withColumns({output_col: row_number, **totals})

    sliced_df = df.withColumns(
        {"_group": _group_key(keys), "_slice": _slice_number(df, skewed, order_by)}
    )
    group_window = Window.partitionBy("_group")
    # Safe to broadcast: one row per slice of a skewed group, a small multiple of get_max_tasks().
    slice_stats_df = (
        sliced_df.filter(skewed.holds)
        .groupBy("_group", "_slice")
        .agg(
            F.count("*").alias("_size"),
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
        )
        .select(
            "_group",
            "_slice",
            (
                F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_size")
            ).alias("_before"),
            *(F.sum(name).over(group_window).alias(name) for name in sums),
        )
    )
    slice_window = Window.partitionBy(*map(named, keys), "_slice")
    slice_row_number = F.row_number().over(slice_window.orderBy(*map(named, order_by)))
    row_number = F.coalesce("_before", F.lit(0)) + slice_row_number
    totals = {
        name: F.coalesce(name, F.sum(expr).over(slice_window))
        for name, expr in sums.items()
    }
    joined_df = sliced_df.join(
        F.broadcast(slice_stats_df), ["_group", "_slice"], "left"
    )
    if (n_tasks := math.ceil(sum(skewed.sizes.values()) / _MAX_SORTED_ROWS)) > 1:
        # Spark would size tasks by compressed bytes and never exceed its shuffle partition count.
        n_tasks = max(n_tasks, limits.get_max_tasks(df.sparkSession))
        joined_df = joined_df.repartition(n_tasks, *map(named, keys), "_slice")
    numbered_df = joined_df.withColumns({output_col: row_number, **totals})
    return numbered_df.select(*map(quoted, df.columns), output_col, *sums)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    at_most: int | None = None,
) -> DataFrame:
    """Add group-level aggregates, such as ``F.max("x")``, to every row of each group."""
    skewed = _find_skewed_groups(df, keys, at_most)
    window = Window.partitionBy(*map(named, keys))
    window_cols = {name: agg.over(window) for name, agg in aggregates.items()}
    if skewed is None:
        return df.withColumns(window_cols)
    skewed_df = df.filter(skewed.holds).withColumn("_group", _group_key(keys))
    # Safe to broadcast: one row per skewed group, at most get_max_tasks().
    aggregates_df = skewed_df.groupBy("_group").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    joined_df = skewed_df.join(F.broadcast(aggregates_df), "_group").drop("_group")
    return df.filter(~skewed.holds).withColumns(window_cols).unionByName(joined_df)


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    skewed: _SkewedGroups,
    salt_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt one side's skewed keys and replicate the other side's matching rows for each salt."""
    n_salts = skewed.n_slices
    salt = F.pmod(F.xxhash64(*map(named, salt_by)), n_salts)
    return (
        skewed_df.withColumn(salt_col, salt),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )


def _variable_size_sql(expr: str, data_type: DataType, depth: int = 0) -> list[str]:
    """Return SQL terms for a value's variable-length size, excluding its fixed eight-byte slot."""
    if isinstance(data_type, StringType | BinaryType):
        return [f"coalesce(octet_length({expr}), 0)"]
    if isinstance(data_type, StructType):
        prefix = f"{expr}." if expr else ""
        fields = {prefix + quoted(field.name): field.dataType for field in data_type}
        nested_terms = (
            _variable_size_sql(path, field_type, depth)
            for path, field_type in fields.items()
        )
        return [str(8 * len(data_type)), *chain.from_iterable(nested_terms)]
    if not isinstance(data_type, ArrayType):
        return []
    terms = [f"8 * coalesce(array_size({expr}), 0)"]
    item = f"_item_{depth}"
    if nested_terms := _variable_size_sql(item, data_type.elementType, depth + 1):
        merge_sql = f"(_so_far, {item}) -> _so_far + {sum_sql(nested_terms)}"
        terms.append(f"coalesce(aggregate({expr}, 0L, {merge_sql}), 0)")
    return terms


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory broadcast size of a row of numbers, strings, arrays and structs."""
    return F.expr(sum_sql([str(_ROW_OVERHEAD_BYTES), *_variable_size_sql("", schema)]))


def measure_table_bytes(df: DataFrame) -> int:
    """Sum ``estimate_row_bytes`` over a table by running a job, rather than using file sizes."""
    return df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    at_most: int | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    The lookup is broadcast if its measured ``lookup_bytes`` is within the broadcast limit.
    Otherwise both sides are shuffled, and skewed keys are salted with a hash of the ``salt_by``
    columns. Join keys must have the same types on both sides, and ``how`` must be "inner" or
    "left". If each lookup partition fits in a task's memory, set ``hashed`` to use a shuffle hash
    join and avoid the sort.
    """
    if lookup_bytes is not None and lookup_bytes <= limits.broadcast_bytes(
        df.sparkSession
    ):
        return df.join(F.broadcast(lookup_df), list(keys), how)

    def shuffle_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return left.join(right.hint("shuffle_hash") if hashed else right, list(on), how)

    unsalted_df = shuffle_join(df, lookup_df, keys)
    skewed = _find_skewed_groups(df, keys, at_most)
    if skewed is None:
        return unsalted_df
    salt_col = unique_column_name(unsalted_df, "_salt")
    return shuffle_join(
        *_salt_join_sides(df, lookup_df, skewed, salt_by, salt_col), [*keys, salt_col]
    ).drop(salt_col)


@dataclass(frozen=True)
class JoinSide:
    """One side of a many-to-many join, with the columns that distinguish rows sharing a key."""

    rows: DataFrame
    spread_by: Sequence[str]
    at_most: int | None = None


def skew_join(left: JoinSide, right: JoinSide, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames, salting skewed keys on either side."""
    left_df = left.rows
    right_df = right.rows
    salt_cols = []
    if skewed := _find_skewed_groups(left.rows, keys, left.at_most):
        left_df, right_df = _salt_join_sides(
            left_df, right_df, skewed, left.spread_by, "_left_salt"
        )
        salt_cols.append("_left_salt")
    if skewed := _find_skewed_groups(right.rows, keys, right.at_most):
        right_df, left_df = _salt_join_sides(
            right_df, left_df, skewed, right.spread_by, "_right_salt"
        )
        salt_cols.append("_right_salt")
    return left_df.join(right_df, [*keys, *salt_cols]).drop(*salt_cols)


def repartition_small_scan(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a file scan across all cores if it has fewer partitions than there are cores.

    Intended for expensive per-row work on small, highly compressed files. Large inputs are
    returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.select(F.lit(0)).rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores, *map(named, keys))
