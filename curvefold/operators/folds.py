"""Group k-fold assignment that balances row counts and never splits a group.

Uses Graham's longest-processing-time (LPT) rule: groups are assigned, largest first, to the fold
with the fewest rows so far. The rule is sequential, but it depends only on group sizes, and N rows
allow fewer than sqrt(2N) distinct sizes. The driver therefore plans the allocation for each size
from the size histogram alone, and Spark applies that plan to the groups.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import named
from curvefold.plans import limits
from curvefold.plans.bounded import create_local_table
from curvefold.plans.skew import lookup_join, number_rows, estimate_row_bytes
from curvefold.plans.workspace import checkpointed
from curvefold.roles import Roles
from curvefold.sources.folders import Folder

FOLD, SIDE = "fold_no", "side"
TRAIN, TEST = "train", "test"

_ALLOCATION_BYTES = 48


class FoldAllocation(NamedTuple):
    """Round-robin allocation of equal-sized groups to ``folds``, from 1-based position ``first``."""

    first: int
    folds: list[int]


def plan_fold_allocations(
    groups_by_size: Mapping[int, int], n_folds: int
) -> dict[int, list[FoldAllocation]]:
    """Express the LPT rule as at most ``n_folds`` round-robin allocations per group size.

    Dividing each fold's load by the current group size gives an integer level and a remainder. The
    folds at the lowest level receive groups round-robin, ordered by remainder and fold number,
    until they reach the next fold's level. That fold then joins the rotation.
    """
    loads = dict.fromkeys(range(1, n_folds + 1), 0)
    plan: dict[int, list[FoldAllocation]] = {}
    for size, n_groups in sorted(groups_by_size.items(), reverse=True):
        plan[size], n_assigned = [], 0
        while n_assigned < n_groups:
            min_level, *higher_levels = sorted(
                {load // size for load in loads.values()}
            )
            fold_order = sorted(
                (fold for fold, load in loads.items() if load // size == min_level),
                key=loads.get,
            )
            n_to_assign = n_groups - n_assigned
            if higher_levels:
                n_to_assign = min(
                    n_to_assign, (higher_levels[0] - min_level) * len(fold_order)
                )
            for offset, fold in enumerate(fold_order):
                loads[fold] += size * len(range(offset, n_to_assign, len(fold_order)))
            plan[size].append(FoldAllocation(n_assigned + 1, fold_order))
            n_assigned += n_to_assign
    return plan


@dataclass(frozen=True)
class FoldAssignment:
    """An assignment of groups to folds.

    Attributes:
        assignment: One row per group, with the group column, n_rows and a 1-based fold_no.
        n_bytes: The estimated size of the assignment, which determines whether it is broadcast.
    """

    assignment: DataFrame
    roles: Roles
    n_folds: int
    n_rows: int
    largest_group: int
    n_bytes: int

    def attach(self, df: DataFrame) -> DataFrame:
        """Add fold_no to the rows of the assigned groups."""
        spark = df.sparkSession
        lookup_df = self.assignment.select(named(self.roles.group), FOLD)
        partition_bytes = self.n_bytes / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return lookup_join(
            df,
            lookup_df,
            [self.roles.group],
            self.roles.keys,
            lookup_bytes=self.n_bytes,
            at_most=self.largest_group,
            hashed=partition_bytes <= limits.broadcast_bytes(spark),
        )


def assign_folds(df: DataFrame, roles: Roles, n_folds: int = 10) -> FoldAssignment:
    """Assign every group to a fold, breaking size ties by group key and load ties by fold number.

    Raises:
        ValueError: There are fewer groups than folds, or a row has a null group.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    group_col = named(roles.group)
    sizes_df = checkpointed(df.groupBy(group_col).agg(F.count("*").alias("n_rows")))
    histogram = (
        sizes_df.groupBy("n_rows")
        .agg(
            F.count("*").alias("n_groups"),
            F.bool_or(group_col.isNull()).alias("has_null"),
            F.sum(estimate_row_bytes(sizes_df.schema)).alias("n_bytes"),
        )
        .collect()
    )
    if any(entry.has_null for entry in histogram):
        raise ValueError(f"Rows without a {roles.group} cannot be put into a fold")
    groups_by_size = {entry.n_rows: entry.n_groups for entry in histogram}
    if (n_groups := sum(groups_by_size.values())) < n_folds:
        raise ValueError(
            f"{n_folds} folds need at least as many values of {roles.group}, "
            f"but there are {n_groups}"
        )

    plan = plan_fold_allocations(groups_by_size, n_folds)
    schema = "n_rows BIGINT, _deals ARRAY<STRUCT<first: BIGINT, folds: ARRAY<INT>>>"
    plan_df = create_local_table(df.sparkSession, plan.items(), schema)
    plan_bytes = sum(map(len, plan.values())) * (_ALLOCATION_BYTES + 4 * n_folds)
    max_groups_per_size = max(groups_by_size.values())
    numbered_df = number_rows(
        sizes_df, ["n_rows"], [group_col], "_place", at_most=max_groups_per_size
    )
    joined_df = lookup_join(
        numbered_df,
        plan_df,
        ["n_rows"],
        ["_place"],
        lookup_bytes=plan_bytes,
        at_most=max_groups_per_size,
    )
    allocation_col = F.expr(
        "element_at(filter(_deals, deal -> deal.first <= _place), -1)"
    )
    fold_col = F.expr("_deal.folds[int((_place - _deal.first) % size(_deal.folds))]")
    return FoldAssignment(
        assignment=checkpointed(
            joined_df.withColumn("_deal", allocation_col).select(
                group_col, "n_rows", fold_col.alias(FOLD)
            )
        ),
        roles=roles,
        n_folds=n_folds,
        n_rows=sum(size * count for size, count in groups_by_size.items()),
        largest_group=max(groups_by_size),
        n_bytes=sum(entry.n_bytes for entry in histogram),
    )


def load_or_assign_folds(
    df: DataFrame, roles: Roles, n_folds: int, folder: Folder
) -> FoldAssignment:
    """Load the fold assignment from ``folder``, computing and saving it first if none exists."""
    if not folder.has_version():
        folds = assign_folds(df, roles, n_folds)
        metadata = {
            name: getattr(folds, name)
            for name in ("n_folds", "n_rows", "largest_group", "n_bytes")
        }
        with folder.new_version(metadata) as version:
            version.write_table("assignment", folds.assignment)
    version = folder.latest_version()
    folds = FoldAssignment(
        version.read_table("assignment"), roles, **version.commit_note()
    )
    if (folds.n_folds, folds.n_rows) != (n_folds, df.count()):
        raise ValueError(
            f"{folder.path} holds {folds.n_folds} folds of {folds.n_rows} rows, which are not these"
        )
    return folds


def split_by_fold(
    df: DataFrame, fold_no: int, column: str = FOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test DataFrames for a fold."""
    return df.filter(F.col(column) != fold_no), df.filter(F.col(column) == fold_no)


def explode_train_test(df: DataFrame, n_folds: int) -> DataFrame:
    """Replicate each row once per fold, with side 'test' in its own fold and 'train' in the others.

    To compute split statistics, aggregate by fold first and apply this to the small result.
    """
    exploded_df = df.withColumn(
        "_fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds)))
    )
    side_col = F.when(F.col(FOLD) == F.col("_fold"), TEST).otherwise(TRAIN)
    return exploded_df.withColumns({SIDE: side_col, FOLD: F.col("_fold")}).drop("_fold")


def describe_fold_splits(df: DataFrame, folds: FoldAssignment) -> DataFrame:
    """Compute the size, target mean and sample standard deviation of each train and test split."""
    target_col = named(folds.roles.target)
    target_stats_df = (
        folds.attach(df)
        .groupBy(FOLD)
        .agg(
            F.struct(
                F.count("*").alias("n"),
                F.avg(target_col).alias("mean"),
                F.var_pop(target_col).alias("variance"),
            ).alias("part"),
            F.min(target_col).alias("low"),
            F.max(target_col).alias("high"),
        )
    )
    group_stats_df = folds.assignment.groupBy(FOLD).agg(
        F.count("*").alias("n_groups"), F.max("n_rows").alias("largest")
    )
    split_stats_df = (
        explode_train_test(target_stats_df.join(group_stats_df, FOLD), folds.n_folds)
        .groupBy(FOLD, SIDE)
        .agg(
            F.sum("part.n").alias("n_rows"),
            F.sum("n_groups").alias("n_groups"),
            F.max("largest").alias("largest_group"),
            F.expr("sum(part.n * part.mean) / sum(part.n)").alias("target_mean"),
            (F.max("high") > F.min("low")).alias("varies"),
            F.collect_list("part").alias("parts"),
        )
    )
    sum_squares_sql = (
        "aggregate(parts, 0D, "
        "(sum, part) -> sum + part.n * (part.variance + pow(part.mean - target_mean, 2)))"
    )
    std_col = F.expr(
        f"CASE WHEN varies THEN sqrt({sum_squares_sql} / (n_rows - 1)) WHEN n_rows > 1 THEN 0D END"
    )
    return split_stats_df.withColumn("target_std", std_col).drop("varies", "parts")
