"""Read and audit archived cross-validation fold files from earlier studies.

File paths have the form ``<batch>/<folder>/<name>``. One folder holds *full* files, with all
features, the target and the group. The other holds *reduced* files: the same rows in the same
order, with only the selected features and the target. Only the held-out set of each fold is read,
since the training sets duplicate those rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.operators.folds import FOLD
from curvefold.plans.skew import number_rows, with_group_totals
from curvefold.plans.workspace import checkpointed
from curvefold.sources.lines import LINE_KEYS, TextFiles

# Archive folder names, and a pattern that captures a held-out file's batch, folder and fold.
FULL, REDUCED = "10cv_orig", "10cv_FS"
HELD_OUT_FILE_PATTERN = rf"\A([^/]*)/({FULL}|{REDUCED})/t-[^/]*_no([0-9]{{1,9}})\.txt\z"


def select_held_out_files(lines_df: DataFrame, folder: str | None = None) -> TextFiles:
    """Select the held-out files of one or both folders, adding batch, folder and fold_no."""
    held_out_df = lines_df.filter(F.col("file_name").rlike(HELD_OUT_FILE_PATTERN))
    if folder:
        held_out_df = held_out_df.filter(F.col("file_name").contains(f"/{folder}/"))
    batch_col, folder_col, fold_col = (
        F.regexp_extract("file_name", HELD_OUT_FILE_PATTERN, i) for i in (1, 2, 3)
    )
    return TextFiles(
        held_out_df.withColumns(
            {"batch": batch_col, "folder": folder_col, FOLD: fold_col.try_cast("int")}
        )
    )


def union_folds(files: TextFiles, columns: Sequence[str]) -> DataFrame:
    """Union the files' records by column name and add a gapless row_no in numeric fold order."""
    body = files.body(columns)
    records_df = checkpointed(
        body.typed(body.records, dict(zip(columns, columns)), keep=[*LINE_KEYS, FOLD])
    )
    return number_rows(records_df, [], [FOLD, *LINE_KEYS], "row_no")


def restore_groups(
    lines_df: DataFrame, group: str, time: str, target: str
) -> DataFrame:
    """Join reduced records to full records by row position to recover their group and time.

    Ragged lines count toward the position; blank lines do not. ``aligned`` flags whether the two
    records have the same target, which is the only evidence that they are the same measurement.
    """
    body = select_held_out_files(lines_df).body([group, time, target])
    value_cols = [body.integer(group), body.number(time), body.number(target)]
    parsed_df = checkpointed(
        body.lines.select(*LINE_KEYS, "batch", "folder", FOLD, "is_record", *value_cols)
    )
    records_df = number_rows(
        parsed_df, ["batch", FOLD, "folder"], LINE_KEYS, "row_no"
    ).filter("is_record")
    join_keys = ["batch", FOLD, "row_no"]
    reduced_df = records_df.filter(F.col("folder") == REDUCED).select(
        *join_keys, *LINE_KEYS, target
    )
    full_df = records_df.filter(F.col("folder") == FULL).select(
        *join_keys, group, time, F.col(target).alias("full_target")
    )
    is_aligned = F.coalesce(F.col(target) == F.col("full_target"), F.lit(False))
    return reduced_df.join(full_df, join_keys, "left").select(
        *LINE_KEYS, FOLD, "row_no", target, group, time, is_aligned.alias("aligned")
    )


def audit_folds(lines_df: DataFrame, group: str, n_folds: int) -> DataFrame:
    """Check each batch's folds for missing files, row count mismatches, ragged lines and leakage.

    A group has leaked if it also appears under another fold number, in any batch.
    """
    files = select_held_out_files(lines_df)
    body = files.body([group])
    is_record = F.col("is_record")
    is_full = F.col("folder") == FULL
    counts_df = checkpointed(
        body.lines.groupBy(
            "batch",
            FOLD,
            F.when(is_record & is_full, body.integer(group)).alias("group"),
        ).agg(
            F.count_if(is_record & is_full).alias("n_full"),
            F.count_if(is_record & ~is_full).alias("n_reduced"),
            F.count_if(~is_record).alias("n_ragged"),
        )
    )
    fold_ranges_df = with_group_totals(
        counts_df, ["group"], {"first_fold": F.min(FOLD), "last_fold": F.max(FOLD)}
    )
    expected_folds = F.array_union(F.sequence(F.lit(1), F.lit(n_folds)), F.array(FOLD))
    expected_folds_df = (
        files.lines.select("batch", FOLD)
        .distinct()
        .select("batch", F.explode(expected_folds).alias(FOLD))
    )
    leaked_group = F.when(F.col("first_fold") != F.col("last_fold"), F.col("group"))
    return (
        fold_ranges_df.unionByName(expected_folds_df, allowMissingColumns=True)
        .groupBy("batch", FOLD)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_full", "n_reduced", "n_ragged")
            ),
            F.count("group").alias("n_groups"),
            F.count(leaked_group).alias("n_leaked"),
        )
        .withColumn(
            "sound",
            F.expr(
                "n_full > 0 AND n_full = n_reduced AND n_ragged = 0 AND n_leaked = 0"
            ),
        )
    )
