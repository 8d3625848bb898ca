"""Tests that training and test sets are written without sorting their rows."""

from pyspark.sql import functions as F

from curvefold.operators.folds import assign_folds
from curvefold.plans import limits
from curvefold.sources import text_sets
from tests.support import to_sorted_pandas, get_physical_plan, session_settings
from tests.test_trees import ROLES, make_skewed_curves


def get_last_physical_plan(spark) -> str:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    return status_store.executionsList().last().physicalPlanDescription()


def test_writes_split_without_sort(plain_spark, folder):
    df = make_skewed_curves(plain_spark, "t").withColumn(
        "side", F.expr("if(fold_no = 1, 'test', 'train')")
    )
    text_sets.write_split(df, ROLES, folder)
    assert "WriteFiles" in get_last_physical_plan(
        plain_spark
    ) and "Sort" not in get_last_physical_plan(plain_spark)
    stored_df = text_sets.read_datasets(folder)
    assert to_sorted_pandas(stored_df, "id").equals(
        to_sorted_pandas(df.select(*stored_df.columns), "id")
    )


def test_uses_shuffled_hash_join_when_fold_assignment_exceeds_broadcast_limit(
    spark, large_table_plans
):
    df = make_skewed_curves(spark, "t").drop("fold_no")
    folds = assign_folds(df, ROLES, 3)
    with session_settings(spark, {limits.BROADCAST_BYTES_KEY: str(folds.n_bytes // 2)}):
        joined_df = folds.attach(df)
    assert "ShuffledHashJoin" in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" not in get_physical_plan(joined_df)
    expected_df = df.join(folds.assignment, "batch").select(*joined_df.columns)
    assert to_sorted_pandas(joined_df, "id").equals(to_sorted_pandas(expected_df, "id"))


def test_writes_fold_pairs_without_sort(plain_spark, folder):
    text_sets.write_folds(
        make_skewed_curves(plain_spark, "t"), ROLES, folder, pairs=True
    )
    assert "WriteFiles" in get_last_physical_plan(
        plain_spark
    ) and "Sort" not in get_last_physical_plan(plain_spark)
    row_counts = text_sets.read_datasets(folder).groupBy("side").count()
    assert dict(row_counts.collect()) == {"train": 3000, "test": 1500}
