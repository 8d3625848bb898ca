import pytest
from pyspark.sql import functions as F

from curvefold.llm.frames import deduplicate_by_id, with_lookup, with_outputs_renamed
from tests.llm.support import by_id, table


@pytest.mark.parametrize(("step", "n_parts"), [(1, 1), (-1, 1), (1, 5)])
def test_deduplication_is_independent_of_row_order_and_partitioning(
    spark, step, n_parts
):
    rows = [(1, "same", source) for source in "bdca"] + [
        (1, "lesser", "z"),
        (None, "x", "z"),
    ]
    rows += [(2, None, "a"), (2, None, "b")]
    df = table(spark, rows[::step], "id INT, text STRING, source STRING", n_parts)
    result = deduplicate_by_id(
        df.withColumn("tags", F.create_map("source", "id")), "id", "text"
    )
    assert by_id(result) == {1: ("same", "d", {"d": 1}), 2: (None, "b", {"b": 2})}


def test_salted_lookup_preserves_columns_that_collide_with_internal_names(
    spark, large_table_plans
):
    schema = "id INT, key INT, value INT, _key INT, _salt INT"
    df = table(spark, [(i, 0, 1, 2, 3) for i in range(40)], schema)
    lookup_df = table(spark, [(i, i + 9) for i in range(20)], "key INT, value INT")
    result = with_lookup(df, F.col("key"), lookup_df, "found", "id")
    assert by_id(result) == dict.fromkeys(range(40), (0, 1, 2, 3, 9))


def test_operator_output_columns_can_be_renamed(spark):
    df = spark.range(1).selectExpr("'mine' AS Shard", "2 AS _shard")
    result = with_outputs_renamed(
        df, lambda x: x.selectExpr("*", "7 AS shard"), {"shard": "x"}
    )
    assert result.first().asDict() == {"Shard": "mine", "_shard": 2, "x": 7}
