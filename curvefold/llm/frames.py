"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from curvefold.functions.columns import named, unique_column_name
from curvefold.llm.ragged import text_slices
from curvefold.plans import limits
from curvefold.plans.skew import lookup_join, measure_table_bytes
from curvefold.plans.workspace import ship_package


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and add its fields as columns."""
    temp_column = unique_column_name(df, "_fields")
    fields = {name: F.col(temp_column)[name] for name in field_names}
    return df.withColumn(temp_column, struct).withColumns(fields).drop(temp_column)


def with_outputs_renamed(
    df: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    renames: Mapping[str, str],
) -> DataFrame:
    """Apply an operator and rename its output columns so they do not overwrite input columns."""
    temp_names = {
        name: unique_column_name(df, f"_{name}")
        for name in df.columns
        if name.lower() in renames
    }
    result = operator(df.withColumnsRenamed(temp_names)).withColumnsRenamed(
        dict(renames)
    )
    return result.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def with_computed_columns(
    df: DataFrame,
    source: str | Column,
    compute: Callable[[pa.Array], Sequence],
    ddl: str,
    slice_batch: Callable[[pa.Array], Iterable[slice]] = text_slices,
) -> DataFrame:
    """Add the columns in ``ddl`` by applying ``compute`` to bounded slices of ``source``.

    Only the source column is sent to Python, and no shuffle is needed.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_batch(batch):
                columns = zip(compute(batch[chunk]), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic, or Catalyst would inline it into later filters and run it twice.
    return with_struct_fields(
        df, compute_udf.asNondeterministic()(named(source)), schema.names
    )


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    output_column: str,
    salt_by: str | Column,
) -> DataFrame:
    """Left join a materialised (key, value) table, adding the value or null as ``output_column``.

    The table is broadcast if its measured size is small. Otherwise hot keys are salted by
    ``salt_by``.
    """
    join_key = unique_column_name(df, "_key")
    renamed = lookup.select(
        F.col("key").alias(join_key), F.col("value").alias(output_column)
    )
    keyed = df.withColumn(join_key, key)
    joined = lookup_join(
        keyed, renamed, [join_key], [salt_by], "left", measure_table_bytes(lookup)
    )
    return joined.drop(join_key)


def exclude_ids(df: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Anti join against a materialised table of ids, broadcasting it if it is small."""
    can_broadcast = measure_table_bytes(ids) <= limits.broadcast_bytes(df.sparkSession)
    join_key = unique_column_name(df, "_unwanted")
    excluded_ids = (F.broadcast(ids) if can_broadcast else ids).toDF(join_key)
    return df.join(excluded_ids, named(id_column) == F.col(join_key), "left_anti")


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest content for each id.

    Ties are broken by the greatest value of the remaining columns, cast to a string. Ids are
    usually unique, so a pass over just the ids checks that first to avoid shuffling full rows.
    """
    identifier = named(id_column)
    non_null_df = df.where(identifier.isNotNull())
    if non_null_df.groupBy(identifier.alias("id")).count().where("count > 1").isEmpty():
        return non_null_df
    row_struct = F.struct(*map(named, df.columns))
    tiebreaker = F.struct(*map(named, df.drop(named(content_column)).columns)).cast(
        "string"
    )
    max_row = F.max_by(row_struct, F.struct(named(content_column), tiebreaker)).alias(
        "row"
    )
    return non_null_df.groupBy(identifier.alias("id")).agg(max_row).select("row.*")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    terms: Mapping[str, Column],
    max_group_rows: int,
) -> DataFrame:
    """Add the running sum of each term within its group, ordered by ``position``.

    ``position`` must be the row number within the group, and no group may exceed
    ``max_group_rows``. If that is too many rows for one task, groups are summed in slices, and each
    slice is offset by the total of the preceding slices.
    """
    df, slice_rows = df.withColumns(dict(terms)), limits.get_slice_rows(df.sparkSession)
    window = Window.orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if max_group_rows <= slice_rows:
        return df.withColumns(
            {x: F.sum(x).over(window.partitionBy(*keys)) for x in terms}
        )
    sliced = df.withColumn("_slice", F.expr(f"{position} DIV {slice_rows}"))
    slice_keys = [*keys, "_slice"]
    totals = sliced.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in terms)
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = F.struct(
        *((F.sum(name).over(slice_window) - F.col(name)).alias(name) for name in terms)
    )
    sums = {
        x: F.col("_before")[x] + F.sum(x).over(window.partitionBy(*slice_keys))
        for x in terms
    }
    joined = sliced.join(
        totals.select(*slice_keys, offsets.alias("_before")), slice_keys
    )
    return joined.withColumns(sums).drop("_slice", "_before")
