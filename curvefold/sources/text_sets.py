"""Read and write training and test datasets as TSV files for tools outside Spark.

Every file has a header, missing values are written as empty fields, and labels and doubles
round-trip unchanged. Text is dozens of times larger than its Parquet source, so files are gzipped.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StructType

from curvefold.functions.columns import finite_sql, quoted
from curvefold.operators.folds import FOLD, SIDE, explode_train_test
from curvefold.plans.concurrency import run_concurrently
from curvefold.plans.settings import (
    MAX_OPEN_FILES_KEY,
    SCAN_BATCH_ROWS_KEY,
    recommended,
)
from curvefold.roles import Roles
from curvefold.sources.folders import Folder

# The two feature sets for which folds are stored: all features, and only the selected ones.
FULL, REDUCED = "full", "reduced"

# Session config key. Accepts any Spark CSV codec, or "none" for tools that need uncompressed files.
COMPRESSION_KEY = "spark.curvefold.textCompression"

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SCHEMA_FILE = "_schema.json"

# Cap the file size because gzip files are not splittable.
_CELLS_PER_FILE = 30_000_000


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed TSV files with a header. Omitting the schema adds an inference pass."""
    return spark.read.csv(
        path, schema, inferSchema=schema is None, mode="FAILFAST", **_TSV_OPTIONS
    )


def write_datasets(
    rows: DataFrame, roles: Roles, folder: Folder, partition_by: Sequence[str]
) -> None:
    """Write keys, group, features and target as partitioned TSV files, along with the schema."""
    float_columns = {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    select_exprs = [
        (
            f"{finite_sql(quoted(name))} AS {quoted(name)}"
            if name in float_columns
            else quoted(name)
        )
        for name in roles.table_columns
    ]
    output_df = rows.selectExpr(*select_exprs, *partition_by)
    spark = rows.sparkSession
    codec = spark.conf.get(COMPRESSION_KEY, "gzip")
    writer = output_df.write.option(
        "maxRecordsPerFile", _CELLS_PER_FILE // len(select_exprs)
    )
    # Keeping one file open per output partition avoids sorting and spilling the wide rows.
    with recommended(spark, MAX_OPEN_FILES_KEY), recommended(
        spark, SCAN_BATCH_ROWS_KEY
    ):
        writer.partitionBy(*partition_by).csv(
            folder.path, compression=codec, **_TSV_OPTIONS
        )
    folder.write_json(_SCHEMA_FILE, output_df.schema.jsonValue())


def read_datasets(folder: Folder) -> DataFrame:
    """Read the output of ``write_datasets``. Filters on partition columns prune the files read."""
    schema = StructType.fromJson(folder.read_json(_SCHEMA_FILE))
    return read_delimited(folder.spark, folder.literal_path, schema)


def list_latest_datasets(output_folder: Folder) -> Iterator[Folder]:
    """List the folder of each TSV dataset in a job's latest committed version, for external tools.

    Earlier versions are retained, so these tools must not read all of ``output_folder``.
    """

    def walk(folder: Folder, in_dataset: bool) -> Iterator[Folder]:
        in_dataset = in_dataset or (folder / _SCHEMA_FILE).exists()
        subfolders = folder.subfolders()
        if in_dataset and not subfolders:
            yield folder
        for subfolder in subfolders:
            yield from walk(subfolder, in_dataset)

    return walk(output_folder.latest_version(), False)


def write_split(rows: DataFrame, roles: Roles, folder: Folder) -> None:
    """Write a train/test split to the partitions ``side=train`` and ``side=test``."""
    write_datasets(rows, roles, folder, [SIDE])


def write_folds(
    rows: DataFrame, roles: Roles, folder: Folder, pairs: bool = False
) -> None:
    """Write rows partitioned by fold; a fold's training set is the other folds' files.

    With ``pairs``, write separate training and test folders for every fold instead, for tools that
    expect them. This multiplies the output size by the number of folds.
    """
    if pairs:
        n_folds = rows.agg({FOLD: "max"}).first()[0] or 1
        write_datasets(explode_train_test(rows, n_folds), roles, folder, [FOLD, SIDE])
    else:
        write_datasets(rows, roles, folder, [FOLD])


def write_folds_per_feature_set(
    rows: DataFrame,
    feature_sets: Mapping[str, Roles],
    folder: Folder,
    pairs: bool = False,
) -> None:
    """Run ``write_folds`` concurrently for each feature set, into a subfolder named after it."""
    write_tasks = (
        partial(write_folds, rows, roles, folder / name, pairs)
        for name, roles in feature_sets.items()
    )
    run_concurrently(folder.spark, write_tasks)
