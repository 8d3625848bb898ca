"""Jobs that ingest raw files and incremental deliveries into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.functions import fields
from curvefold.functions.columns import count_finite, finite, quoted
from curvefold.jobs import tables
from curvefold.jobs.tables import (
    CORE_FEATURES,
    FORMULATION,
    N_FOLDS,
    ROW_ID,
    TARGET,
    TIME,
)
from curvefold.operators.folds import FOLD
from curvefold.operators.profile import describe_expressions
from curvefold.plans.workspace import new_output_version, resolve_output_folder
from curvefold.sources import fold_files
from curvefold.sources.lines import LINE_KEYS, TextFiles, storable_names
from curvefold.sources.study_table import DELIVERY_ID, OUTCOME, StudyTable


def _load_source_files(spark: SparkSession, data_dir: str) -> TextFiles:
    return TextFiles(tables.read(spark, data_dir, "source_lines"))


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each source record's main columns and count its numeric, missing and text fields."""
    numeric_columns = [TIME, "mean_part_size", "encaps_rate", TARGET]
    body = _load_source_files(spark, data_dir).body([FORMULATION, *numeric_columns])
    parsed_df = body.records.select(
        *LINE_KEYS,
        body.integer(FORMULATION),
        *map(body.number, numeric_columns),
        "line_text"
    )
    field_types = F.col("kinds")
    type_counts = {
        "n_numbers": F.length(field_types)
        - fields.count_kinds(field_types, "missing", "text"),
        "n_missing": fields.count_kinds(field_types, "missing"),
        "n_text": fields.count_kinds(field_types, "text"),
    }
    return (
        parsed_df.withColumn("kinds", fields.kinds(F.col("line_text")))
        .withColumns(type_counts)
        .drop("line_text", "kinds")
    )


def assign_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's schema, taking the first column as group and the last as target."""
    return _load_source_files(spark, data_dir).infer_schemas()


def validate_source_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid source lines to a quarantine table, each with its rejection reason."""
    with new_output_version(spark, output, "validate_source_lines") as folder:
        return folder.write_table(
            "quarantine",
            _load_source_files(spark, data_dir).rejected(FORMULATION, TARGET),
        )


def load_and_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load source files into one typed table, quarantine invalid lines and profile each column."""
    files = _load_source_files(spark, data_dir)
    columns = {
        name: quoted(stored_name)
        for name, stored_name in storable_names(files.column_names).items()
    }
    with new_output_version(spark, output, "load_and_profile") as folder:
        valid_df = files.load(FORMULATION, TARGET, folder)
        return folder.write_table("profile", describe_expressions(valid_df, columns))


def read_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the reduced held-out fold files by column name, in numeric fold order."""
    files = fold_files.select_held_out_files(
        tables.read(spark, data_dir, "fold_lines"), fold_files.REDUCED
    )
    columns = [*CORE_FEATURES, TARGET]
    return fold_files.union_folds(files, columns).select(
        *LINE_KEYS, FOLD, "row_no", *columns
    )


def restore_fold_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reduced fold files to the full-width files to recover formulation and time."""
    return fold_files.restore_groups(
        tables.read(spark, data_dir, "fold_lines"), FORMULATION, TIME, TARGET
    )


def audit_fold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored folds for completeness, full/reduced consistency and formulation leakage."""
    audit_df = fold_files.audit_folds(
        tables.read(spark, data_dir, "fold_lines"), FORMULATION, N_FOLDS
    )
    return audit_df.withColumnRenamed("n_groups", "n_formulations")


def merge_incoming_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered measurements and corrections into the study table, and return its rows.

    The first run clones release_points into ``output``; later runs merge into the existing table.
    """
    table = StudyTable(resolve_output_folder(spark, output, "study_table"), ROW_ID)
    if not table.folder.has_version():
        table.clone(tables.table_path(spark, data_dir, "release_points"))
    merged_df = table.merge(tables.read(spark, data_dir, "incoming_points"))
    features = tables.wide_roles(merged_df.drop(DELIVERY_ID, OUTCOME)).features
    return merged_df.select(
        ROW_ID,
        OUTCOME,
        DELIVERY_ID,
        FORMULATION,
        finite(TIME),
        finite(TARGET),
        count_finite(features).alias("n_finite"),
    )
