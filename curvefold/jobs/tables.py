"""Table schemas, column roles and loaders for a drug-release study.

A *formulation* is one recipe of polymer particles. Each has one release curve: the percentage of
the drug released, ``q_perc``, over ``time_days``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.models.model import Model
from curvefold.operators.folds import FOLD, TEST, TRAIN, FoldAssignment, assign_folds
from curvefold.operators.importance import MODELS_SCHEMA, VARIABLES_SCHEMA
from curvefold.roles import Roles
from curvefold.sources.folders import Folder
from curvefold.sources.model_store import load_models_from_tables

ROW_ID = "row_id"
FORMULATION = "formulation_no"
TIME = "time_days"
TARGET = "q_perc"

# Core features, in the order used by saved models and stored attributions.
CORE_FEATURE_TYPES = {
    "time_days": "DOUBLE",
    "prod_method": "BIGINT",
    "mean_part_size": "DOUBLE",
    "encaps_rate": "DOUBLE",
    "hyper_wiener_index": "BIGINT",
    "polymer_conc": "DOUBLE",
    "pva_conc_inner_phase": "DOUBLE",
    "inner_phase_volume": "DOUBLE",
    "polymer_mw": "BIGINT",
    "diss_add_conc": "DOUBLE",
    "diss_ph": "DOUBLE",
    "pva_mw": "BIGINT",
    "polymer_visc": "DOUBLE",
    "polymer_to_plasticizer": "DOUBLE",
    "pva_conc_outer_phase": "DOUBLE",
    "s_no": "BIGINT",
    "ph_1_logd": "DOUBLE",
    "dreiding_energy": "DOUBLE",
    "ph_0_logd": "DOUBLE",
    "fused_aliphatic_ring_count": "BIGINT",
    "c_no": "BIGINT",
}
CORE_FEATURES = tuple(CORE_FEATURE_TYPES)
CORE_ROLES = Roles((ROW_ID,), FORMULATION, CORE_FEATURES, TARGET, TIME)

# ID of the saved model used for scoring.
LEADER_ID = "ensemble_best"

# Study defaults: fold counts, the maximum acceptable RMSE (in percent released), the score that a
# feature must exceed to be selected, and the features that are always included.
N_FOLDS, N_TRAINING_FOLDS = 10, 7
RMSE_LIMIT = 15.0
SELECTION_THRESHOLD = 0.01
FORCED_FEATURES = ("diss_ph", "time_days")
SEED = 1

# Model explanation settings: the example row, and pairs of features that may interact.
EXAMPLE_ROW_NO = 10
DEPENDENCE_PAIRS = (
    ("mean_part_size", "polymer_visc"),
    ("prod_method", "mean_part_size"),
)

_CORE_COLUMNS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in CORE_FEATURE_TYPES.items()
)
_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"

# The measurement table, release_points, is omitted because its schema is inferred from its files.
SCHEMAS = {
    "incoming_points": f"delivery_id BIGINT, row_id BIGINT, formulation_no BIGINT, "
    f"{_CORE_COLUMNS_DDL}, q_perc DOUBLE, measured_at TIMESTAMP, sent_at TIMESTAMP, lab_note STRING",
    "source_lines": _LINES_SCHEMA,
    "fold_lines": _LINES_SCHEMA,
    "stored_attributions": "row_id BIGINT, base_value DOUBLE, contributions ARRAY<DOUBLE>",
    "search_trials": (
        "run_id BIGINT, trial_no INT, random_state BIGINT, rmse DOUBLE, finished_at TIMESTAMP"
    ),
    "search_models": MODELS_SCHEMA,
    "model_variables": VARIABLES_SCHEMA,
    "saved_models": "model_id STRING, family STRING, intercept DOUBLE",
    "saved_terms": "model_id STRING, term STRING, coefficient DOUBLE, fill_value DOUBLE",
    "saved_nodes": "model_id STRING, tree_no INT, node_no INT, feature STRING, node_value DOUBLE, "
    "missing_left BOOLEAN, gain DOUBLE",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table, which is a single Parquet file or a directory of them."""
    return (Folder(spark, str(data_dir)) / f"{name}.parquet").literal_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a study table by name, applying its schema if one is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(spark, data_dir, name))


def wide_roles(points: DataFrame) -> Roles:
    """Return the column roles for the measurement table, using all of its features."""
    return Roles.by_position(
        points.drop(FOLD).columns, [ROW_ID], FORMULATION, TARGET, TIME
    )


def load_core_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all measurements with only the core features."""
    schema = (
        f"{ROW_ID} BIGINT, {FORMULATION} BIGINT, {_CORE_COLUMNS_DDL}, {TARGET} DOUBLE"
    )
    return spark.read.schema(schema).parquet(
        table_path(spark, data_dir, "release_points")
    )


def load_usable_points(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    """Load measurements that have a formulation, time and target, with all features if ``wide``."""
    return CORE_ROLES.usable(
        read(spark, data_dir, "release_points")
        if wide
        else load_core_points(spark, data_dir)
    )


def load_points_with_folds(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> tuple[DataFrame, FoldAssignment]:
    """Return the usable measurements with a fold_no column, along with the fold assignment."""
    points = load_usable_points(spark, data_dir, wide)
    folds = assign_folds(points, CORE_ROLES, N_FOLDS)
    return folds.attach(points), folds


def holdout_split_column() -> Column:
    """Return a 70/30 split column: 'train' for the first seven folds and 'test' for the rest."""
    return F.when(F.col(FOLD) <= N_TRAINING_FOLDS, TRAIN).otherwise(TEST)


def saved_models(spark: SparkSession, data_dir: str) -> dict[str, Model]:
    """Load the models previously trained on the core features, keyed by model ID."""
    model_tables = (
        read(spark, data_dir, name)
        for name in ("saved_models", "saved_terms", "saved_nodes")
    )
    return load_models_from_tables(*model_tables, CORE_FEATURES)


def load_saved_leader(spark: SparkSession, data_dir: str) -> Model:
    """Load the saved model used for scoring, including its base models."""
    models = saved_models(spark, data_dir)
    if LEADER_ID not in models:
        raise ValueError(f"saved_models has no model {LEADER_ID!r}")
    return models[LEADER_ID]
