"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The SQL computes each result as directly as possible and is not optimized for scale.
"""

from curvefold.jobs.tables import CORE_FEATURES


def finite(value: str) -> str:
    """Return SQL that casts an expression to DOUBLE, mapping NaN and infinity to null."""
    return f"CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END"


def zero_if_missing(value: str) -> str:
    """Return SQL that casts an expression to DOUBLE, mapping null, NaN and infinity to 0."""
    return f"coalesce({finite(value)}, 0)"


def stddev_sql(value: str) -> str:
    """Return SQL for the sample standard deviation, which is exactly 0 if all values are equal."""
    return (
        f"CASE WHEN min({value}) < max({value}) THEN stddev_samp({value}) WHEN count({value}) > 1 "
        "THEN 0 END"
    )


CORE_NAMES = repr(list(CORE_FEATURES))
CORE_VALUES = f"[{', '.join(map(finite, CORE_FEATURES))}]"

MSE = "avg((prediction - q_perc) ** 2)"
RMSE = f"sqrt({MSE})"
MAE = "avg(abs(prediction - q_perc))"
BIAS = "avg(prediction - q_perc)"
R2 = f"CASE WHEN min(q_perc) < max(q_perc) THEN 1 - {MSE} / var_pop(q_perc) END"

PROFILE_AGGREGATES = f"""
    count(value) AS n, avg(value) AS mean_value, {stddev_sql("value")} AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value"""

USABLE_CTE = """
usable AS (
    SELECT * FROM release_points
    WHERE formulation_no IS NOT NULL AND isfinite(time_days) AND isfinite(q_perc))"""

FINITE_COUNTS_CTE = f"""
finite_counts AS (
    SELECT row_id, list_count({CORE_VALUES}) AS n_core,
           len(list_filter(list_value(*COLUMNS(* EXCLUDE (row_id, formulation_no, q_perc))),
                           lambda x: isfinite(x))) AS n_all
    FROM release_points)"""

# Greedily assign each formulation, largest first, to the fold with the fewest rows.
FOLDS_CTE = f"""{USABLE_CTE},
queue AS MATERIALIZED (
    SELECT formulation_no, count(*) AS n_rows,
           row_number() OVER (ORDER BY count(*) DESC, formulation_no) AS turn
    FROM usable GROUP BY formulation_no),
placed(turn, fold_no, loads) AS (
    SELECT 0::BIGINT, 0, list_transform(range(10), lambda i: 0::BIGINT)
    UNION ALL
    SELECT queue.turn, list_position(loads, list_min(loads)),
           list_transform(loads, lambda held, i:
               held + if(i = list_position(loads, list_min(loads)), n_rows, 0))
    FROM placed JOIN queue ON queue.turn = placed.turn + 1),
folds AS (SELECT formulation_no, n_rows, fold_no FROM queue JOIN placed USING (turn))"""


def predictions(input_query: str) -> str:
    """Build the ``predictions(id, model_id, prediction)`` CTE for all saved models.

    ``input_query`` must select an ID and a list of core feature values.
    """
    return f"""
inputs(id, x) AS MATERIALIZED ({input_query}),
walk(id, model_id, tree_no, node_no) AS (
    SELECT id, unnest((SELECT list(DISTINCT {{model_id: model_id, tree_no: tree_no}})
        FROM saved_nodes),
                      recursive := true), 1::BIGINT
    FROM inputs
    UNION ALL
    SELECT id, model_id, tree_no, 2 * walk.node_no + if(
        coalesce(x[list_position({CORE_NAMES}, feature)] < {zero_if_missing("node_value")},
            missing_left), 0, 1)
    FROM walk JOIN saved_nodes USING (model_id, tree_no, node_no) JOIN inputs USING (id)
    WHERE feature IS NOT NULL),
requests AS (SELECT id, x, unnest((SELECT list(model_id) FROM saved_models)) AS model_id
    FROM inputs),
own_parts AS (
    SELECT id, model_id, {zero_if_missing("intercept")} AS part FROM requests
    JOIN saved_models USING (model_id)
    UNION ALL
    SELECT id, model_id,
           {zero_if_missing("coefficient")}
               * coalesce(x[list_position({CORE_NAMES}, term)], {zero_if_missing("fill_value")})
    FROM requests JOIN saved_terms USING (model_id) JOIN saved_models USING (model_id)
    WHERE family <> 'ensemble'
    UNION ALL
    SELECT id, model_id, {zero_if_missing("node_value")}
    FROM walk JOIN saved_nodes USING (model_id, tree_no, node_no) WHERE feature IS NULL),
own AS MATERIALIZED (
    SELECT id, model_id, family, sum(part) AS part
    FROM own_parts JOIN saved_models USING (model_id) GROUP BY ALL),
predictions AS (
    SELECT id, model_id, sum(part) AS prediction
    FROM (SELECT id, model_id, part FROM own
          UNION ALL
          SELECT id, ensemble.model_id, {zero_if_missing("coefficient")} * part
          FROM saved_models ensemble JOIN saved_terms USING (model_id)
          JOIN own ON own.model_id = term
          WHERE ensemble.family = 'ensemble' AND own.family <> 'ensemble')
    GROUP BY ALL)"""


def leader_predictions_cte(table: str, key_col: str) -> str:
    """Build the ``scored`` CTE, which adds the saved leader's prediction to each row of a table."""
    return f"""{predictions(f"SELECT {key_col}, {CORE_VALUES} FROM {table}")},
scored AS (
    SELECT {table}.*, prediction FROM {table} JOIN predictions ON id = {key_col}
    WHERE model_id = 'ensemble_best')"""


SCORED_DELIVERIES_CTE = f"""
deliveries AS (SELECT DISTINCT ON (delivery_id) * FROM incoming_points),
{leader_predictions_cte("deliveries", "delivery_id")},
current_deliveries AS (SELECT * FROM scored
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY row_id))"""
