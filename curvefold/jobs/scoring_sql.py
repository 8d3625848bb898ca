"""DuckDB SQL queries for the results of the scoring jobs."""

from curvefold.jobs.tables_sql import (
    BIAS,
    CORE_NAMES,
    CORE_VALUES,
    FOLDS_CTE,
    MAE,
    MSE,
    R2,
    RMSE,
    SCORED_DELIVERIES_CTE,
    finite,
    zero_if_missing,
    leader_predictions_cte,
)

_SCORED_CTE = leader_predictions_cte("release_points", "row_id")

LEADER_PREDICTIONS = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT row_id, formulation_no, {finite("time_days")} AS time_days, {finite("q_perc")} AS q_perc,
       prediction
FROM scored
"""

FIRST_ORDER_PREDICTIONS = f"""
SELECT row_id, 100 - {finite("encaps_rate")} * exp(
    -abs({finite("time_days")})
        / (4 + abs({finite("mean_part_size")} * {finite("polymer_visc")}))) AS prediction
FROM release_points
"""

ERRORS_BY_METHOD = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT segment, count(*) AS n_rows, {BIAS} AS bias, {MSE} AS mse, {RMSE} AS rmse, {MAE} AS mae,
       {R2} AS r2
FROM (SELECT q_perc, prediction,
    unnest([coalesce(prod_method::VARCHAR, 'unknown'), 'all']) AS segment
      FROM scored WHERE isfinite(q_perc))
GROUP BY segment
"""

SAVED_MODEL_RANKING = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT *, (row_number() OVER (ORDER BY rmse, model_id))::INT AS model_rank
FROM (SELECT model_id, family, count(*) AS n_rows, {MSE} AS mse, {RMSE} AS rmse, {MAE} AS mae,
    {R2} AS r2
      FROM predictions JOIN release_points ON id = row_id JOIN saved_models USING (model_id)
      WHERE isfinite(q_perc) GROUP BY model_id, family)
"""


def _paired_test_sql(n_folds: int, active_models: str) -> str:
    """Build a paired test of each active model against the best on the first ``n_folds`` folds."""
    return f"""
    WITH seen AS (
        FROM by_group WHERE fold_no <= {n_folds} AND model_id IN (SELECT model_id FROM {active_models})),
    best AS (SELECT model_id FROM seen GROUP BY model_id
             ORDER BY sum(squares ORDER BY formulation_no), model_id LIMIT 1),
    paired AS (
        SELECT own.*, rival.model_id AS best_id, own.squares - rival.squares AS excess,
               sum(own.squares - rival.squares) OVER one_model / sum(own.n) OVER one_model AS gap
        FROM seen own JOIN (FROM seen JOIN best USING (model_id)) rival USING (formulation_no)
        WINDOW one_model AS (PARTITION BY own.model_id))
    SELECT {n_folds} AS n_folds, count(*) AS n_groups, sum(n)::BIGINT AS n_rows, best_id, model_id,
           sqrt(sum(squares) / sum(n)) AS rmse, max(gap) AS mse_gap,
           coalesce(sqrt(count(*) * var_samp(excess - gap * n)) / sum(n), 'inf') AS std_error,
           mse_gap > 2 * std_error AS beaten
    FROM paired GROUP BY best_id, model_id"""


SAVED_MODEL_RACE = f"""
WITH RECURSIVE {_SCORED_CTE}, {FOLDS_CTE},
by_group AS MATERIALIZED (
    SELECT model_id, formulation_no, fold_no, count(*) AS n,
           sum((prediction - q_perc) ** 2 ORDER BY row_id) AS squares
    FROM predictions JOIN release_points ON id = row_id JOIN folds USING (formulation_no)
    WHERE isfinite(q_perc) AND isfinite(time_days) GROUP BY ALL),
on_two AS MATERIALIZED ({_paired_test_sql(2, "saved_models")}),
on_four AS MATERIALIZED ({_paired_test_sql(4, "on_two WHERE NOT beaten")}),
on_all AS ({_paired_test_sql(10, "on_four WHERE NOT beaten")})
FROM on_two UNION ALL FROM on_four UNION ALL FROM on_all
"""

RELOADED_MODELS = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT model_id, family, model_id = 'ensemble_best' AS is_leader,
       (SELECT count(*) FROM saved_terms
           WHERE saved_terms.model_id = saved_models.model_id)::INT AS n_terms,
       (SELECT count(DISTINCT tree_no) FROM saved_nodes
        WHERE saved_nodes.model_id = saved_models.model_id)::INT AS n_trees,
       count(prediction) AS n_rows, avg(prediction) AS mean_prediction,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction
FROM saved_models LEFT JOIN predictions USING (model_id)
WHERE model_id = 'ensemble_best'
   OR family <> 'ensemble' AND model_id IN (SELECT term FROM saved_terms
       WHERE model_id = 'ensemble_best')
GROUP BY model_id, family
"""

ERRORS_BY_COHORT = f"""
WITH RECURSIVE {SCORED_DELIVERIES_CTE}
SELECT CASE WHEN formulation_no IS NULL THEN 'unlabelled'
            WHEN formulation_no IN (SELECT formulation_no FROM release_points) THEN 'known'
            ELSE 'new' END AS cohort,
       count(*) AS n_rows, count(DISTINCT formulation_no) AS n_formulations,
       {RMSE} AS rmse, {MAE} AS mae, {BIAS} AS bias, {R2} AS r2
FROM current_deliveries WHERE isfinite(q_perc) GROUP BY cohort
"""

KEPT_FEATURES = f"""
WITH gains AS (
    SELECT feature, sum({zero_if_missing("gain")}) AS gain
    FROM (SELECT unnest({CORE_NAMES}) AS feature)
    LEFT JOIN (FROM saved_nodes WHERE model_id = 'boosted_1') USING (feature) GROUP BY feature),
scores AS (
    SELECT feature, coalesce(gain / nullif(max(gain) OVER (), 0), 0) AS score,
           list_position(['diss_ph', 'time_days'], feature) AS forced_no
    FROM gains),
totals AS (
    SELECT feature, count(*) AS n_rows, count(value) AS n_finite, avg(value) AS mean_value
    FROM (SELECT unnest({CORE_NAMES}) AS feature, unnest({CORE_VALUES}) AS value
        FROM release_points)
    GROUP BY feature)
SELECT feature,
       (row_number() OVER (ORDER BY forced_no NULLS LAST, score DESC, feature))::INT AS column_no,
       forced_no IS NOT NULL AS forced, score, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_finite, 0) AS n_finite,
       mean_value
FROM scores LEFT JOIN totals USING (feature) WHERE forced_no IS NOT NULL OR score > 0.01
"""
