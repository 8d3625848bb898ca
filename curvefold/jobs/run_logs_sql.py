"""DuckDB SQL queries for the results of the search log jobs."""

from curvefold.jobs.tables_sql import finite, zero_if_missing


def _minmax_scale_sql(value: str) -> str:
    low, high = (
        f"{agg}({value}) OVER (PARTITION BY ensemble_id)" for agg in ("min", "max")
    )
    return f"coalesce(({value} - {low}) / nullif({high} - {low}, 0), 1)"


def _ensemble_scores_sql(
    weights_table: str, contribution_col: str = "contribution"
) -> str:
    return f"""
    SELECT *, {_minmax_scale_sql("total")} AS score, score > 0.01 AS selected
    FROM (SELECT ensemble_id, feature, sum(weight * {contribution_col}) AS total
          FROM {weights_table} JOIN reports ON model_id = base_model_id GROUP BY ensemble_id, feature)"""


_MODEL_LOG_CTE = f"""
listed AS (
    SELECT model_id, variable_name AS feature, {zero_if_missing("importance")} AS importance,
           {zero_if_missing("coefficient")} AS coefficient
    FROM model_variables WHERE variable_name <> 'Intercept'),
reports AS (
    SELECT *, coalesce(importance / nullif(max(importance) OVER own, 0), 0) AS scaled_importance,
           coalesce(importance / nullif(sum(importance) OVER own, 0), 0) AS share,
           if(family = 'linear', coefficient, scaled_importance) AS contribution
    FROM listed LEFT JOIN search_models USING (model_id) WINDOW own AS (PARTITION BY model_id)),
meta_weights AS (
    SELECT model_id AS ensemble_id, feature AS base_model_id, run_id,
           if(meta_family = 'linear', coefficient, share) AS weight
    FROM reports WHERE family = 'ensemble'),
error_weights AS (
    SELECT *, {_minmax_scale_sql("ratio")} AS weight
    FROM (SELECT ensemble_id, base_model_id, train_rmse,
                 sum(train_rmse) OVER (PARTITION BY ensemble_id) / train_rmse AS ratio
          FROM meta_weights JOIN search_models ON model_id = base_model_id
          WHERE isfinite(train_rmse) AND train_rmse > 0 AND model_id IN (SELECT model_id
              FROM listed))),
meta_scores AS ({_ensemble_scores_sql("meta_weights")}),
error_scores AS ({_ensemble_scores_sql("error_weights")}),
leaders AS (
    SELECT DISTINCT ON (run_id) run_id, model_id FROM search_models
    WHERE isfinite(holdout_rmse) ORDER BY run_id, holdout_rmse, model_id),
leader_scores AS (
    SELECT run_id, feature, model_id, score
    FROM leaders JOIN (SELECT model_id, feature, scaled_importance AS score FROM reports
        WHERE family <> 'ensemble'
                       UNION ALL SELECT ensemble_id, feature, score
                       FROM meta_scores) USING (model_id)),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY round(score, 12) DESC, feature))::INT
        AS feature_rank
    FROM leader_scores WHERE score > 0.01)"""

WINNING_TRIALS = f"""
WITH trials AS (
    SELECT *, NOT coalesce(bool_or(rmse <= 15) OVER (
        PARTITION BY run_id ORDER BY trial_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        false) AS used
    FROM (SELECT DISTINCT run_id, trial_no, random_state, {finite("rmse")} AS rmse
        FROM search_trials)),
winners AS (
    SELECT DISTINCT ON (run_id) run_id, trial_no AS best_trial_no, rmse AS best_rmse, random_state
    FROM trials WHERE used AND rmse IS NOT NULL ORDER BY run_id, rmse, trial_no)
SELECT *
FROM (SELECT run_id, count(*)::INT AS n_logged, (count(*) FILTER (used))::INT AS n_used,
             coalesce(bool_or(rmse <= 15), false) AS limit_met
      FROM trials GROUP BY run_id)
LEFT JOIN winners USING (run_id)
"""

BEST_MODELS = """
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY holdout_rmse, model_id))::INT
    AS model_rank,
       model_id, family, holdout_rmse AS rmse, holdout_rmse ** 2 AS mse,
       row_number() OVER (PARTITION BY run_id, family ORDER BY holdout_rmse,
           model_id) = 1 AS best_of_family
FROM search_models WHERE isfinite(holdout_rmse) QUALIFY model_rank <= 10
"""

SINGLE_MODEL_IMPORTANCES = f"""
WITH {_MODEL_LOG_CTE}
SELECT model_id, feature, run_id, family, scaled_importance, contribution FROM reports
WHERE family <> 'ensemble'
"""

METALEARNER_WEIGHTS = f"""
WITH {_MODEL_LOG_CTE}
SELECT meta_weights.*, family AS base_family,
       (SELECT count(*) FROM listed WHERE listed.model_id = base_model_id)::INT AS n_features
FROM meta_weights LEFT JOIN search_models ON model_id = base_model_id
"""

ERROR_WEIGHTS = f"WITH {_MODEL_LOG_CTE} SELECT * FROM error_weights"

FAMILY_MATRIX = f"""
WITH {_MODEL_LOG_CTE}
SELECT ensemble_id, feature, sum(weight * contribution) FILTER (family = 'linear') AS linear_sum,
       sum(weight * contribution) FILTER (family = 'forest') AS forest_sum,
       sum(weight * contribution) FILTER (family = 'boosted') AS boosted_sum,
       sum(weight * contribution)
           FILTER (coalesce(family, '') NOT IN ('linear', 'forest', 'boosted')) AS other_sum,
       count(*)::INT AS n_models, sum(weight * contribution) AS total
FROM meta_weights JOIN reports ON model_id = base_model_id GROUP BY ensemble_id, feature
"""

SCORES_BY_METALEARNER = f"WITH {_MODEL_LOG_CTE} SELECT * FROM meta_scores"

SCORES_BY_ERROR = f"WITH {_MODEL_LOG_CTE} SELECT * FROM error_scores"

UNSIGNED_SCORES = (
    f"WITH {_MODEL_LOG_CTE} {_ensemble_scores_sql('meta_weights', 'scaled_importance')}"
)

WEIGHTING_OVERLAP = f"""
WITH {_MODEL_LOG_CTE},
choices AS (
    SELECT ensemble_id, meta_scores.selected AS by_meta, error_scores.selected AS by_error
    FROM meta_scores FULL JOIN error_scores USING (ensemble_id, feature))
SELECT model_id AS ensemble_id, run_id, (count(*) FILTER (by_meta))::INT AS n_meta,
       (count(*) FILTER (by_error))::INT AS n_rmse,
       (count(*) FILTER (by_meta AND by_error))::INT AS n_both,
       n_both / nullif(count(*) FILTER (by_meta OR by_error), 0) AS overlap
FROM search_models LEFT JOIN choices ON choices.ensemble_id = model_id
WHERE family = 'ensemble' GROUP BY model_id, run_id
"""

SELECTED_FEATURES = f"WITH {_MODEL_LOG_CTE} SELECT * FROM ranked"

FINAL_FEATURE_LISTS = f"""
WITH {_MODEL_LOG_CTE},
forced AS (
    SELECT DISTINCT run_id, unnest(['diss_ph', 'time_days']) AS feature, unnest([1, 2]) AS forced_no
    FROM search_models)
SELECT run_id, feature,
       (row_number() OVER (PARTITION BY run_id ORDER BY forced_no NULLS LAST, feature_rank))::INT
           AS column_no,
       forced_no IS NOT NULL AS forced, score
FROM forced FULL JOIN ranked USING (run_id, feature)
"""

FEATURE_COUNTS_BY_THRESHOLD = f"""
WITH {_MODEL_LOG_CTE}
SELECT run_id, threshold, count(score)::INT AS n_scored,
       (count(*) FILTER (score > threshold))::INT AS n_kept
FROM (SELECT run_id, unnest([0.001, 0.002, 0.005, 0.01]::DOUBLE[]) AS threshold FROM leaders)
LEFT JOIN leader_scores USING (run_id) GROUP BY run_id, threshold
"""

SELECTION_RATES = f"""
WITH {_MODEL_LOG_CTE}
SELECT feature, count(*) AS n_runs, count(*) FILTER (score > 0.01) AS n_selected,
       n_selected / n_runs AS selected_share, avg(score) AS mean_score
FROM leader_scores GROUP BY feature
"""
