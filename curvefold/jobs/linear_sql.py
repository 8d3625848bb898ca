"""DuckDB reference query for the only linear job SQL can express: single-feature regression."""

from curvefold.jobs.tables_sql import FOLDS_CTE, RMSE

OUT_OF_FOLD_LINE_ERRORS = f"""
WITH RECURSIVE {FOLDS_CTE},
points AS (SELECT formulation_no, fold_no, time_days, q_perc FROM usable
    JOIN folds USING (formulation_no)),
lines AS (
    SELECT held_out, avg(time_days) AS mean_time, avg(q_perc) AS mean_target,
           if(min(time_days) < max(time_days), regr_slope(q_perc, time_days), 0) AS slope
    FROM (SELECT *, unnest(range(1, 11)) AS held_out FROM points)
    WHERE fold_no <> held_out GROUP BY held_out)
SELECT formulation_no, fold_no, count(*) AS n_rows, {RMSE} AS rmse
FROM (SELECT *, mean_target + slope * (time_days - mean_time) AS prediction
      FROM points JOIN lines ON held_out = fold_no)
GROUP BY formulation_no, fold_no
"""
