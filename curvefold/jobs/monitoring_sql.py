"""DuckDB reference queries for the streaming jobs' output after all deliveries are processed."""

from curvefold.jobs.tables_sql import (
    CORE_NAMES,
    CORE_VALUES,
    MAE,
    RMSE,
    SCORED_DELIVERIES_CTE,
    stddev_sql,
    finite,
)

DELIVERY_PREDICTIONS = f"""
WITH RECURSIVE {SCORED_DELIVERIES_CTE}
SELECT delivery_id, row_id, formulation_no, {finite("time_days")} AS time_days,
       {finite("q_perc")} AS q_perc,
       prediction
FROM scored
"""

FORMULATION_ERRORS = f"""
WITH RECURSIVE {SCORED_DELIVERIES_CTE}
SELECT formulation_no, count(*) AS n_rows, {RMSE} AS rmse, {MAE} AS mae,
       max(delivery_id) AS last_delivery_id
FROM current_deliveries WHERE formulation_no IS NOT NULL AND isfinite(q_perc)
GROUP BY formulation_no
"""

DAILY_ERRORS = f"""
WITH RECURSIVE {SCORED_DELIVERIES_CTE}
SELECT make_timestamp(epoch_us(measured_at))::DATE AS measured_day, count(*) AS n_deliveries,
       {RMSE} AS rmse, {MAE} AS mae, rmse > 15 AS over_limit
FROM scored WHERE measured_at IS NOT NULL AND isfinite(q_perc) GROUP BY measured_day
"""

DELIVERY_STATISTICS = f"""
SELECT column_name, count(value) AS n, count(*) - count(value) AS n_missing,
       avg(value) AS mean_value,
       {stddev_sql("value")} AS std_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT unnest({CORE_NAMES} || ['q_perc']) AS column_name,
    unnest({CORE_VALUES} || [{finite("q_perc")}]) AS value
      FROM (SELECT DISTINCT ON (delivery_id) * FROM incoming_points))
GROUP BY column_name
"""
