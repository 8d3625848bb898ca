"""DuckDB reference queries for the profiling jobs."""

from curvefold.jobs.tables_sql import PROFILE_AGGREGATES, USABLE_CTE, finite

COLUMN_PROFILE = f"""
WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (row_id))::DOUBLE FROM release_points)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_name, {PROFILE_AGGREGATES}
FROM (SELECT column_name, {finite("cell")} AS value FROM (DESCRIBE release_points)
    LEFT JOIN cells USING (column_name))
WHERE column_name <> 'row_id' GROUP BY column_name
"""

HEAD_AND_TAIL = f"""
SELECT edge, (row_number() OVER (PARTITION BY edge ORDER BY row_id))::INT AS row_no, row_id,
       formulation_no,
       {finite("time_days")} AS time_days, {finite("q_perc")} AS q_perc
FROM ((SELECT 'head' AS edge, * FROM release_points ORDER BY row_id LIMIT 15)
      UNION ALL (SELECT 'tail', * FROM release_points ORDER BY row_id DESC LIMIT 5))
"""

OBSERVED_CURVES = f"""
WITH {USABLE_CTE}
SELECT formulation_no,
       row_number() OVER (PARTITION BY formulation_no ORDER BY time_days, row_id) AS point_no,
       count(*) OVER (PARTITION BY formulation_no) AS n_points, row_id, time_days, q_perc
FROM usable
"""
