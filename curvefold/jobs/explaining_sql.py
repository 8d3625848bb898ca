"""DuckDB reference queries for the explanations that have a closed form."""

from curvefold.jobs.tables import CORE_FEATURES
from curvefold.jobs.tables_sql import (
    CORE_NAMES,
    CORE_VALUES,
    finite,
    zero_if_missing,
    predictions,
)

BASE_VALUES = f"""
WITH RECURSIVE background AS (
    SELECT 'method ' || coalesce(prod_method::VARCHAR, '') AS id, count(*) AS weight,
           [{", ".join(f"avg({finite(name)})" for name in CORE_FEATURES)}] AS means
    FROM release_points GROUP BY prod_method),
everything AS (
    SELECT id, means FROM background
    UNION ALL SELECT row_id::VARCHAR, {CORE_VALUES} FROM release_points),
{predictions("FROM everything")}
SELECT model_id, count(weight)::INT AS n_background,
       sum(weight * prediction) / sum(weight) AS base_value,
       avg(prediction) FILTER (weight IS NULL) AS table_mean
FROM predictions LEFT JOIN background USING (id) GROUP BY model_id
"""

# Exact Shapley values over all 16 coalitions of the four features. Each coalition is a bitmask in
# which bit i represents feature i.
FIRST_ORDER_SHAPLEY_VALUES = """
WITH complete AS (
    SELECT row_id, prod_method, [time_days, mean_part_size, polymer_visc, encaps_rate] AS x
    FROM release_points
    WHERE isfinite(time_days) AND isfinite(mean_part_size) AND isfinite(polymer_visc)
        AND isfinite(encaps_rate)),
background AS (
    SELECT [avg(x[1]), avg(x[2]), avg(x[3]), avg(x[4])] AS z,
           count(*) / sum(count(*)) OVER () AS weight
    FROM complete GROUP BY prod_method),
mixed AS (
    SELECT row_id, x, taken, other.weight,
           list_transform(x, lambda value, i: if(taken >> (i - 1) & 1 = 1, value, other.z[i])) AS m
    FROM (SELECT *, unnest(range(16)) AS taken
          FROM (SELECT *, unnest((SELECT list(background) FROM background)) AS other
              FROM complete))),
worths AS (
    SELECT row_id, x, taken, bit_count(taken) AS size,
           sum(weight * (100 - m[4] * exp(-abs(m[1]) / (4 + abs(m[2] * m[3]))))) AS worth
    FROM mixed GROUP BY row_id, x, taken)
SELECT row_id, ['time_days', 'mean_part_size', 'polymer_visc', 'encaps_rate'][i + 1] AS feature,
       x[i + 1] AS feature_value,
       sum(worth * if(taken >> i & 1 = 1, [6, 2, 2, 6][size], -[6, 2, 2, 6][size + 1]))
           / 24 AS attribution,
       max(worth) FILTER (size = 0) AS base_value, max(worth) FILTER (size = 4) AS prediction
FROM (SELECT *, unnest(range(4)) AS i FROM worths) GROUP BY row_id, x, i
"""

LINEAR_ATTRIBUTIONS = f"""
WITH terms AS (
    SELECT model_id, row_id, term AS feature, request_no, {zero_if_missing("coefficient")} AS coefficient,
           coalesce(x[list_position({CORE_NAMES}, term)], {zero_if_missing("fill_value")}) AS value
    FROM (SELECT row_id, {CORE_VALUES} AS x, unnest(['linear_1', 'linear_2']) AS model_id,
                 unnest([1, 2]) AS request_no
          FROM release_points)
    JOIN saved_terms USING (model_id))
SELECT model_id, row_id, feature,
       coefficient * (value - avg(value) OVER (PARTITION BY model_id, feature)) AS attribution,
       request_no
FROM terms
"""
