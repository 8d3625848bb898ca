"""DuckDB reference queries for the reports on stored attributions."""

from curvefold.jobs.tables_sql import CORE_NAMES, CORE_VALUES, finite

_ATTRIBUTIONS_CTE = f"""
explained AS (
    SELECT row_id, formulation_no, {finite("base_value")} AS base_value, contributions,
           {CORE_VALUES} AS x
    FROM (SELECT DISTINCT ON (row_id) * FROM stored_attributions)
    JOIN release_points USING (row_id)),
attributions AS (
    SELECT row_id, formulation_no, base_value, x, {CORE_NAMES}[i] AS feature, x[i] AS feature_value,
           contributions[i] AS attribution
    FROM (SELECT *, generate_subscripts(x, 1) AS i FROM explained)
    WHERE isfinite(contributions[i]))"""


def _correlation_sql(other: str) -> str:
    """Build SQL for the correlation of attribution with ``other``, over non-null pairs."""
    paired = f"CASE WHEN {other} IS NOT NULL THEN attribution END"
    return (
        f"CASE WHEN min({paired}) < max({paired}) AND min({other}) < max({other}) "
        f"THEN corr(attribution, {other}) END"
    )


MEAN_ABSOLUTE_ATTRIBUTIONS = f"""
WITH {_ATTRIBUTIONS_CTE}
SELECT *, mean_abs / nullif(sum(mean_abs) OVER (), 0) AS share,
       (row_number() OVER (ORDER BY mean_abs DESC, feature))::INT AS feature_rank
FROM (SELECT feature, count(*) AS n, avg(abs(attribution)) AS mean_abs FROM attributions
    GROUP BY feature)
"""

TENTH_ROW_STEPS = f"""
WITH {_ATTRIBUTIONS_CTE}
SELECT (row_number() OVER steps)::INT AS step_no, row_id, feature, feature_value, attribution,
       base_value + sum(attribution) OVER steps AS running_value
FROM attributions WHERE row_id = (SELECT row_id FROM explained ORDER BY row_id LIMIT 1 OFFSET 9)
WINDOW steps AS (ORDER BY abs(attribution) DESC, feature)
"""

ROW_ATTRIBUTION_TOTALS = f"""
WITH {_ATTRIBUTIONS_CTE}
SELECT row_id, formulation_no, count(*)::INT AS n_features,
       sum(greatest(attribution, 0)) AS push_up,
       sum(least(attribution, 0)) AS push_down, base_value + sum(attribution) AS output_value,
       first(feature ORDER BY abs(attribution) DESC, feature) AS top_feature
FROM attributions GROUP BY row_id, formulation_no, base_value
"""

EFFECTS_BY_VALUE = f"""
WITH {_ATTRIBUTIONS_CTE}
SELECT feature, feature_value, count(*) AS n, avg(attribution) AS mean_attribution,
       min(attribution) AS min_attribution, max(attribution) AS max_attribution
FROM attributions WHERE feature_value IS NOT NULL GROUP BY feature, feature_value
"""

DEPENDENCE = f"""
WITH {_ATTRIBUTIONS_CTE},
pairs(feature, other_feature) AS (VALUES ('mean_part_size', 'polymer_visc'),
    ('prod_method', 'mean_part_size'))
SELECT feature, row_id, other_feature, feature_value, attribution,
       x[list_position({CORE_NAMES}, other_feature)] AS other_value
FROM attributions JOIN pairs USING (feature)
"""

INTERACTION_STRENGTHS = f"""
WITH {_ATTRIBUTIONS_CTE},
binned AS (
    SELECT *, ntile(10) OVER (PARTITION BY feature ORDER BY feature_value, row_id) AS bin_no
    FROM attributions WHERE feature_value IS NOT NULL),
correlations AS (
    SELECT feature, other_feature, abs({_correlation_sql("other_value")}) AS correlation
    FROM (SELECT *, unnest({CORE_NAMES}) AS other_feature, unnest(x) AS other_value FROM binned)
    GROUP BY feature, other_feature, bin_no),
strengths AS (
    SELECT feature, other_feature, coalesce(sum(correlation), 0) AS strength
    FROM (SELECT *, unnest({CORE_NAMES}) AS other_feature
        FROM (SELECT unnest({CORE_NAMES}) AS feature))
    LEFT JOIN correlations USING (feature, other_feature)
    WHERE feature <> other_feature GROUP BY feature, other_feature)
SELECT feature, other_feature, strength,
       other_feature = min(other_feature) FILTER (strength >= strongest - 1e-9)
           OVER (PARTITION BY feature) AS chosen
FROM (SELECT *, max(strength) OVER (PARTITION BY feature) AS strongest FROM strengths)
"""

ATTRIBUTION_SUMMARY = f"""
WITH {_ATTRIBUTIONS_CTE}
SELECT *, (row_number() OVER (ORDER BY sum_abs DESC, feature))::INT AS feature_rank
FROM (SELECT feature, count(*) AS n, sum(abs(attribution)) AS sum_abs,
    min(attribution) AS min_value,
             quantile_cont(attribution, 0.25) AS p25, quantile_cont(attribution, 0.5) AS p50,
             quantile_cont(attribution, 0.75) AS p75, max(attribution) AS max_value,
             {_correlation_sql("feature_value")} AS value_corr
      FROM attributions GROUP BY feature)
"""

TOP_PROPERTIES = f"""
WITH {_ATTRIBUTIONS_CTE},
means AS (
    SELECT formulation_no, feature, count(*) AS n, avg(abs(attribution)) AS mean_abs,
           avg(attribution) AS mean_attribution
    FROM attributions WHERE formulation_no IS NOT NULL AND feature <> 'time_days'
    GROUP BY formulation_no, feature)
SELECT *
FROM (SELECT formulation_no, feature,
             (SELECT 1 + count(*) FROM means other
              WHERE other.formulation_no = means.formulation_no
                AND other.mean_abs - means.mean_abs > 1e-9)::INT AS driver_rank,
             n, mean_abs, mean_attribution
      FROM means)
WHERE driver_rank <= 3 AND mean_abs > 0
"""
