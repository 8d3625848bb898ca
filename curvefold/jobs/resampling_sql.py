"""DuckDB reference queries for the resampling jobs."""

from curvefold.jobs.tables import CORE_FEATURES
from curvefold.jobs.tables_sql import FINITE_COUNTS_CTE, FOLDS_CTE, stddev_sql, finite

_SIDES_CTE = f"""{FOLDS_CTE},
sides AS (
    SELECT *, if(fold_no = own_fold, 'test', 'train') AS side
    FROM (SELECT row_id, formulation_no, q_perc, n_rows AS group_rows, fold_no AS own_fold,
                 unnest(range(1, 11))::INT AS fold_no
          FROM usable JOIN folds USING (formulation_no)))"""


def _impute_mean_sql(name: str) -> str:
    return f"coalesce({finite(name)}, avg({finite(name)}) FILTER (fold_no <= 7) OVER (), 0) AS {name}"


FOLD_ASSIGNMENT = f"WITH RECURSIVE {FOLDS_CTE} SELECT * FROM folds"

FOLD_SIDES = f"""
WITH RECURSIVE {_SIDES_CTE}
SELECT fold_no, side, count(*) AS n_rows, count(DISTINCT formulation_no) AS n_formulations,
       max(group_rows) AS largest_group, avg(q_perc) AS q_mean, {stddev_sql("q_perc")} AS q_std
FROM sides GROUP BY fold_no, side
"""

IMPUTED_FEATURES = f"""
WITH RECURSIVE {FOLDS_CTE}
SELECT row_id, formulation_no, if(fold_no <= 7, 'train', 'test') AS side,
       {", ".join(map(_impute_mean_sql, CORE_FEATURES))}, q_perc
FROM usable JOIN folds USING (formulation_no)
"""

EXPORTED_SETS = f"""
WITH RECURSIVE {_SIDES_CTE}, {FINITE_COUNTS_CTE}
SELECT width, fold_no, side, count(*) AS n_rows, count(DISTINCT formulation_no) AS n_formulations,
       if(width = 'full', (SELECT count(*) - 3 FROM (DESCRIBE release_points)),
           21)::INT AS n_features,
       sum(if(width = 'full', n_all, n_core))::BIGINT AS n_finite, sum(q_perc) AS q_sum
FROM (SELECT *, unnest(['full', 'reduced']) AS width FROM sides JOIN finite_counts USING (row_id))
GROUP BY width, fold_no, side
"""

EXPORTED_PAIRS = f"SELECT * FROM ({EXPORTED_SETS}) WHERE width = 'reduced'"
