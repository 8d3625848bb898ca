"""DuckDB reference queries for the ingest jobs."""

from curvefold.jobs.tables import CORE_FEATURES
from curvefold.jobs.tables_sql import (
    CORE_VALUES,
    FINITE_COUNTS_CTE,
    PROFILE_AGGREGATES,
    finite,
    leader_predictions_cte,
)


def _field_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _parse_double_sql(field: str) -> str:
    is_numeric = rf"regexp_full_match({field}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} THEN {finite(f'TRY_CAST({field} AS DOUBLE)')} END"


def _parse_integer_sql(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]{{1,18}}') "
        f"THEN TRY_CAST({field} AS BIGINT) END"
    )


def _is_missing_sql(field: str) -> str:
    return f"coalesce(lower({field}), '') IN ('', 'na', 'nan')"


def _parse_lines_cte(table: str) -> str:
    return f"""
split AS (
    SELECT *, list_transform(string_split(line_text, chr(9)),
        lambda f: trim(f, ' ' || chr(13))) AS fields
    FROM {table}),
headers AS (SELECT file_name, list_transform(fields, lambda f: lower(f)) AS names FROM split
    WHERE line_no = 1),
body AS (
    SELECT *, coalesce(len(fields) = len(names), false) AS is_record
    FROM split LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1 AND list_max(fields) <> '')"""


_VALIDATED_CTE = f"""{_parse_lines_cte("source_lines")},
judged AS (
    SELECT *, CASE WHEN NOT is_record THEN 'ragged'
                   WHEN {_is_missing_sql(_field_sql("formulation_no"))} THEN 'missing_group'
                   WHEN {_parse_integer_sql(_field_sql("formulation_no"))} IS NULL THEN 'bad_group'
                   WHEN {_is_missing_sql(_field_sql("q_perc"))} THEN 'missing_target'
                   WHEN {_parse_double_sql(_field_sql("q_perc"))} IS NULL THEN 'bad_target' END AS reason
    FROM body)"""

_HELD_OUT_CTE = rf"""
held_out AS (
    SELECT *, split_part(file_name, '/', 1) AS batch, split_part(file_name, '/', 2) AS folder,
           TRY_CAST(regexp_extract(file_name, '([0-9]+)\.txt$', 1) AS INT) AS fold_no
    FROM fold_lines
    WHERE regexp_full_match(file_name, '[^/]*/10cv_(orig|FS)/t-[^/]*_no[0-9]{{1,9}}\.txt')),
{_parse_lines_cte("held_out")}"""

PARSED_RECORDS = f"""
WITH {_parse_lines_cte("source_lines")}
SELECT file_name, line_no, {_parse_integer_sql(_field_sql("formulation_no"))} AS formulation_no,
       {_parse_double_sql(_field_sql("time_days"))} AS time_days,
       {_parse_double_sql(_field_sql("mean_part_size"))} AS mean_part_size,
       {_parse_double_sql(_field_sql("encaps_rate"))} AS encaps_rate, {_parse_double_sql(_field_sql("q_perc"))} AS q_perc,
       list_count(list_transform(fields, lambda f: {_parse_double_sql("f")}))::INT AS n_numbers,
       len(list_filter(fields, lambda f: {_is_missing_sql("f")}))::INT AS n_missing,
       len(list_filter(fields, lambda f: NOT {_is_missing_sql("f")} AND {_parse_double_sql("f")} IS NULL))::INT
           AS n_text
FROM body WHERE is_record
"""

FILE_SCHEMAS = f"""
WITH {_parse_lines_cte("source_lines")},
cells AS (SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS f
    FROM body WHERE is_record),
header_cells AS (
    SELECT file_name, len(names) AS width, generate_subscripts(names, 1) AS column_no,
           unnest(names) AS column_name
    FROM headers),
counts AS (
    SELECT file_name, width, column_no, column_name, count({_parse_double_sql("f")}) AS n_numbers,
           count({_parse_integer_sql("f")}) AS n_integers, count(f) FILTER ({_is_missing_sql("f")}) AS n_missing,
           count(f) - n_numbers - n_missing AS n_text
    FROM header_cells LEFT JOIN cells USING (file_name, column_no)
    GROUP BY file_name, width, column_no, column_name)
SELECT file_name, column_no::INT AS column_no, column_name,
       CASE column_no WHEN 1 THEN 'group' WHEN width
           THEN 'target' ELSE 'feature' END AS column_role,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_numbers > 0 AND n_numbers = n_integers
           THEN 'bigint'
            ELSE 'double' END AS data_type,
       n_missing, n_text
FROM counts
"""

REJECTED_LINES = f"""
WITH {_VALIDATED_CTE}
SELECT file_name, line_no, reason, len(fields)::INT AS n_fields, line_text FROM judged
WHERE reason IS NOT NULL
"""

SOURCE_PROFILE = f"""
WITH {_VALIDATED_CTE},
places AS (
    SELECT DISTINCT file_name, column_name, list_position(names, column_name) AS column_no
    FROM (SELECT *, unnest(names) AS column_name FROM headers)),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS f
    FROM judged WHERE reason IS NULL)
SELECT column_name, {PROFILE_AGGREGATES}
FROM (SELECT column_name, {_parse_double_sql("f")} AS value FROM places
    LEFT JOIN cells USING (file_name, column_no))
GROUP BY column_name
"""

STACKED_FOLDS = f"""
WITH {_HELD_OUT_CTE}
SELECT file_name, line_no, fold_no,
       row_number() OVER (ORDER BY fold_no, file_name, line_no) AS row_no,
       {", ".join(f"{_parse_double_sql(_field_sql(name))} AS {name}" for name in (*CORE_FEATURES, "q_perc"))}
FROM body WHERE is_record AND folder = '10cv_FS'
"""

RESTORED_GROUPS = f"""
WITH {_HELD_OUT_CTE},
numbered AS (
    SELECT *, row_number()
        OVER (PARTITION BY batch, fold_no, folder ORDER BY file_name, line_no) AS row_no,
           {_parse_double_sql(_field_sql("q_perc"))} AS q_perc,
           {_parse_integer_sql(_field_sql("formulation_no"))} AS formulation_no,
           {_parse_double_sql(_field_sql("time_days"))} AS time_days
    FROM body QUALIFY is_record)
SELECT reduced.file_name, reduced.line_no, fold_no, row_no, reduced.q_perc, partner.formulation_no,
       partner.time_days, coalesce(reduced.q_perc = partner.q_perc, false) AS aligned
FROM (FROM numbered WHERE folder = '10cv_FS') reduced
LEFT JOIN (FROM numbered WHERE folder = '10cv_orig') partner USING (batch, fold_no, row_no)
"""

FOLD_AUDIT = f"""
WITH {_HELD_OUT_CTE},
lines AS (
    SELECT batch, fold_no, folder, is_record,
           CASE WHEN is_record AND folder = '10cv_orig'
               THEN {_parse_integer_sql(_field_sql("formulation_no"))} END AS formulation_no
    FROM body),
leaked AS (SELECT formulation_no AS leaked_no FROM lines GROUP BY ALL
    HAVING count(DISTINCT fold_no) > 1),
expected AS (SELECT batch, fold_no FROM held_out UNION SELECT batch, unnest(range(1, 11))::INT
    FROM held_out)
SELECT batch, fold_no, count(*) FILTER (is_record AND folder = '10cv_orig') AS n_full,
       count(*) FILTER (is_record AND folder = '10cv_FS') AS n_reduced,
       count(*) FILTER (NOT is_record) AS n_ragged,
       count(DISTINCT formulation_no) AS n_formulations, count(DISTINCT leaked_no) AS n_leaked,
       n_full > 0 AND n_full = n_reduced AND n_ragged = 0 AND n_leaked = 0 AS sound
FROM expected LEFT JOIN lines USING (batch, fold_no) LEFT JOIN leaked ON leaked_no = formulation_no
GROUP BY batch, fold_no
"""

MERGED_POINTS = f"""
WITH {FINITE_COUNTS_CTE},
delivered AS (SELECT DISTINCT ON (row_id) * FROM incoming_points ORDER BY row_id, delivery_id DESC)
SELECT row_id, if(n_all IS NULL, 'inserted', 'updated') AS outcome, delivery_id, formulation_no,
       {finite("time_days")} AS time_days, {finite("q_perc")} AS q_perc,
       (list_count({CORE_VALUES}) + coalesce(n_all - n_core, 0))::INT AS n_finite
FROM delivered LEFT JOIN finite_counts USING (row_id)
UNION ALL
SELECT row_id, 'kept', NULL, formulation_no, {finite("time_days")}, {finite("q_perc")}, n_all::INT
FROM release_points JOIN finite_counts USING (row_id) ANTI JOIN delivered USING (row_id)
"""

SCORED_RECORDS = f"""
WITH RECURSIVE {_parse_lines_cte("source_lines")},
records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_no, file_name, line_no,
           if({_is_missing_sql(_field_sql("formulation_no"))}, NULL, {_field_sql("formulation_no")})
               AS group_label,
           {", ".join(f"{_parse_double_sql(_field_sql(name))} AS {name}" for name in (*CORE_FEATURES, "q_perc"))}
    FROM body WHERE is_record),
{leader_predictions_cte("records", "record_no")}
SELECT file_name, line_no, group_label, time_days, q_perc,
       ({len(CORE_FEATURES)} - list_count({CORE_VALUES}))::INT AS n_missing, prediction
FROM scored WHERE n_missing < {len(CORE_FEATURES)}
"""

GROUPS_BY_POSITION = f"""
WITH {_parse_lines_cte("source_lines")}
SELECT fields[1] AS group_label, count(*) AS n_rows, avg({_parse_double_sql("fields[-1]")}) AS target_mean
FROM body
WHERE is_record AND len(fields) > 1 AND NOT {_is_missing_sql("fields[1]")}
    AND {_parse_double_sql("fields[-1]")} IS NOT NULL
GROUP BY ALL
"""
