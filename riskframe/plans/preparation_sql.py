"""SQL queries for column pruning, imputation, scaling and encoding."""

from riskframe.plans.histories_sql import CLEANED_PREVIOUS_APPLICATIONS
from riskframe.plans.tables_sql import (
    APPLICATIONS,
    BUREAU,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    LABELLED_APPLICATIONS,
    cells,
    get_measure_columns,
    build_missing_counts_query,
    pearson_expr,
    select_list,
    source_table_sql,
    union,
)
from riskframe.sources.schemas import APPLICANT_HISTORY_TABLES

SPARSE_COLUMNS = union(
    f"""SELECT '{name}' AS table_name, {percent} AS threshold_percent, column_name, missing_count,
        missing_count / nullif(row_count, 0) AS missing_share, 100 * missing_count > {percent} * row_count AS dropped
    FROM {build_missing_counts_query(name)}"""
    for name, percent in [
        ("applications", 50),
        *((name, 50) for name in APPLICANT_HISTORY_TABLES),
        ("bureau", 30),
    ]
)

COLLINEAR_COLUMNS = f"""
WITH numbers AS MATERIALIZED {cells(APPLICATIONS, APPLICATION_NUMERIC_COLUMNS, "sk_id_curr")},
pairs AS (
    SELECT b.column_name, b.column_no, if(a.column_no < b.column_no, abs({pearson_expr("a.value", "b.value")}), NULL) AS r
    FROM numbers a JOIN numbers b USING (sk_id_curr)
    WHERE a.column_no <= b.column_no GROUP BY a.column_no, b.column_no, b.column_name
)
SELECT column_name, column_no, max(r) AS max_abs_r, coalesce(max(r) > 0.95, false) AS dropped
FROM pairs GROUP BY column_name, column_no
"""

MEAN_FILLED_APPLICATIONS = f"""
SELECT sk_id_curr, target, {select_list({c: f"coalesce({c}::DOUBLE, avg({c}) OVER ())" for c in APPLICATION_NUMERIC_COLUMNS})}
FROM {APPLICATIONS}
"""

MEDIAN_FILLED_PREVIOUS = f"""
SELECT sk_id_prev, sk_id_curr,
    {select_list({c: f"coalesce({c}::DOUBLE, median({c}::DOUBLE) OVER ())" for c in get_measure_columns("previous_application")})}
FROM {CLEANED_PREVIOUS_APPLICATIONS}
"""

_STANDARDIZE_TEMPLATE = """
CASE WHEN min({0}) OVER () = max({0}) OVER () THEN {0} - {0} ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END
"""

STANDARDIZED_LOANS = f"""
SELECT sk_id_bureau, sk_id_curr, {select_list({c: _STANDARDIZE_TEMPLATE.format(c) for c in get_measure_columns("bureau")})} FROM {BUREAU}
"""

NONZERO_INDICATORS = f"""
WITH texts AS MATERIALIZED {cells(APPLICATIONS, APPLICATION_STRING_COLUMNS, "sk_id_curr, target", "VARCHAR")},
indicators AS (
    SELECT column_name, value, row_number() OVER (ORDER BY column_no, value)::INT AS indicator_no
    FROM (SELECT DISTINCT column_no, column_name, value FROM texts WHERE value IS NOT NULL)
)
SELECT sk_id_curr, target, column_name, column_name || '_' || value AS indicator, indicator_no,
    count(DISTINCT value) OVER (PARTITION BY column_name)::INT AS level_count
FROM texts LEFT JOIN indicators USING (column_name, value)
"""

PREPROCESSED_NEW_APPLICATIONS = f"""
WITH training AS (
    SELECT column_no, median(value) OVER (PARTITION BY column_no) AS fill, coalesce(value, fill) AS filled
    FROM {cells(LABELLED_APPLICATIONS, APPLICATION_NUMERIC_COLUMNS)}
),
scales AS (
    SELECT column_no, fill, avg(filled) AS mean, if(min(filled) = max(filled), 1, stddev_pop(filled)) AS deviation
    FROM training WHERE fill IS NOT NULL GROUP BY column_no, fill
),
levels AS (
    SELECT DISTINCT column_no, value AS level FROM {cells(LABELLED_APPLICATIONS, APPLICATION_STRING_COLUMNS, value_type="VARCHAR")}
    WHERE value IS NOT NULL
),
features AS (
    SELECT sk_id_curr, 1 AS part, column_no, column_name AS feature, (coalesce(value, fill) - mean) / deviation AS value
    FROM {cells(source_table_sql("application_test"), APPLICATION_NUMERIC_COLUMNS, "sk_id_curr")} JOIN scales USING (column_no)
    UNION ALL
    SELECT sk_id_curr, 2, column_no, column_name || '_' || level, (value IS NOT DISTINCT FROM level)::DOUBLE
    FROM {cells("application_test", APPLICATION_STRING_COLUMNS, "sk_id_curr", "VARCHAR")} JOIN levels USING (column_no)
)
SELECT sk_id_curr, dense_rank() OVER (ORDER BY part, column_no, feature)::INT AS feature_no, feature, value
FROM features
"""
