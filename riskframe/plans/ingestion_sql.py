"""SQL equivalents of the CSV parsing and referential integrity plans."""

from riskframe.plans.tables_sql import (
    APPLICATIONS,
    APPLICATION_STRING_COLUMNS,
    cells,
    get_columns_by_type,
    select_list,
    source_table_sql,
    union,
)
from riskframe.sources.schemas import HISTORY_TABLES, SCHEMAS

_COLUMNS = SCHEMAS["application_test"].names
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_WELL_FORMED_LINES = f"""
WITH raw_fields AS (
    SELECT line_id, file_name, regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN}', 1) AS fields
    FROM application_csv
    WHERE line_no <> 1 AND raw_line <> '' AND regexp_full_match(raw_line || ',', '({_FIELD_PATTERN})+')
), unquoted AS (
    SELECT * REPLACE ([if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN fields] AS fields)
    FROM raw_fields WHERE len(fields) <= {len(_COLUMNS)}
), cleared AS (
    SELECT * REPLACE ([if(f IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f) FOR f IN fields] AS fields)
    FROM unquoted
), lines AS (
    SELECT line_id, file_name, {select_list({name: f"fields[{position}]" for position, name in enumerate(_COLUMNS, 1)})}
    FROM cleared
)"""

_NUMERIC_COLUMN_TYPES = {
    column: dtype
    for dtype in ("int", "bigint", "double")
    for column in get_columns_by_type("application_test", dtype)
}
_ALL_NUMERICS_PARSEABLE = " AND ".join(
    f"({column} IS NULL OR regexp_full_match({column}, '{_DECIMAL_PATTERN if dtype == 'double' else _INTEGER_PATTERN}')"
    f" AND isfinite(try_cast({column} AS {dtype})::DOUBLE))"
    for column, dtype in _NUMERIC_COLUMN_TYPES.items()
)

ACCEPTED_LINES = f"""{_WELL_FORMED_LINES}
SELECT * REPLACE ({select_list({column: f"try_cast({column} AS {dtype})" for column, dtype in _NUMERIC_COLUMN_TYPES.items()})})
FROM lines
WHERE lines.sk_id_curr IS NOT NULL AND {_ALL_NUMERICS_PARSEABLE}
"""

PARSED_APPLICATIONS = f"SELECT * EXCLUDE (file_name) FROM ({ACCEPTED_LINES})"

INFERRED_TYPES = f"""{_WELL_FORMED_LINES}
SELECT file_name, column_no, column_name, count(*) - count(value) AS missing_count,
    CASE
        WHEN bool_and(coalesce(regexp_full_match(value, '{_INTEGER_PATTERN}'), false) AND try_cast(value AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(value IS NULL OR regexp_full_match(value, '{_DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM {cells("lines", _COLUMNS, "file_name", "VARCHAR")}
GROUP BY file_name, column_no, column_name
"""

EXPORTED_APPLICATIONS = f"""
SELECT * REPLACE ({select_list({column: f"nullif({column}, '')" for column in APPLICATION_STRING_COLUMNS})}) FROM {APPLICATIONS}
"""


def _build_key_integrity_query(name: str) -> str:
    parent, join_key = (
        ("bureau", "sk_id_bureau")
        if name == "bureau_balance"
        else (APPLICATIONS, "sk_id_curr")
    )
    return f"""
SELECT '{name}' AS table_name, '{join_key}' AS key_column, count(*) AS row_count, count(DISTINCT {join_key}) AS key_count,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {name} GROUP BY {join_key})) AS max_rows_per_key,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source_table_sql(name)})) AS repeated_rows,
    count(*) FILTER (orphan) AS orphan_rows,
    count(DISTINCT {join_key}) FILTER (orphan) AS orphan_keys,
    (SELECT count(DISTINCT {join_key}) FROM {parent} ANTI JOIN {name} USING ({join_key})) AS parents_without_rows
FROM (SELECT {join_key}, {join_key} NOT IN (SELECT {join_key} FROM {parent}) AS orphan FROM {name})
"""


KEY_INTEGRITY = union(map(_build_key_integrity_query, HISTORY_TABLES))
