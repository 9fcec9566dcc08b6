"""Shared helpers for the ``*_sql`` modules, whose DuckDB SQL expects a view named after each source table."""

from __future__ import annotations

from collections.abc import Iterable

from riskframe.sources.schemas import ID_COLUMNS, LABEL_COLUMN, SCHEMAS

STATISTIC_TEMPLATES = {
    "count": "count({0})",
    "mean": "avg({0})",
    "min": "min({0})::DOUBLE",
    "max": "max({0})::DOUBLE",
    "sum": "coalesce(sum({0}), 0)::DOUBLE",
    "var": "CASE WHEN count({0}) > 1 AND min({0}) = max({0}) THEN 0 ELSE var_samp({0}) END",
}


def get_columns_by_type(table_name: str, *types: str) -> list[str]:
    """Return the names of a source table's columns of the given types."""
    return [
        field.name
        for field in SCHEMAS[table_name]
        if field.dataType.simpleString() in types
    ]


def get_measure_columns(table_name: str) -> list[str]:
    """Return a source table's numeric columns, excluding IDs and the label."""
    return [
        column
        for column in get_columns_by_type(table_name, "int", "bigint", "double")
        if column not in (*ID_COLUMNS, LABEL_COLUMN)
    ]


def source_table_sql(table_name: str) -> str:
    """Return SQL for a source table with NaN replaced by null."""
    replacements = ", ".join(
        f"if(isnan({column}), NULL, {column}) AS {column}"
        for column in get_columns_by_type(table_name, "double")
    )
    return (
        f"(SELECT * REPLACE ({replacements}) FROM {table_name})"
        if replacements
        else table_name
    )


def cells(
    relation: str, columns: Iterable[str], keep: str = "", value_type: str = "DOUBLE"
) -> str:
    """Return SQL that unpivots columns, nulls included, to ``keep``, ``column_no``, ``column_name`` and ``value``."""
    structs = ", ".join(
        f"{{'column_no': {column_no}, 'column_name': '{column}', 'value': {column}::{value_type}}}"
        for column_no, column in enumerate(columns, 1)
    )
    return f"(SELECT {keep + ', ' if keep else ''}unnest([{structs}], recursive := true) FROM {relation})"


def statistic_exprs(prefix: str, columns: Iterable[str], stats: str) -> dict[str, str]:
    """Map feature names to aggregate expressions for each column and each of the space-separated ``stats``."""
    return {
        f"{prefix}{column}_{stat}": STATISTIC_TEMPLATES[stat].format(column)
        for column in columns
        for stat in stats.split()
    }


def select_list(expressions: dict[str, str]) -> str:
    """Format aliased expressions as a SELECT list."""
    return ", ".join(
        f"{expression} AS {alias}" for alias, expression in expressions.items()
    )


def union(queries: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def pearson_expr(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation over complete pairs, which is null if either column is constant on them."""
    non_constant_check = (
        "min({0}) FILTER ({1} IS NOT NULL) < max({0}) FILTER ({1} IS NOT NULL)"
    )
    return f"CASE WHEN {non_constant_check.format(x, y)} AND {non_constant_check.format(y, x)} THEN corr({x}, {y}) END"


LABELLED_APPLICATIONS = source_table_sql("application_train")
APPLICATIONS = f"(FROM {LABELLED_APPLICATIONS} UNION ALL BY NAME SELECT *, 2 AS target FROM {source_table_sql('application_test')})"
BUREAU = source_table_sql("bureau")
PAYMENTS = source_table_sql("installments_payments")
APPLICATION_NUMERIC_COLUMNS = get_measure_columns("application_train")
APPLICATION_STRING_COLUMNS = get_columns_by_type("application_train", "string")

AGE_EXPR = "days_birth / -365.0::DOUBLE + 0"
YEARS_EMPLOYED_OR_ZERO_EXPR = (
    "if(days_employed = 365243, 0, days_employed) / -365.0::DOUBLE + 0"
)
CONTACT_COUNT_EXPR = "flag_mobil + flag_emp_phone + flag_work_phone + flag_cont_mobile + flag_phone + flag_email"


def build_missing_counts_query(table_name: str) -> str:
    """Return SQL for ``column_name``, ``row_count`` and ``missing_count`` of a source table or all ``applications``."""
    relation, schema_name = (
        (APPLICATIONS, "application_train")
        if table_name == "applications"
        else (source_table_sql(table_name), table_name)
    )
    structs = ", ".join(
        f"{{'column_name': '{column}', 'row_count': count(*), 'missing_count': count(*) - count({column})}}"
        for column in SCHEMAS[schema_name].names
    )
    return f"(SELECT unnest([{structs}], recursive := true) FROM {relation})"
