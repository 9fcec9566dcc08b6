"""Select, rename and derive columns. Each operator is a single projection, regardless of table width."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StringType

from riskframe.functions.sql import alias_expressions, quoted

_EXACT_NAME = "exact_name"


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise a ``ValueError`` listing all missing columns, if there are any."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in exclude
    ]


def project(
    df: DataFrame, expressions: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by one column per named expression."""
    return df.selectExpr(*map(quoted, keep), *alias_expressions(expressions))


def derive(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns in place and append new ones. All expressions are evaluated against the input."""
    if not expressions:
        return df
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *alias_expressions(expressions))
    select_exprs = {name: quoted(name) for name in df.columns} | dict(
        zip(expressions, alias_expressions(expressions))
    )
    return df.selectExpr(*select_exprs.values())


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns in the order given."""
    require_columns(df, columns)
    return project(df, {}, columns)


def drop_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, this raises an error for unknown names."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two columns can swap names."""
    require_columns(df, mapping)
    new_names = [mapping.get(name, name) for name in df.columns]
    if len(set(new_names)) < len(new_names):
        raise ValueError("renaming would give two columns the same name")
    return df if new_names == df.columns else df.toDF(*new_names)


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Convert names derived from data into unique, Spark-safe column names.

    Spark column names are case-insensitive, so duplicates (ignoring case) get the suffix ``~2``,
    ``~3`` and so on. ``${`` is rewritten as ``$_{`` to prevent SQL variable substitution.
    """
    seen = {_fold_case(name) for name in taken}
    unique_names = []
    for name in names:
        base_name = candidate = name.replace("${", "$_{")
        suffix = 1
        while _fold_case(candidate) in seen:
            suffix += 1
            candidate = f"{base_name}~{suffix}"
        seen.add(_fold_case(candidate))
        unique_names.append(candidate)
    return unique_names


def exact_names(df: DataFrame, exclude: Collection[str] = ()) -> dict[str, str]:
    """Map each column name to the exact name used in reports."""
    return {
        field.name: field.metadata.get(_EXACT_NAME, field.name)
        for field in df.schema
        if field.name not in exclude
    }


def with_exact_names(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Store exact column names in the schema metadata, which is preserved in Parquet."""
    annotated_columns = {
        name: col(quoted(name)).alias(name, metadata={_EXACT_NAME: exact_name})
        for name, exact_name in mapping.items()
        if name != exact_name
    }
    return df.withColumns(annotated_columns) if annotated_columns else df


def _fold_case(name: str) -> str:
    """Normalize case to match Java's case-insensitive comparison: uppercase, then lowercase, each character."""
    return "".join(char.upper().casefold()[0] for char in name)
