"""Row filters and value-level cleaning. These operators never shuffle, and all support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from riskframe.functions.scalar import (
    bin_number,
    equals,
    nan_to_null,
    ratio,
    recode,
    replace_sentinel,
)
from riskframe.functions.sql import Scalar, literal, literals, quoted
from riskframe.operators.columns import derive, numeric_columns, text_columns


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return derive(df, {name: nan_to_null(quoted(name)) for name in float_columns})


def filter_rows(
    df: DataFrame, column: str, value: Scalar, negate: bool = False
) -> DataFrame:
    """Return rows where ``column`` equals ``value``, or all other rows (including nulls) if ``negate`` is set."""
    if negate:
        return df.filter(f"NOT {equals(quoted(column), value)}")
    return df.filter(f"{quoted(column)} = {literal(value)}")


def lookup_entity(df: DataFrame, key: str, value: Scalar) -> DataFrame:
    """Return all rows for one entity. Predicate pushdown lets the scan skip row groups without the key."""
    return filter_rows(df, key, value)


def recode_values(
    df: DataFrame, mappings: Mapping[str, Mapping[Scalar, Scalar]], strict: bool = False
) -> DataFrame:
    """Recode each listed column using its mapping. Unmapped values become null, or raise an error if ``strict``."""
    return derive(
        df,
        {
            name: recode(quoted(name), mapping, strict)
            for name, mapping in mappings.items()
        },
    )


def sentinel_to_null(df: DataFrame, sentinels: Mapping[str, Scalar]) -> DataFrame:
    """Replace each listed column's missing-value sentinel with null."""
    return derive(
        df,
        {
            name: replace_sentinel(quoted(name), sentinel)
            for name, sentinel in sentinels.items()
        },
    )


def overwrite_where(
    df: DataFrame, column: str, condition: str, value: Scalar
) -> DataFrame:
    """Set ``column`` to ``value`` in rows that match ``condition``."""
    return derive(df, {column: f"if({condition}, {literal(value)}, {quoted(column)})"})


def flag_anomaly(df: DataFrame, column: str, sentinel: Scalar) -> DataFrame:
    """Add a ``<column>_anomaly`` flag that is true where the column equals ``sentinel``. Nulls yield false."""
    return derive(df, {f"{column}_anomaly": equals(quoted(column), sentinel)})


def fill_constant(
    df: DataFrame, value: Scalar, columns: Iterable[str] | None = None
) -> DataFrame:
    """Fill nulls with a constant. Defaults to all string or all numeric columns, matching the type of ``value``."""
    if columns is None:
        columns = text_columns(df) if isinstance(value, str) else numeric_columns(df)
    return derive(
        df, {name: f"coalesce({quoted(name)}, {literal(value)})" for name in columns}
    )


def replace_infinite(
    df: DataFrame, columns: Iterable[str], value: float = 0.0
) -> DataFrame:
    """Replace positive infinity with ``value``. Negative infinity is left unchanged."""
    return derive(
        df,
        {name: replace_sentinel(quoted(name), float("inf"), value) for name in columns},
    )


def log1p_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply ln(1 + x) to the given columns. The result is null for x <= -1."""
    return derive(df, {name: f"log1p({quoted(name)})" for name in columns})


def bin_values(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Add ``bin_no``, ``lower_edge`` and ``upper_edge`` for each value's right-closed bin; null if out of range."""
    edges_array = f"array({literals(map(float, edges))})"
    binned_df = derive(df, {"bin_no": bin_number(quoted(column), edges)})
    return derive(
        binned_df,
        {
            "lower_edge": f"get({edges_array}, bin_no - 1)",
            "upper_edge": f"get({edges_array}, bin_no)",
        },
    )


def add_payment_features(df: DataFrame, paid: str, due: str) -> DataFrame:
    """Add ``payment_ratio`` (paid / due) and ``payment_diff`` (due - paid)."""
    paid, due = quoted(paid), quoted(due)
    return derive(
        df, {"payment_ratio": ratio(paid, due), "payment_diff": f"{due} - {paid}"}
    )
