"""Expressions that parse raw CSV fields into typed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import DataType, FractionalType, IntegralType

from riskframe.functions.sql import literal, literals

# Tokens that represent a missing value in input files, in addition to the empty string.
MISSING_TOKENS = ("NA", "N/A", "NaN", "nan", "NULL", "null")

# Stricter than Spark's casts, which also accept padding, type suffixes and words such as "Infinity".
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def nullify_missing_tokens(field: str, missing_tokens: Sequence[str]) -> str:
    """Replace empty strings and exact matches of ``missing_tokens`` with null."""
    return f"if(array_contains(array({literals(['', *missing_tokens])}), {field}), NULL, {field})"


def is_decimal(text: str) -> str:
    """Check whether the text consists of digits with an optional sign, decimal point and exponent."""
    return f"({text} RLIKE {literal(_DECIMAL)})"


def try_parse(text: str, data_type: DataType) -> str:
    """Parse the text as ``data_type``, returning null if it is malformed or out of range."""
    cast_expr = f"try_cast({text} AS {data_type.simpleString()})"
    if isinstance(data_type, IntegralType):
        return f"if({text} RLIKE {literal(_INTEGER)}, {cast_expr}, NULL)"
    if isinstance(data_type, FractionalType):
        return f"if({is_decimal(text)} AND abs({cast_expr}) < {literal(float('inf'))}, {cast_expr}, NULL)"
    return cast_expr
