"""Helpers for safely embedding identifiers and literals in SQL strings."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

Scalar = str | int | float | bool | None

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# Spark substitutes ${...} variables anywhere in a SQL string, so dollar signs in data are Unicode-escaped.
_TEXT_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain spaces, dots or quotes."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, str):
        return f"'{value.translate(_TEXT_ESCAPES)}'"
    raise TypeError(f"no SQL constant for a value of type {type(value).__name__}")


def literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array of expressions cast to ``element_type``. Empty input gives a typed empty array."""
    elements = ", ".join(
        f"cast({expression} AS {element_type})" for expression in expressions
    )
    return (
        f"array({elements})" if elements else f"cast(array() AS array<{element_type}>)"
    )


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def over(
    partition_by: Iterable[str], order_by: Iterable[str] = (), frame: str = ""
) -> str:
    """Build a window ``OVER`` clause from partition column names, sort expressions and an optional frame."""
    partition = ", ".join(map(quoted, partition_by))
    order = ", ".join(order_by)
    clauses = [
        partition and f"PARTITION BY {partition}",
        order and f"ORDER BY {order}",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into one row per record of named expressions."""
    structs = ", ".join(
        f"struct({', '.join(alias_expressions(record))})" for record in records
    )
    return f"inline(array({structs}))"
