"""Parse and validate raw CSV lines that may be malformed.

The input has one row per line, with its text in ``raw_line`` and its line number in
``line_no``. All operations run row by row in the JVM and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from riskframe.functions.fields import MISSING_TOKENS, try_parse, nullify_missing_tokens
from riskframe.functions.sql import explode_records, case_when, literal, quoted
from riskframe.operators.columns import project

REASON_COLUMN = "reason"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_UNQUOTE_FIELD_EXPR = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""


def split_lines(
    lines_df: DataFrame,
    columns: Sequence[str],
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Add one string column per field, and a ``reason`` that is null unless the line is malformed.

    Header lines and empty lines are skipped, and short lines are padded with nulls.
    """
    reason_expr = case_when(
        [
            (_field_count_predicate(f"{{0,{len(columns) - 1}}}"), "NULL"),
            (_field_count_predicate("*"), "'too many fields'"),
        ],
        "'unclosed or stray quote'",
    )
    # from_csv accepts stray quotes, drops some control characters and can leak text into the next line.
    raw_fields_expr = (
        f"regexp_extract_all(raw_line || ',', {literal(f'({_FIELD_PATTERN}),')})"
    )
    unquoted_expr = f"transform({raw_fields_expr}, field -> {_UNQUOTE_FIELD_EXPR})"
    fields_expr = f"transform({unquoted_expr}, text -> {nullify_missing_tokens('text', missing_tokens)})"
    # A generator evaluates these columns once. With plain aliases, a later filter would inline them at every reference.
    records_df = lines_df.filter("line_no != 1 AND raw_line != ''")
    split_df = records_df.selectExpr(
        "*", explode_records([{"_fields": fields_expr, REASON_COLUMN: reason_expr}])
    )
    column_exprs = {name: f"get(_fields, {i})" for i, name in enumerate(columns)}
    return project(
        split_df, column_exprs | {REASON_COLUMN: REASON_COLUMN}, keep=lines_df.columns
    )


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    required: Sequence[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Add one typed column per field, and a ``reason`` that is null unless the line is rejected.

    A line is rejected if it is malformed, is missing a required field or contains an unparseable number.
    """
    parse_exprs = {
        field.name: try_parse(quoted(field.name), field.dataType) for field in schema
    }
    typed_df = split_lines(lines_df, schema.names, missing_tokens).selectExpr(
        "*",
        explode_records(
            [{f"_typed_{name}": expr for name, expr in parse_exprs.items()}]
        ),
    )
    rejection_rules = [(f"{REASON_COLUMN} IS NOT NULL", REASON_COLUMN)]
    rejection_rules += [
        (f"{quoted(name)} IS NULL", literal(f"no {name}")) for name in required
    ]
    rejection_rules += [
        (
            f"{quoted(field.name)} IS NOT NULL AND {quoted(f'_typed_{field.name}')} IS NULL",
            literal(f"unreadable number in {field.name}"),
        )
        for field in schema
        if not isinstance(field.dataType, StringType)
    ]
    return typed_df.selectExpr(
        *map(quoted, lines_df.columns),
        *(f"{quoted(f'_typed_{name}')} AS {quoted(name)}" for name in parse_exprs),
        f"{case_when(rejection_rules)} AS {REASON_COLUMN}",
    )


def _field_count_predicate(quantifier: str) -> str:
    pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}+\z"
    return f"raw_line RLIKE {literal(pattern)}"
