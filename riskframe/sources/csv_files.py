"""Read and write CSV files and directories with headers, preserving their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from riskframe.functions.fields import (
    MISSING_TOKENS,
    is_decimal,
    try_parse,
    nullify_missing_tokens,
)
from riskframe.functions.sql import case_when, literal, quoted
from riskframe.operators.cleaning import nans_to_null
from riskframe.operators.columns import project, deduplicate_column_names, text_columns
from riskframe.operators.grouping import aggregate
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.reshaping import map_positions_to_names, unpivot_columns
from riskframe.session import bind_to_isolated_session
from riskframe.sources.storage import exists, is_directory, write_text

# A multiline CSV file is not splittable and is read by a single task, so keep output files small.
MAX_RECORDS_PER_FILE = 500_000

# The session config key and the marker file that indicate quoted fields may span lines.
LINE_BREAKS_KEY = "spark.riskframe.csv.lineBreaks"
_LINE_BREAKS_MARKER = "_LINE_BREAKS"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true"}
_INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of UTF-8 CSV files with headers. Nulls and empty strings both become empty fields."""
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=MAX_RECORDS_PER_FILE
    ).mode(mode).csv(path)
    if text_columns(df) or any("\n" in name or "\r" in name for name in df.columns):
        write_text(df.sparkSession, f"{path}/{_LINE_BREAKS_MARKER}", "")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool | None = None,
    open_schema: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with headers. Empty fields and ``missing_tokens`` become null.

    With a schema, a header mismatch or a value that cannot be cast to its type fails the job.
    Without one, types are inferred from all values, which costs an extra scan. With ``open_schema``,
    the schema only sets the types of the columns it names, and the header determines the columns.

    ``multiline`` specifies whether quoted fields may span lines. If so, each file is read by one task. By
    default files are split, unless the session's ``LINE_BREAKS_KEY`` is true or ``write_csv`` has
    left a line-breaks marker in the directory.
    """
    multiline = _has_line_breaks_marker(spark, path) if multiline is None else multiline
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False, mode="FAILFAST"
    )
    if schema is None or open_schema:
        string_df = _nullify_missing_tokens(reader.csv(path), missing_tokens)
        return _cast_to_schema(
            string_df, _infer_schema(string_df, schema or StructType())
        )
    if not missing_tokens:
        return nans_to_null(reader.schema(schema).csv(path))
    # Spark's CSV reader supports only one null token, so to handle several, read the fields as strings and then cast.
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return _cast_to_schema(
        _nullify_missing_tokens(reader.schema(string_schema).csv(path), missing_tokens),
        schema,
    )


def write_matrix_csv(
    matrix: FeatureMatrix, path: str, mode: str = "errorifexists"
) -> None:
    """Write a matrix with one column per feature, preserving exact names, even those that differ only in case.

    Spark only accepts such names in a case-sensitive session, so the write uses an isolated session.
    """
    write_csv(
        bind_to_isolated_session(matrix.to_wide(), _CASE_SENSITIVE_SETTINGS).toDF(
            *matrix.other_columns, *matrix.names
        ),
        path,
        mode,
    )


def read_matrix_csv(path: str, like: FeatureMatrix) -> FeatureMatrix:
    """Read the output of ``write_matrix_csv`` using the schema of ``like``, matching columns by position."""
    other_columns = like.other_columns
    feature_fields = [
        StructField(name, DoubleType())
        for name in deduplicate_column_names(like.names, other_columns)
    ]
    spark = like.rows.sparkSession
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=_has_line_breaks_marker(spark, path), mode="FAILFAST"
    )
    wide_df = reader.schema(
        StructType(
            [*(like.rows.schema[name] for name in other_columns), *feature_fields]
        )
    ).csv(path)
    return FeatureMatrix(FeatureMatrix.pack(wide_df, other_columns).rows, like.names)


def infer_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type that can represent every value of each string column, per group.

    A column is ``bigint`` if all values are integers and none is null, ``double`` if all non-null
    values are numeric, and ``string`` otherwise. Returns ``by``, ``column_no``, ``column_name``,
    ``missing_count`` and ``inferred_type``.
    """
    type_expr = case_when(
        [
            (f"count({try_parse('value', LongType())}) = count(*)", "'bigint'"),
            (f"count_if({is_decimal('value')}) = count(value)", "'double'"),
        ],
        "'string'",
    )
    agg_exprs = {"missing_count": "count(*) - count(value)", "inferred_type": type_expr}
    inferred_df = aggregate(
        unpivot_columns(df, by, columns, "string"), [*by, "position"], agg_exprs
    )
    numbered_df = inferred_df.selectExpr(
        *map(quoted, by), "position + 1 AS column_no", "position", *agg_exprs
    )
    return map_positions_to_names(numbered_df, columns)


def _has_line_breaks_marker(spark: SparkSession, path: str) -> bool:
    if spark.conf.get(LINE_BREAKS_KEY, "false").lower() == "true":
        return True
    return is_directory(spark, path) and exists(spark, f"{path}/{_LINE_BREAKS_MARKER}")


def _nullify_missing_tokens(df: DataFrame, missing_tokens: Sequence[str]) -> DataFrame:
    return project(
        df,
        {
            name: nullify_missing_tokens(quoted(name), missing_tokens)
            for name in df.columns
        },
    )


def _infer_schema(df: DataFrame, partial_schema: StructType) -> StructType:
    types = {field.name.lower(): field.dataType for field in partial_schema}
    if untyped_columns := [name for name in df.columns if name.lower() not in types]:
        inferred_rows = infer_types(df, untyped_columns).collect()
        types |= {
            row.column_name.lower(): _INFERRED_TYPES[row.inferred_type]
            for row in inferred_rows
        }
    return StructType(
        [
            StructField(name, types.get(name.lower(), StringType()))
            for name in df.columns
        ]
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return nans_to_null(
        project(df, {field.name: _cast_or_fail(field) for field in schema})
    )


def _cast_or_fail(field: StructField) -> str:
    """Build a cast that raises on invalid values. Outside ANSI mode, a plain cast would silently return null."""
    column = quoted(field.name)
    type_name = field.dataType.simpleString()
    if isinstance(field.dataType, StringType):
        return column
    error_message = literal(f"column {field.name} holds a value that is no {type_name}")
    return f"if({column} IS NULL, NULL, coalesce(try_cast({column} AS {type_name}), raise_error({error_message})))"
