"""Union and unpivot operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from riskframe.functions.sql import array_of, literal, quoted
from riskframe.operators.cleaning import filter_rows
from riskframe.operators.columns import derive

# Sentinel label for rows with an unknown outcome, distinct from the class labels 0 and 1.
UNLABELLED = 2


def union_cohorts(
    labelled: DataFrame, unlabelled: DataFrame, label: str, marker: int = UNLABELLED
) -> DataFrame:
    """Union both cohorts by column name so they share preprocessing. Unlabelled rows get ``marker`` as their label."""
    return labelled.unionByName(
        derive(unlabelled, {label: literal(marker)}), allowMissingColumns=True
    )


def labelled_rows(df: DataFrame, label: str, marker: int = UNLABELLED) -> DataFrame:
    """Return the labelled rows of the combined cohorts."""
    return filter_rows(df, label, marker, negate=True)


def unlabelled_rows(df: DataFrame, label: str, marker: int = UNLABELLED) -> DataFrame:
    """Return the unlabelled rows of the combined cohorts, without the label column."""
    return filter_rows(df, label, marker).drop(label)


def split_cohorts(
    df: DataFrame, label: str, marker: int = UNLABELLED
) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``union_cohorts`` back into labelled and unlabelled rows."""
    return labelled_rows(df, label, marker), unlabelled_rows(df, label, marker)


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(
    tables: Mapping[str, DataFrame], name: str = "table_name"
) -> DataFrame:
    """Union the tables, adding a leading column with each row's source table name."""
    return union_by_name(
        df.selectExpr(f"{literal(source)} AS {quoted(name)}", "*")
        for source, df in tables.items()
    )


def unpivot_columns(
    df: DataFrame,
    keep: Sequence[str],
    columns: Iterable[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to rows of ``keep``, ``position`` (the zero-based index into ``columns``) and ``value``.

    Grouping by position is much cheaper than grouping by name; ``map_positions_to_names`` restores the names.
    """
    values = array_of(map(quoted, columns), value_type)
    return df.selectExpr(
        *map(quoted, keep), f"posexplode({values}) AS (position, value)"
    )


def map_positions_to_names(
    df: DataFrame, names: Iterable[str], name: str = "column_name"
) -> DataFrame:
    """Replace the ``position`` column from ``unpivot_columns`` with the corresponding column name."""
    lookup = f"{array_of(map(literal, names), 'string')}[position]"
    return derive(df, {"position": lookup}).withColumnRenamed("position", name)


def to_long(
    df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    name: str = "column_name",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to long format with ``keep``, the column name and ``value``, preserving nulls."""
    return map_positions_to_names(
        unpivot_columns(df, keep, columns, value_type), columns, name
    )
