"""Aggregations that produce one row per key.

``aggregate`` accepts any combination of expressions from ``riskframe.functions.aggregate`` and computes
them in a single ``groupBy``. Rows with a null key are excluded.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.aggregate import StatisticSpec, statistic_exprs
from riskframe.functions.sql import alias_expressions, quoted
from riskframe.operators.columns import numeric_columns, project, select_columns


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute the named aggregates per key, or over the whole DataFrame if ``keys`` is empty."""
    if not keys:
        return project(df, aggregates)
    return (
        _drop_null_keys(df, keys)
        .groupBy(*map(quoted, keys))
        .agg(*map(expr, alias_expressions(aggregates)))
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys."""
    return select_columns(_drop_null_keys(df, keys), keys).distinct()


def group_size(
    df: DataFrame, keys: Sequence[str], output_column: str = "row_count"
) -> DataFrame:
    """Count the rows for each key."""
    return aggregate(df, keys, {output_column: "count(*)"})


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Compute the exact number of distinct non-null values per key.

    Run this separately from a wide ``aggregate``: a distinct count needs a second shuffle, which
    would also include every other statistic in the same ``groupBy``.
    """
    return aggregate(df, keys, {output_column: f"count(DISTINCT {quoted(column)})"})


def aggregate_by_spec(
    df: DataFrame, keys: Sequence[str], spec: StatisticSpec, prefix: str = ""
) -> DataFrame:
    """Compute the statistics in ``spec`` per key, as columns named ``<prefix><column>_<statistic>``."""
    return aggregate(df, keys, statistic_exprs(spec, prefix))


def aggregate_numeric(
    df: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str],
    prefix: str = "",
    exclude: Collection[str] = (),
    extra_aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``statistics`` for numeric columns not in ``keys`` or ``exclude``, followed by ``extra_aggregates``."""
    spec = dict.fromkeys(numeric_columns(df, {*keys, *exclude}), statistics)
    aggregates = {**statistic_exprs(spec, prefix), **(extra_aggregates or {})}
    return aggregate(df, keys, aggregates) if aggregates else distinct_keys(df, keys)


def rollup_through(
    child_df: DataFrame,
    parent_df: DataFrame,
    parent_key: str,
    root_key: str,
    child_aggregates: Mapping[str, str],
    root_aggregates: Mapping[str, str],
) -> DataFrame:
    """Aggregate child rows by parent, then parent rows by root, e.g. reports to loans to applicants.

    ``root_aggregates`` can reference the parent columns and the child aggregates, which are null for a parent
    without children. Parents are weighted equally regardless of child count. Children are aggregated
    before the join, so the join key is unique on both sides and there is no skew.
    """
    per_parent_df = aggregate(child_df, [parent_key], child_aggregates)
    return aggregate(
        parent_df.join(per_parent_df, parent_key, "left"), [root_key], root_aggregates
    )


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
