"""Skew-tolerant window aggregates that append group statistics to each row.

A SQL window partitioned by the key would shuffle all rows for a key to one task. These operators aggregate
first and join the result back, so they scale even with heavily skewed keys. Rows with a null key
get nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.aggregate import StatisticSpec, statistic_exprs
from riskframe.functions.sql import quoted
from riskframe.operators.columns import select_columns
from riskframe.operators.grouping import aggregate
from riskframe.operators.joins import (
    GROUP_SIZE,
    hot_keys_from_counts,
    join_with_hot_keys,
)
from riskframe.sources.storage import checkpointed


def window_aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Append the named aggregates, computed over each row's entire group."""
    group_aggregates = aggregate(df, keys, {**aggregates, GROUP_SIZE: "count(*)"})
    return select_columns(
        join_group_aggregates(df, group_aggregates, keys), [*df.columns, *aggregates]
    )


def join_group_aggregates(
    df: DataFrame, group_aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's aggregates, using their ``GROUP_SIZE`` column to detect hot keys."""
    group_aggregates = checkpointed(group_aggregates)
    return join_with_hot_keys(
        df,
        group_aggregates.drop(GROUP_SIZE),
        keys,
        hot_keys=hot_keys_from_counts(group_aggregates, keys),
    )


def window_count(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Append the column's non-null count within each row's group."""
    return window_aggregate(df, keys, {name: f"count({quoted(column)})"})


def window_stats(df: DataFrame, keys: Sequence[str], spec: StatisticSpec) -> DataFrame:
    """Append the requested statistics for each row's group, named ``<column>_<statistic>``."""
    return window_aggregate(df, keys, statistic_exprs(spec))
