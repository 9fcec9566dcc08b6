"""Joins against tables that are unique on the join key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import IntegralType

from riskframe.functions.sql import quoted
from riskframe.operators.columns import (
    derive,
    numeric_columns,
    project,
    select_columns,
    text_columns,
)
from riskframe.operators.grouping import aggregate, distinct_keys, group_size
from riskframe.sources.storage import create_lookup_table

# Row count above which a key is hot. Only the MAX_HOT_KEYS most frequent keys are handled separately,
# which bounds the broadcast size and leaves no other key with more than 1 / MAX_HOT_KEYS of the rows.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 4096

MAX_BROADCAST_ROWS = 200_000

# Grouping after a repartition buffers a task's rows twice, so keep each range well below half an input partition.
RANGES_PER_PARTITION = 4

GROUP_SIZE = "_group_size"


def attach_features(
    base_df: DataFrame, feature_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join feature tables onto a base table. All inputs must have one row per key.

    All joins use the same key, so the base is shuffled once and each aggregated table keeps the partitioning
    from its own ``groupBy``. For a base with many rows per key, use ``join_with_hot_keys``.
    """
    for feature_df in feature_dfs:
        duplicate_columns = {name.lower() for name in base_df.columns} & {
            name.lower() for name in feature_df.columns if name != key
        }
        if duplicate_columns:
            raise ValueError(
                f"both sides of the join have the columns {', '.join(sorted(duplicate_columns))}"
            )
        base_df = base_df.join(feature_df, key, "left")
    return base_df


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it has at most ``max_rows`` rows; otherwise return it unchanged.

    Spark would only learn the size of a computed table after also shuffling the other side of the join.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
        if len(arrow_table) <= max_rows
        else df
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], above: int = HOT_KEY_ROWS
) -> list[Row]:
    """Return the most frequent keys with more than ``above`` rows, up to ``MAX_HOT_KEYS``."""
    return hot_keys_from_counts(group_size(rows, keys, GROUP_SIZE), keys, above)


def hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], above: int = HOT_KEY_ROWS
) -> list[Row]:
    """Return hot keys like ``find_hot_keys``, using precomputed row counts from the ``GROUP_SIZE`` column."""
    top_keys_df = (
        counts_df.filter(f"{GROUP_SIZE} > {above}")
        .orderBy(desc(GROUP_SIZE))
        .limit(MAX_HOT_KEYS)
    )
    return select_columns(top_keys_df, keys).collect()


def join_with_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_keys: Sequence[Row] | None = None,
) -> DataFrame:
    """Join a lookup table with one row per key onto detail rows that may be heavily skewed.

    Rows with hot keys avoid a shuffle through a broadcast join with one lookup row per hot key.
    All other rows use a regular join. ``how`` must be ``left`` or ``inner``. Hot keys are detected
    from the data unless provided; they affect only performance, never the result.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be left or inner, not {how!r}")
    keys = list(keys)
    hot_keys = find_hot_keys(rows, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows.join(lookup_df, keys, how)
    hot_keys_df = broadcast(
        create_lookup_table(
            rows.sparkSession, hot_keys, select_columns(rows, keys).schema
        )
    )
    hot_lookup_df = broadcast(lookup_df.join(hot_keys_df, keys, "left_semi"))
    hot_joined_df = rows.join(hot_keys_df, keys, "left_semi").join(
        hot_lookup_df, keys, how
    )
    return (
        rows.join(hot_keys_df, keys, "left_anti")
        .join(lookup_df, keys, how)
        .unionByName(hot_joined_df)
    )


def require_unique_key(
    df: DataFrame, key: str, expected_rows: int | None = None
) -> int:
    """Return the row count, raising if a key is duplicated or null, or if the count differs from ``expected_rows``."""
    row_count, key_count = aggregate(
        df, [], {"rows": "count(*)", "keys": f"count(DISTINCT {quoted(key)})"}
    ).first()
    expected_rows = key_count if expected_rows is None else expected_rows
    if not row_count == key_count == expected_rows:
        raise ValueError(
            f"expected {expected_rows} rows, one per {key}, but found {row_count} rows with {key_count} keys"
        )
    return row_count


def profile_key_integrity(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    row_id: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Return a one-row referential integrity report: fan-out, duplicate rows, orphans and childless parents.

    ``row_id`` names a column expected to be unique. If it is, there are no duplicates and full rows need not
    be shuffled. ``period`` names an integer column, such as the month of a status report; rows that differ
    only in that column are combined before the shuffle. Both affect only performance, never the result.
    """
    if row_id is not None and _is_unique(child_df, row_id):
        counts_df = project(child_df, {"_rows": "1L", "_distinct": "1"}, keep=[key])
    elif period not in (None, key) and isinstance(
        child_df.schema[period].dataType, IntegralType
    ):
        counts_df = _count_periods(child_df, period)
    else:
        counts_df = _count_duplicates(child_df, key)
    per_key_df = aggregate(
        counts_df, [key], {"all_rows": "sum(_rows)", "distinct_rows": "sum(_distinct)"}
    )
    parent_keys_df = distinct_keys(parent_df, [key]).selectExpr(
        "*", "TRUE AS has_parent"
    )
    return aggregate(
        per_key_df.join(parent_keys_df, key, "full"),
        [],
        {
            "row_count": "coalesce(sum(all_rows), 0)",
            "key_count": "count(all_rows)",
            "max_rows_per_key": "coalesce(max(all_rows), 0)",
            "repeated_rows": "coalesce(sum(all_rows - distinct_rows), 0)",
            "orphan_rows": "coalesce(sum(all_rows) FILTER (WHERE has_parent IS NULL), 0)",
            "orphan_keys": "count_if(has_parent IS NULL)",
            "parents_without_rows": "count_if(all_rows IS NULL)",
        },
    )


def _is_unique(df: DataFrame, column: str) -> bool:
    return (
        aggregate(df, [], {"is_unique": f"count(DISTINCT {quoted(column)}) = count(*)"})
        .first()
        .is_unique
    )


def _count_periods(df: DataFrame, period: str) -> DataFrame:
    """Count total (``_rows``) and distinct (``_distinct``) rows in groups that match on all columns but ``period``.

    Uses an exact bitmap distinct count: each period has its own bit in a 64-period bucket, so rows are
    combined map-side. Rows with a null period form a separate bucket and count as one distinct row.
    """
    group_columns = [quoted(name) for name in df.columns if name != period]
    bucket = f"shiftright({quoted(period)}, 6)"
    bitmask = f"shiftleft(1L, int(pmod({quoted(period)}, 64)))"
    grouped = derive(df, {"_block": bucket}).groupBy(*group_columns, "_block")
    return grouped.agg(
        expr("count(*) AS _rows"),
        expr(f"coalesce(bit_count(bit_or({bitmask})), 1) AS _distinct"),
    )


def _count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return each distinct row with its occurrence count in ``_rows`` and ``_distinct`` set to 1.

    Hashing the full row would spread every key across all tasks. Range partitioning co-locates a key's rows, so
    they compress better and aggregate without being reshuffled, while the other columns split hot keys across tasks.
    """
    range_columns = [key, *numeric_columns(df, [key]), *text_columns(df, [key])]
    num_partitions = RANGES_PER_PARTITION * max(df.rdd.getNumPartitions(), 1)
    partitioned_df = df.repartitionByRange(num_partitions, *map(quoted, range_columns))
    return partitioned_df.groupBy(*map(quoted, df.columns)).agg(
        expr("count(*) AS _rows"), expr("1 AS _distinct")
    )
