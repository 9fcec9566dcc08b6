"""Top-k rows, row numbers and running totals, without sorting an entire group in a single task.

A sort order is a list of column names; a leading ``-`` means descending. Nulls always sort last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from riskframe.functions.sql import CUMULATIVE_FRAME, Scalar, over, quoted
from riskframe.operators.cleaning import lookup_entity
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import aggregate
from riskframe.operators.joins import broadcast_if_small
from riskframe.sources.storage import checkpointed

SLICE = "_slice"


def top_k(
    df: DataFrame, order_by: Sequence[str], k: int, name: str = "row_no"
) -> DataFrame:
    """Return the first ``k`` rows in sort order, numbered from 1. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*_sort_columns(order_by)).limit(k)
    return top_df.selectExpr(
        f"{small_group_row_number(order_by)} AS {quoted(name)}", "*"
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows. ``order_by`` is required because a DataFrame has no inherent order."""
    return top_k(df, order_by, n)


def small_group_row_number(order_by: Sequence[str], by: Sequence[str] = ()) -> str:
    """Build a ``row_number`` expression for small groups, such as a list of columns. Each group runs in one task."""
    return f"row_number() {over(by, _sort_clauses(order_by))}"


def range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split the rows into range partitions of roughly equal size and add the partition ID as ``SLICE``.

    A large group spans many partitions. Range boundaries are resampled on every action, so a plan that
    uses the result twice must checkpoint it first.
    """
    partitioned_df = df.repartitionByRange(*map(quoted, by), *_sort_columns(order_by))
    return partitioned_df.selectExpr("*", f"spark_partition_id() AS {SLICE}")


def running_total(
    partitioned_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    only_slices: str = "TRUE",
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight`` within each group, and ``group_total``.

    Expects the checkpointed output of ``range_partition``. Each partition is summed independently and offset
    by the total of the preceding ones. ``only_slices`` is a predicate on ``slice_start``, ``slice_end`` and
    ``group_total``; rows in non-matching partitions count towards the totals, but are neither sorted nor
    returned. The ``by`` columns must not contain nulls.
    """
    slice_key = [*by, SLICE]
    slice_end = f"sum(_slice_weight) {over(by, [SLICE], CUMULATIVE_FRAME)}"
    offsets_df = project(
        aggregate(partitioned_df, slice_key, {"_slice_weight": f"sum({weight})"}),
        {
            "slice_start": f"{slice_end} - _slice_weight",
            "slice_end": slice_end,
            "group_total": f"sum(_slice_weight) {over(by)}",
        },
        keep=slice_key,
    )
    local_cumsum = (
        f"sum({weight}) {over(slice_key, _sort_clauses(order_by), CUMULATIVE_FRAME)}"
    )
    joined_df = partitioned_df.join(
        broadcast_if_small(offsets_df.filter(only_slices)), slice_key
    )
    return project(
        joined_df,
        {"running_total": f"slice_start + {local_cumsum}"},
        keep=[*partitioned_df.columns, "group_total"],
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = (), name: str = "row_no"
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each group. Scales to groups of any size."""
    # Break ties by source partition ID so that heavily duplicated sort keys spread over many partitions.
    salted_df = derive(df, {"_origin": "spark_partition_id()"})
    order_by = [*order_by, "_origin"]
    partitioned_df = checkpointed(range_partition(salted_df, by, order_by))
    return project(
        running_total(partitioned_df, by, order_by, "1"),
        {name: "running_total"},
        keep=df.columns,
    )


def entity_history(
    df: DataFrame,
    key: str,
    value: Scalar,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one entity's rows, numbered in sort order as ``row_no``."""
    return number_rows(lookup_entity(df, key, value), order_by, by)


def _parse_sort_order(order_by: Sequence[str]) -> list[tuple[str, bool]]:
    return [
        (quoted(entry.removeprefix("-")), entry.startswith("-")) for entry in order_by
    ]


def _sort_columns(order_by: Sequence[str]) -> list[Column]:
    return [
        desc_nulls_last(name) if desc else asc_nulls_last(name)
        for name, desc in _parse_sort_order(order_by)
    ]


def _sort_clauses(order_by: Sequence[str]) -> list[str]:
    return [
        f"{name} {'DESC' if desc else 'ASC'} NULLS LAST"
        for name, desc in _parse_sort_order(order_by)
    ]
