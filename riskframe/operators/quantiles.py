"""Exact and approximate quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.sql import literal, literals, quoted
from riskframe.operators.columns import derive
from riskframe.operators.grouping import aggregate, group_size
from riskframe.operators.ordering import running_total, range_partition
from riskframe.sources.storage import checkpointed

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
FREQUENCY_COLUMN = "_copies"

# A KLL sketch of this size uses at most 400 kB and has a rank error below 0.0003 with 99% confidence.
SKETCH_SIZE = 16_384

# Pre-merge each group's sketches in buckets so that no single task receives a sketch from every partition.
MERGE_BUCKET_EXPR = "spark_partition_id() % 512"


def exact_quantiles(
    df: DataFrame, by: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return exact quantiles: one row per group that has values, and one column per named probability q.

    The quantile is at zero-based position ``q * (n - 1)`` of the n sorted values, linearly
    interpolated between the two adjacent values.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This function
    pre-aggregates value counts map-side, range-partitions the counts across the cluster,
    and sorts only the few partitions that contain a target position.
    """
    return compute_quantiles_from_counts(
        compute_value_counts(df, by, column), by, column, probabilities
    )


def compute_value_counts(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return per-group value counts in ``FREQUENCY_COLUMN``, range-partitioned and checkpointed."""
    return checkpointed(
        range_partition(group_size(df, [*by, column], FREQUENCY_COLUMN), by, [column])
    )


def compute_quantiles_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles from the output of ``compute_value_counts``."""
    if not all(0 <= q <= 1 for q in probabilities.values()):
        raise ValueError("probabilities lie from 0 to 1")
    positions = {
        name: f"({literal(float(q))} * (group_total - 1))"
        for name, q in probabilities.items()
    }
    slice_filter = " OR ".join(
        f"(ceil({pos}) >= slice_start AND floor({pos}) < slice_end)"
        for pos in positions.values()
    )
    ranked = running_total(
        counts, by, [column], FREQUENCY_COLUMN, only_slices=slice_filter
    )

    def value_at_expr(index: str) -> str:
        return f"max(if({index} >= running_total - {FREQUENCY_COLUMN} AND {index} < running_total, {quoted(column)}, NULL))"

    def interpolation_expr(pos: str) -> str:
        lower = value_at_expr(f"floor({pos})")
        upper = value_at_expr(f"ceil({pos})")
        return f"if({lower} = {upper}, {lower}, {lower} + (double({upper}) - {lower}) * max({pos} - floor({pos})))"

    return aggregate(
        ranked, by, {name: interpolation_expr(pos) for name, pos in positions.items()}
    )


def sketch_quantiles(
    df: DataFrame, by: Sequence[str], column: str, probabilities: Iterable[float]
) -> DataFrame:
    """Return approximate quantiles for each group that has values, using one scan and shuffling only sketches.

    ``value_count``, ``mean_value``, ``min_value`` and ``max_value`` are exact. ``quantiles`` is an array
    of values from the group whose ranks are close to the requested ones (Karnin, Lang and Liberty, 2016).
    """
    value = f"double({quoted(column)})"
    partial_aggregates = aggregate(
        derive(df.filter(f"{value} IS NOT NULL"), {"_part": MERGE_BUCKET_EXPR}),
        [*by, "_part"],
        {
            "_count": "count(*)",
            "_sum": f"sum({value})",
            "_min": f"min({value})",
            "_max": f"max({value})",
            "_sketch": f"kll_sketch_agg_double({value}, {SKETCH_SIZE})",
        },
    )
    ranks = f"array({literals(map(float, probabilities))})"
    quantiles = f"kll_sketch_get_quantile_double(kll_merge_agg_double(_sketch, {SKETCH_SIZE}), {ranks})"
    merge_exprs = {
        "value_count": "sum(_count)",
        "mean_value": "sum(_sum) / sum(_count)",
        "min_value": "min(_min)",
        "max_value": "max(_max)",
        "quantiles": f"if(count(*) > 0, {quantiles}, NULL)",
    }
    return aggregate(partial_aggregates, by, merge_exprs)
