"""Mergeable per-key statistics that can be updated incrementally without rescanning old rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.aggregate import statistic_expr
from riskframe.functions.scalar import ratio
from riskframe.functions.sql import alias_expressions, quoted
from riskframe.operators.columns import project
from riskframe.operators.grouping import aggregate

_STATISTIC_TEMPLATES = {
    "count": "{0}.n",
    "mean": ratio("{0}.total", "{0}.n"),
    "min": "{0}.low",
    "max": "{0}.high",
    "sum": "{0}.total",
    "var": "if({0}.n < 2, NULL, if({0}.low = {0}.high, 0D, {0}.m2 / ({0}.n - 1)))",
}


def summarise(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute each key's ``row_count`` and, per column, a struct of count, sum, min, max and sum of squared deviations."""

    def summary_expr(value: str) -> str:
        return _struct_expr(
            n=statistic_expr("count", value),
            total=statistic_expr("sum", value),
            low=statistic_expr("min", value),
            high=statistic_expr("max", value),
            m2=f"coalesce(var_pop({value}) * {statistic_expr('count', value)}, 0D)",
        )

    return aggregate(
        df,
        keys,
        {
            "row_count": "count(*)",
            **{name: summary_expr(quoted(name)) for name in columns},
        },
    )


def merge_summaries(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge the stored and incoming summaries for each key in ``updates``, flagging new keys with ``is_new``.

    Squared deviations are merged following Chan, Golub and LeVeque (1979), which avoids the precision
    loss of a running sum of squares.
    """

    def merge_expr(name: str) -> str:
        old = f"stored.{quoted(name)}"
        new = f"fresh.{quoted(name)}"
        mean_delta = (
            f"{ratio(f'{new}.total', f'{new}.n')} - {ratio(f'{old}.total', f'{old}.n')}"
        )
        m2_correction = ratio(
            f"pow({mean_delta}, 2) * {old}.n * {new}.n", f"{old}.n + {new}.n"
        )
        merged_struct = _struct_expr(
            n=f"{old}.n + {new}.n",
            total=f"{old}.total + {new}.total",
            low=f"least({old}.low, {new}.low)",
            high=f"greatest({old}.high, {new}.high)",
            m2=f"{old}.m2 + {new}.m2 + coalesce({m2_correction}, 0D)",
        )
        return f"if({old} IS NULL, {new}, {merged_struct})"

    metadata_exprs = {
        "is_new": "stored.row_count IS NULL",
        "row_count": "coalesce(stored.row_count, 0) + fresh.row_count",
    }
    joined = updates.alias("fresh").join(stored.alias("stored"), list(keys), "left")
    return project(
        joined, metadata_exprs | {name: merge_expr(name) for name in columns}, keep=keys
    )


def summary_statistic_exprs(
    columns: Sequence[str], statistics: Sequence[str], prefix: str = ""
) -> dict[str, str]:
    """Build expressions that extract statistics from a summary, named ``<prefix><column>_<statistic>``."""
    return {
        f"{prefix}{column}_{name}": _STATISTIC_TEMPLATES[name].format(quoted(column))
        for column in columns
        for name in statistics
    }


def _struct_expr(**fields: str) -> str:
    return f"struct({', '.join(alias_expressions(fields))})"
