"""Aggregate expressions.

All support partial aggregation, so rows are combined map-side before the shuffle, and any number
of them can share one ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from riskframe.functions.scalar import ratio, rescale
from riskframe.functions.sql import Scalar, literal, quoted

StatisticSpec = Mapping[str, Iterable[str]]

# The mean is written as sum / count so it reuses the partial aggregates shuffled for those statistics.
# Merging partial moments leaves a tiny variance for constant values, so force it to 0 when min equals max.
_STATISTICS = {
    "count": "count({0})",
    "mean": "try_divide(sum({0}), count({0}))",
    "min": "min({0})",
    "max": "max({0})",
    "sum": "coalesce(sum({0}), 0D)",
    "var": "var_samp({0}) * int(min({0}) < max({0}))",
    "std": "stddev_samp({0}) * int(min({0}) < max({0}))",
    "std_pop": "stddev_pop({0}) * int(min({0}) < max({0}))",
}


def statistic_expr(name: str, value: str) -> str:
    """Compute the named statistic over non-null values cast to double. Count and sum are 0 if there are none."""
    if name not in _STATISTICS:
        raise ValueError(
            f"unknown statistic {name!r}; choose from {', '.join(_STATISTICS)}"
        )
    return f"({_STATISTICS[name].format(f'double({value})')})"


def statistic_exprs(spec: StatisticSpec, prefix: str = "") -> dict[str, str]:
    """Build an expression for each column and statistic in ``spec``, keyed by ``<prefix><column>_<statistic>``."""
    return {
        f"{prefix}{column}_{name}": statistic_expr(name, quoted(column))
        for column, names in spec.items()
        for name in names
    }


def count_where(condition: str, empty: Scalar = None) -> str:
    """Count the rows that match the condition, returning ``empty`` if none match."""
    return f"if(count_if({condition}) = 0, {literal(empty)}, count_if({condition}))"


def sum_where(value: str, condition: str) -> str:
    """Sum ``value`` over matching rows, returning null if none match and 0 if all matching values are null."""
    return f"sum(if({condition}, coalesce(double({value}), 0D), NULL))"


def rate_where(condition: str, empty: Scalar = None) -> str:
    """Return the fraction of rows that match the condition, or ``empty`` if none match."""
    return f"coalesce({count_where(condition)} / count(*), {literal(empty)})"


def ratio_of_sums(numerator: str, denominator: str) -> str:
    """Divide two sums, each ignoring nulls independently. Return null if the denominator sums to zero."""
    return ratio(statistic_expr("sum", numerator), statistic_expr("sum", denominator))


def scaled_sum(value: str, divisor: float) -> str:
    """Divide the sum by a constant, e.g. to convert days to half-years."""
    return rescale(statistic_expr("sum", value), divisor)


def any_row(condition: str) -> str:
    """Check whether any row matches the condition. The result is never null."""
    return f"coalesce(bool_or({condition}), FALSE)"


def max_ratio(numerator: str, denominator: str) -> str:
    """Return the maximum per-row ratio, ignoring rows with a null operand or a zero denominator."""
    return f"max({ratio(numerator, denominator)})"
