"""Scalar (row-level) expressions. Nulls propagate unless stated otherwise."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from riskframe.functions.sql import Scalar, case_when, literal, literals

DAYS_PER_YEAR = 365

# Monthly loan statuses that are not late: closed, paid on time, unknown.
NOT_LATE_STATUSES = ("C", "0", "X")


def nan_to_null(value: str) -> str:
    """Replace NaN with null so aggregates ignore it. Spark would otherwise treat it as the largest number."""
    return f"nanvl({value}, NULL)"


def replace_sentinel(value: str, sentinel: Scalar, replacement: Scalar = None) -> str:
    """Replace ``sentinel`` with ``replacement``, leaving other values unchanged."""
    return f"if({value} = {literal(sentinel)}, {literal(replacement)}, {value})"


def equals(value: str, other: Scalar) -> str:
    """Compare the value to ``other`` using null-safe equality. The result is never null."""
    return f"({value} <=> {literal(other)})"


def recode(value: str, codes: Mapping[Scalar, Scalar], strict: bool = False) -> str:
    """Map the value to its code. Unmapped values become null, or fail the job if ``strict``."""
    cases = [(f"{value} = {literal(old)}", literal(new)) for old, new in codes.items()]
    if strict:
        cases.append(
            (
                f"{value} IS NOT NULL",
                f"raise_error(concat('no code for the value ', {value}))",
            )
        )
    return case_when(cases)


def rescale(value: str, divisor: float) -> str:
    """Divide the value by a constant. Adding zero normalises the -0.0 from ``0 / -n`` to 0.0."""
    return f"(({value}) / {literal(float(divisor))} + 0D)"


def days_to_years(days: str) -> str:
    """Convert a day offset (negative for past dates) to elapsed years."""
    return rescale(days, -DAYS_PER_YEAR)


def ratio(numerator: str, denominator: str) -> str:
    """Divide two values, returning null for a zero denominator."""
    return f"try_divide({numerator}, {denominator})"


def unbounded_ratio(numerator: str, denominator: str) -> str:
    """Divide two values, returning infinity with the numerator's sign for a zero denominator. 0/0 is null."""
    return case_when(
        [
            (f"{denominator} = 0 AND {numerator} > 0", literal(float("inf"))),
            (f"{denominator} = 0 AND {numerator} < 0", literal(float("-inf"))),
        ],
        ratio(numerator, denominator),
    )


def flag_sum(flags: Iterable[str]) -> str:
    """Sum 0/1 flags. Overflow caused by invalid values returns null instead of failing the job."""
    return reduce("try_add({}, {})".format, flags)


def bin_number(value: str, edges: Sequence[float]) -> str:
    """Return the 1-based right-closed bin index, or null at or below the first edge and above the last."""
    if len(edges) < 2 or any(lower >= upper for lower, upper in pairwise(edges)):
        raise ValueError("bins need two or more strictly ascending edges")
    return case_when(
        (f"{value} <= {literal(float(edge))}", literal(index or None))
        for index, edge in enumerate(edges)
    )


def status_to_late(status: str) -> str:
    """Return 1 for a late monthly status and 0 otherwise. A null or unrecognised status counts as late."""
    return f"if({status} IN ({literals(NOT_LATE_STATUSES)}), 0, 1)"


def seeded_hash(values: str, seed: int) -> str:
    """Compute a seeded 64-bit hash of one or more comma-separated expressions."""
    return f"xxhash64({seed}, {values})"


def uniform_draw(values: str, seed: int) -> str:
    """Derive a deterministic pseudorandom number in [0, 1) from the values and the seed."""
    return f"(shiftrightunsigned({seeded_hash(values, seed)}, 11) / {literal(2.0**53)})"
