"""Tests for SQL identifier and literal escaping, and for null and boundary handling in scalar expressions."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.functions import scalar
from riskframe.functions.sql import array_of, literal, quoted
from riskframe.operators.columns import deduplicate_column_names
from tests.support import create_df


def evaluate_expression(expression, schema, rows):
    return [
        value for (value,) in create_df(schema, rows).selectExpr(expression).collect()
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(["${spark.app.name}", "\\u0041", "a\\", "''", "\\%_"]),
        max_size=20,
    )
)
def test_string_literals_round_trip(spark, texts):
    assert (
        spark.range(1).selectExpr(array_of(map(literal, texts), "string")).first()[0]
        == texts
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), max_size=20))
def test_double_literals_round_trip(spark, numbers):
    assert (
        spark.range(1).selectExpr(array_of(map(literal, numbers), "double")).first()[0]
        == numbers
    )


def test_deduplicated_column_names_round_trip_through_parquet(spark, tmp_path):
    raw_names = [
        "a",
        "A",
        "a ",
        "a~2",
        "b.c`d",
        "${x}",
        "İ",
        "i",
        "ı",
        "ς",
        "Σ",
        "taken",
    ]
    names = deduplicate_column_names(raw_names, taken=["Taken"])
    assert names[:4] == ["a", "A~2", "a ", "a~2~2"]
    wide_df = spark.range(1).selectExpr(
        *(f"{i} AS {quoted(name)}" for i, name in enumerate(names))
    )
    wide_df.write.parquet(f"{tmp_path}/t")
    assert list(
        spark.read.parquet(f"{tmp_path}/t").selectExpr(*map(quoted, names)).first()
    ) == list(range(len(names)))


@pytest.mark.usefixtures("spark")
class TestRowExpressions:
    def test_days_to_years_avoids_negative_zero(self):
        two_years, zero_years, null_years = evaluate_expression(
            scalar.days_to_years("d"), "d bigint", [(-730,), (0,), (None,)]
        )
        assert (two_years, zero_years, null_years, math.copysign(1, zero_years)) == (
            2.0,
            0.0,
            None,
            1.0,
        )

    def test_ratios_handle_division_by_zero(self):
        rows = [(6.0, 3.0), (1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0)]
        assert evaluate_expression(
            scalar.ratio("a", "b"), "a double, b double", rows
        ) == [2.0, None, None, None, None]
        unbounded = evaluate_expression(
            scalar.unbounded_ratio("a", "b"), "a double, b double", rows
        )
        assert unbounded == [2.0, math.inf, -math.inf, None, None]

    def test_flag_sum_is_null_on_null_input_or_overflow(self):
        flags = [(1, 1), (1, None), (1, 2**31 - 1)]
        assert evaluate_expression(
            scalar.flag_sum(["a", "b"]), "a int, b int", flags
        ) == [2, None, None]

    def test_only_three_exact_statuses_are_not_late(self):
        statuses = [(status,) for status in ("C", "0", "X", "1", "c", "C ", None)]
        assert evaluate_expression(
            scalar.status_to_late("s"), "s string", statuses
        ) == [0, 0, 0, 1, 1, 1, 1]

    def test_bin_number_requires_ascending_edges(self):
        with pytest.raises(ValueError, match="ascending"):
            scalar.bin_number("x", [1, 1, 2])
