"""Tests for projections, filters, value cleaning and cohort unions."""

import math

import pytest
from pyspark.errors import PySparkException

from riskframe.operators import cleaning
from riskframe.operators.columns import (
    derive,
    drop_columns,
    rename_columns,
    select_columns,
)
from riskframe.operators.reshaping import split_cohorts, union_cohorts
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def create_single_column_df(data_type, *values):
    return create_df(f"x {data_type}", [(value,) for value in values])


def collect_in_order(df):
    return [tuple(row) if len(row) > 1 else row[0] for row in df.collect()]


def test_columns_are_selected_dropped_and_renamed_by_exact_name():
    df = create_df("`a.b` int, `# c` int, d int", [(1, 2, 3)])
    assert collect_in_order(select_columns(df, ["d", "a.b"])) == [(3, 1)]
    assert drop_columns(df, ["a.b", "# c"]).columns == ["d"]
    assert rename_columns(df, {"d": "a.b", "a.b": "d"}).first().asDict() == {
        "d": 1,
        "# c": 2,
        "a.b": 3,
    }
    with pytest.raises(ValueError, match="same name"):
        rename_columns(df, {"d": "a.b"})


@pytest.mark.parametrize("operator", [select_columns, drop_columns])
def test_unknown_column_raises(operator):
    with pytest.raises(ValueError, match="lacks the columns y"):
        operator(create_single_column_df("int", 1), ["y"])


def test_derive_evaluates_all_expressions_against_input_columns():
    assert collect_in_order(
        derive(create_single_column_df("int", 1), {"x": "x + 10", "y": "x + 1"})
    ) == [(11, 2)]


def test_negated_filter_keeps_nulls():
    genders_df = create_single_column_df("string", "M", "XNA", None)
    assert collect_in_order(
        cleaning.filter_rows(genders_df, "x", "XNA", negate=True)
    ) == ["M", None]
    assert collect_in_order(cleaning.filter_rows(genders_df, "x", "XNA")) == ["XNA"]


def test_unmapped_value_becomes_null_or_raises_in_strict_mode():
    answers_df = create_single_column_df("string", "Y", "N", "y", None)
    mappings = {"x": {"N": 0, "Y": 1}}
    assert collect_in_order(cleaning.recode_values(answers_df, mappings)) == [
        1,
        0,
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="no code for the value y"):
        cleaning.recode_values(answers_df, mappings, strict=True).collect()


def test_sentinel_values_are_flagged_nulled_or_overwritten():
    days_df = create_single_column_df("bigint", -730, 365243, None)
    assert collect_in_order(
        cleaning.flag_anomaly(days_df, "x", 365243).select("x_anomaly")
    ) == [False, True, False]
    assert collect_in_order(cleaning.sentinel_to_null(days_df, {"x": 365243})) == [
        -730,
        None,
        None,
    ]
    assert collect_in_order(cleaning.overwrite_where(days_df, "x", "x > 0", 0)) == [
        -730,
        0,
        None,
    ]


def test_fill_constant_only_fills_columns_of_matching_type():
    df = create_df("n double, t string", [(None, None)])
    assert collect_in_order(cleaning.fill_constant(df, 0)) == [(0.0, None)]
    assert collect_in_order(cleaning.fill_constant(df, "?")) == [(None, "?")]


def test_handles_nan_infinity_and_out_of_domain_log_inputs():
    df = create_single_column_df("double", math.inf, -math.inf, math.nan)
    assert collect_in_order(
        cleaning.replace_infinite(cleaning.nans_to_null(df), ["x"])
    ) == [0.0, -math.inf, None]
    assert collect_in_order(
        cleaning.log1p_columns(
            create_single_column_df("double", math.e - 1, -1.0, -2.0), ["x"]
        )
    ) == [1.0, None, None]


def test_bins_are_right_closed():
    binned_df = cleaning.bin_values(
        create_single_column_df("double", 20.0, 25.0, 25.1, 70.0, 71.0, None),
        "x",
        range(20, 71, 5),
    )
    null_bin = (None, None, None)
    assert collect_in_order(binned_df.drop("x")) == [
        null_bin,
        (1, 20, 25),
        (2, 25, 30),
        (10, 65, 70),
        null_bin,
        null_bin,
    ]


def test_adds_payment_ratio_and_difference():
    payments_df = create_df(
        "paid double, due double", [(30.0, 40.0), (5.0, 0.0), (None, 9.0)]
    )
    features_df = cleaning.add_payment_features(payments_df, "paid", "due").drop(
        "paid", "due"
    )
    assert collect_in_order(features_df) == [(0.75, 10.0), (None, -5.0), (None, None)]


def test_cohorts_round_trip_through_union_by_name_and_split():
    labelled_df = create_df(
        "id int, y int, v string", [(1, 0, "a"), (1, 0, "a"), (2, 1, None)]
    )
    combined_df = union_cohorts(
        labelled_df, create_df("v string, id int", [("c", 3)]), "y"
    )
    assert collect_sorted_rows(combined_df)[-1] == (3, 2, "c")
    assert [
        collect_sorted_rows(cohort_df) for cohort_df in split_cohorts(combined_df, "y")
    ] == [collect_sorted_rows(labelled_df), [(3, "c")]]
