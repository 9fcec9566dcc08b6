"""Tests for grouped aggregations, joins and per-row group statistics."""

import pytest

from riskframe.functions import aggregate as figures
from riskframe.operators import grouping, joins, windows
from riskframe.operators.columns import project
from riskframe.operators.summaries import (
    merge_summaries,
    summarise,
    summary_statistic_exprs,
)
from riskframe.plans.histories import aggregate_bureau
from tests.support import (
    assert_same_table,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def amounts():
    rows = [
        (1, "a", 5.0),
        (2, "a", 1.0),
        (2, "b", 3.0),
        (3, None, None),
        (None, "a", 7.0),
    ]
    return create_df("k int, kind string, v double", rows)


def test_grouping_excludes_null_keys(amounts):
    assert collect_sorted_rows(grouping.distinct_keys(amounts, ["k"])) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(grouping.group_size(amounts, ["k"])) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted_rows(
        grouping.count_distinct_by(amounts, ["k"], "kind", "kinds")
    ) == [(1, 1), (2, 2), (3, 0)]


def test_aggregates_groups_with_zero_one_or_two_values(amounts):
    aggregated_df = grouping.aggregate_numeric(
        amounts, ["k"], ["count", "sum", "mean", "var"], "p_"
    )
    assert aggregated_df.columns == ["k", "p_v_count", "p_v_sum", "p_v_mean", "p_v_var"]
    assert collect_sorted_rows(aggregated_df) == [
        (1, 1, 5, 5, None),
        (2, 2, 4, 2, 2),
        (3, 0, 0, None, None),
    ]
    with pytest.raises(ValueError, match="unknown statistic"):
        grouping.aggregate_by_spec(amounts, ["k"], {"v": ["mode"]})


def test_constant_values_have_exactly_zero_variance(spark):
    constant_df = spark.range(0, 1001, numPartitions=7).selectExpr(
        "1 AS k", "1234567.89D AS v"
    )
    assert collect_sorted_rows(
        grouping.aggregate_by_spec(constant_df, ["k"], {"v": ["var", "std"]})
    ) == [(1, 0.0, 0.0)]


def test_conditional_aggregates_distinguish_no_match_from_zero(amounts):
    aggregates = {
        "count": figures.count_where("kind = 'b'"),
        "sum": figures.sum_where("v", "k > 1"),
        "rate": figures.rate_where("kind = 'b'"),
        "rate_or_zero": figures.rate_where("kind = 'b'", empty=0.0),
        "any": figures.any_row("v > 4"),
        "halved": figures.scaled_sum("v", 2),
        "steepest": figures.max_ratio("v", "k - 1"),
    }
    assert collect_sorted_rows(grouping.aggregate(amounts, ["k"], aggregates)) == [
        (1, None, None, None, 0.0, True, 2.5, None),
        (2, 1, 4.0, 0.5, 0.5, False, 2.0, 3.0),
        (3, None, 0.0, None, 0.0, False, 0.0, None),
    ]


def test_bureau_reports_aggregate_per_loan_then_per_applicant_without_weighting():
    loans_df = create_df(
        "sk_id_curr bigint, sk_id_bureau bigint, credit_active string, credit_type string, "
        "amt_credit_sum double, amt_credit_sum_debt double",
        [
            (1, 10, "Active", "card", 100, 50),
            (1, 11, "Closed", "car", 300, None),
            (2, 20, "Closed", "card", 200, None),
            (3, 30, "Active", None, 0, 10),
        ],
    )
    statuses = [(10, "C"), (10, "0"), (10, "1"), (10, None), (11, "X"), (30, "2")]
    reports_df = create_df("sk_id_bureau bigint, status string", statuses)
    applicants_df = create_df("sk_id_curr bigint", [(1,), (2,), (3,), (4,)])
    summary_df = joins.attach_features(
        applicants_df, [aggregate_bureau(loans_df, reports_df)], "sk_id_curr"
    ).select(
        "sk_id_curr",
        "loans_count",
        "active_app_count",
        "active_app_credit_amt",
        "bureau_loan_types",
        "bureau_late_ratio_mean",
        "amt_credit_debit_ratio",
        "active_ratio",
    )
    assert collect_sorted_rows(summary_df) == [
        (1, 2, 1, 100, 2, 0.25, 0.125, 0.5),
        (2, 1, None, None, 1, None, 0, None),
        (3, 1, 1, 0, 0, 1, None, 1),
        (4, None, None, None, None, None, None, None),
    ]


def test_attach_features_rejects_duplicate_column_names(amounts):
    with pytest.raises(ValueError, match="both sides"):
        joins.attach_features(amounts, [amounts], "k")


@pytest.mark.parametrize("keys", [[1, 1, 2], [1, 2], [1, 2, 3, 4]])
def test_require_unique_key_rejects_duplicates_or_wrong_row_count(keys):
    with pytest.raises(ValueError, match="expected 3 rows"):
        joins.require_unique_key(create_df("k int", [(key,) for key in keys]), "k", 3)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_with_hot_keys_matches_regular_join(amounts, how):
    lookup_df = create_df("k int, tag string", [(1, "one"), (2, "two"), (9, "nine")])
    detected_hot_keys = joins.find_hot_keys(amounts, ["k"], above=1)
    assert [tuple(key) for key in detected_hot_keys] == [(2,)]
    for hot_keys in (detected_hot_keys, [(3,)], []):
        joined_df = joins.join_with_hot_keys(amounts, lookup_df, ["k"], how, hot_keys)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            amounts.join(lookup_df, "k", how)
        )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(3, True), (2, False)])
def test_table_is_broadcast_only_within_row_limit(amounts, max_rows, is_broadcast):
    joined_df = amounts.join(
        joins.broadcast_if_small(grouping.group_size(amounts, ["k"]), max_rows), "k"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df), joined_df.count()) == (
        is_broadcast,
        4,
    )


def test_group_statistics_are_added_to_every_row(amounts):
    with_count_df = windows.window_count(amounts.drop("kind"), ["k"], "v", "n")
    assert collect_sorted_rows(
        windows.window_stats(with_count_df, ["k"], {"v": ["max"]})
    ) == [
        (1, 5, 1, 5),
        (2, 1, 2, 3),
        (2, 3, 2, 3),
        (3, None, 0, None),
        (None, 7, None, None),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_window_stats_does_not_shuffle_hot_key_into_one_partition(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id AS v"
    )
    enriched_df = windows.window_stats(skewed_df, ["k"], {"v": ["count"]})
    assert "Window" not in get_physical_plan(enriched_df)
    by_partition = (
        enriched_df.selectExpr("spark_partition_id() AS task", "*")
        .filter("k = 0")
        .groupBy("task", "v_count")
    )
    assert {(row.v_count, row["count"]) for row in by_partition.count().collect()} == {
        (30_000, 3750)
    }


def test_merged_summaries_match_full_recomputation():
    schema = "k int, v double"
    stats = ["count", "mean", "min", "max", "sum", "var"]
    old = [
        (1, 1e9 + 1),
        (1, 1e9 + 2),
        (2, None),
        (3, 0.1),
        (3, 0.1),
        (3, 0.1),
        (5, 4.0),
    ]
    new = [(1, 1e9 + 6), (2, 8.0), (3, 0.1), (4, 1.0), (5, None)]
    merged_df = merge_summaries(
        *(summarise(create_df(schema, rows), ["k"], ["v"]) for rows in (old, new)),
        ["k"],
        ["v"],
    )
    assert collect_sorted_rows(merged_df.filter("is_new").select("k")) == [(4,)]
    assert_same_table(
        project(merged_df, summary_statistic_exprs(["v"], stats), keep=["k"]),
        grouping.aggregate_by_spec(create_df(schema, old + new), ["k"], {"v": stats}),
    )
