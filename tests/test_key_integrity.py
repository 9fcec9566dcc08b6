"""Tests for key integrity report counts on edge cases and the shuffles in its query plan."""

import re

import pytest

from riskframe.operators import joins
from riskframe.plans.ingestion import key_integrity_report
from tests.support import (
    create_df,
    get_physical_plan,
    recorded_calls,
    collect_sorted_rows,
)

NAN = float("nan")


def test_full_rows_are_shuffled_only_by_key_range_when_no_id_or_period(
    spark, small_sources
):
    plan = get_physical_plan(key_integrity_report(spark, small_sources))
    shuffles = re.findall(r"Exchange (hash|range)partitioning\((.*)", plan)
    shuffle_keys = [
        (kind, re.findall(r"(\w+)#", columns)) for kind, columns in shuffles
    ]
    assert sorted(
        columns
        for kind, columns in shuffle_keys
        if kind == "hash" and len(columns) != 1
    ) == [
        ["sk_id_bureau", "status", "_block"],
        ["sk_id_curr", "sk_id_prev", "sk_dpd", "sk_dpd_def", "_block"],
    ]
    assert [columns[0] for kind, columns in shuffle_keys if kind == "range"] == [
        "sk_id_curr"
    ] * 2


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "options",
    [{}, {"row_id": "id"}, {"period": "id"}],
    ids=["without_id", "with_id", "period"],
)
@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, 0, 0, 0, 0, 0, 2)),
        (
            [(1, 1, 5.0), (2, 1, 5.0), (3, 9, 5.0), (4, None, 5.0)],
            (3, 2, 2, 0, 1, 1, 1),
        ),
        ([(1, 1, 5.0), (1, 1, 5.0), (1, 1, 6.0), (1, 2, 5.0)], (4, 2, 3, 1, 0, 0, 0)),
        (
            [(None, 1, None), (None, 1, None), (2, None, None), (3, 1, None)],
            (3, 1, 3, 1, 0, 0, 1),
        ),
        (
            [(1, 1, 0.0), (1, 1, -0.0), (1, 1, NAN), (1, 1, NAN), (1, 1, None)],
            (5, 1, 5, 2, 0, 0, 1),
        ),
    ],
    ids=["empty", "null_key", "repeated_id", "null_id", "zeros_and_nans"],
)
def test_counts_are_exact_for_edge_cases(rows, expected, options):
    child = create_df("id int, k int, amount double", rows)
    parent = create_df("k int", [(1,), (1,), (2,), (None,)])
    assert collect_sorted_rows(
        joins.profile_key_integrity(child, parent, "k", **options)
    ) == [expected]


@pytest.mark.parametrize(
    ("kind", "periods"),
    [
        ("bigint", [None, -(2**63), 2**63 - 1, *range(-130, 130)]),
        ("double", [None, 0.25, 0.5, 64.25]),
    ],
)
def test_distinct_periods_are_not_counted_as_duplicates(spark, kind, periods):
    rows = [(1, period, status) for period in periods for status in ("C", None)]
    child = create_df(f"k int, month {kind}, status string", rows * 3).repartition(5)
    report = joins.profile_key_integrity(child, child, "k", period="month").first()
    assert (report.row_count, report.repeated_rows) == (3 * len(rows), 2 * len(rows))


def test_duplicate_detection_compares_non_orderable_columns(spark):
    child = spark.range(6).selectExpr("1 AS k", "map('n', id % 2) AS notes")
    assert joins.profile_key_integrity(child, child, "k").first().repeated_rows == 4


def test_hot_key_is_split_across_partitions_while_other_keys_stay_colocated(
    spark, as_on_a_cluster
):
    child = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS k", "id"
    )
    with recorded_calls(joins, "aggregate") as calls:
        assert (
            joins.profile_key_integrity(child, child, "k").first().max_rows_per_key
            == 10_020
        )
    (distinct_df, *_), _ = calls[0]
    key_partitions = distinct_df.selectExpr(
        "k", "spark_partition_id() AS task"
    ).toPandas()
    assert key_partitions.task.value_counts().max() < 4_000
    assert len(key_partitions.drop_duplicates()) < 1000 + key_partitions.task.nunique()
