"""Tests for row numbering, quantiles and ROC AUC on data spread across many partitions."""

import numpy as np
import pytest

from riskframe.operators.evaluation import roc_auc, roc_auc_approx
from riskframe.operators.ordering import SLICE, number_rows, range_partition, top_k
from riskframe.operators.quantiles import QUARTILES, exact_quantiles, sketch_quantiles
from tests.support import (
    create_df,
    pairwise_auc,
    get_physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_top_k_orders_nulls_last_and_avoids_full_sort():
    top_df = top_k(
        create_df("v int, name string", [(1, "c"), (None, "n"), (5, "b"), (5, "a")]),
        ["-v", "name"],
        3,
    )
    assert collect_sorted_rows(top_df) == [(1, 5, "a"), (2, 5, "b"), (3, 1, "c")]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_row_numbers_are_consecutive_with_ties_and_nulls(spark):
    ids_df = spark.range(0, 3000, numPartitions=6)
    df = ids_df.selectExpr("id % 2 AS g", "if(id % 3 = 0, 7, nullif(id % 100, 1)) AS v")
    numbered = number_rows(df, ["v"], by=["g"]).toPandas().sort_values("row_no")
    for _, group in numbered.groupby("g"):
        assert group.row_no.tolist() == list(range(1, 1501))
        assert group.v.fillna(np.inf).is_monotonic_increasing


def test_large_group_is_spread_across_range_partitions(spark):
    sizes_df = (
        range_partition(spark.range(8000).selectExpr("0 AS g", "id"), ["g"], ["id"])
        .groupBy(SLICE)
        .count()
    )
    assert max(size for _, size in sizes_df.collect()) < 1600


def test_quartiles_use_linear_interpolation():
    df = create_df("v int", [(1,), (2,), (3,), (4,), (None,)])
    assert collect_sorted_rows(exact_quantiles(df, [], "v", QUARTILES)) == [
        (1.75, 2.5, 3.25)
    ]


def test_exact_quantiles_match_numpy():
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(size=2001),
        "ties": rng.choice([0.0, -0.0, 1.0, 365243.0], 500),
        "single": np.array([3.0]),
        "pair": np.array([-1e300, 1e300]),
    }
    probabilities = {
        f"q{i}": q for i, q in enumerate([0, 0.001, 0.125, 0.25, 1 / 3, 0.5, 0.9, 1])
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_df("g string, v double", [*rows, ("none", None)])
    actual = {
        name: quantiles
        for name, *quantiles in exact_quantiles(df, ["g"], "v", probabilities).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, list(probabilities.values())), rtol=1e-12
        )


def test_approx_quantiles_are_within_rank_tolerance(spark):
    num_rows = 2_000_000
    permuted_df = spark.range(0, num_rows, numPartitions=5).selectExpr(
        f"id * 1000003 % {num_rows} AS v"
    )
    ((count, mean, low, high, quantiles),) = sketch_quantiles(
        permuted_df, [], "v", QUARTILES.values()
    ).collect()
    assert (count, mean, low, high) == (num_rows, (num_rows - 1) / 2, 0, num_rows - 1)
    np.testing.assert_allclose(
        np.array(quantiles) / num_rows, list(QUARTILES.values()), atol=0.001
    )


def test_auc_gives_half_credit_for_tied_scores():
    scores_df = create_df(
        "y int, s double", [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, None)]
    )
    assert collect_sorted_rows(roc_auc(scores_df, "y", "s")) == [(2, 2, 0.875)]


@pytest.mark.parametrize(
    ("area", "tolerance"), [(roc_auc, 1e-12), (roc_auc_approx, 0.0016)]
)
def test_auc_matches_pairwise_reference(area, tolerance):
    rng = np.random.default_rng(2)
    labels = (rng.random(3000) < 0.1).astype(int)
    signal = rng.normal(size=3000) + labels
    groups = {
        "smooth": (labels, signal),
        "reversed": (labels, -signal),
        "heavy ties": (labels, np.where(signal < 0.8, 0.0, signal.round())),
        "far outliers": (
            labels,
            np.where(rng.random(3000) < 0.2, 365243.0, signal * 1e-6),
        ),
        "constant": (labels, np.ones(3000)),
        "one class": (labels * 0, signal),
    }
    df = create_df(
        "g string, y int, s double",
        [(name, *row) for name, pair in groups.items() for row in zip(*pair)],
    )
    actual = {row.g: row for row in area(df, "y", "s", ["g"]).collect()}
    for name, (group_labels, scores) in groups.items():
        assert (actual[name].positives, actual[name].negatives) == (
            group_labels.sum(),
            3000 - group_labels.sum(),
        )
        assert actual[name].auc == pytest.approx(
            pairwise_auc(group_labels, scores), abs=tolerance
        )


@pytest.mark.parametrize("area", [roc_auc, roc_auc_approx])
def test_auc_is_null_for_empty_input(area):
    assert collect_sorted_rows(area(create_df("y int, s double", []), "y", "s")) == [
        (0, 0, None)
    ]
