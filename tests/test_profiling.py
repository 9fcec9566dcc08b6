"""Tests for data profiling, correlations and feature selection."""

import numpy as np
import pytest

from riskframe.operators import profiling
from riskframe.operators.correlation import correlation_matrix, target_correlation
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.selection import (
    drop_collinear,
    drop_sparse_columns,
    drop_sparse_features,
)
from riskframe.plans import exploration
from riskframe.plans.tables_sql import (
    APPLICATIONS,
    PAYMENTS,
    get_measure_columns,
    get_columns_by_type,
    source_table_sql,
)
from riskframe.sources.schemas import HISTORY_TABLES, ID_COLUMNS, SCHEMAS
from tests.support import create_df, collect_sorted_rows, run_sql, session_settings

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(params=["small_sources", "awkward_sources", "empty_sources"])
def sources(request):
    return request.getfixturevalue(request.param)


def create_double_df(**columns):
    rows = [
        [None if np.isnan(value) else value for value in row]
        for row in zip(*columns.values())
    ]
    return create_df(", ".join(f"{name} double" for name in columns), rows)


def index_by_table_and_column(df):
    return {(row.table_name, row.column_name): row for row in df.collect()}


def assert_near_rank(estimate, values, q):
    assert (values < estimate).sum() <= (q + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (q - 0.001) * len(values) - 1


def test_histogram_includes_max_in_last_bin_and_widens_constant_range():
    df = create_double_df(spread=[0, 5, 10], constant=[3, 3, np.nan], none=[np.nan] * 3)
    assert collect_sorted_rows(profiling.compute_histogram(df, df.columns, bins=2)) == [
        ("constant", 1, 2.5, 3.0, 0),
        ("constant", 2, 3.0, 3.5, 2),
        ("spread", 1, 0.0, 5.0, 1),
        ("spread", 2, 5.0, 10.0, 2),
    ]


def test_category_frequencies_include_nulls_in_denominator():
    df = create_df("t string, n int", [("a", 1), ("a", 1), ("A", 1), (None, 1)])
    assert collect_sorted_rows(profiling.compute_category_frequencies(df)) == [
        ("t", "A", 1, 0.25),
        ("t", "a", 2, 0.5),
    ]
    assert collect_sorted_rows(profiling.classify_columns(df)) == [
        ("n", "numerical"),
        ("t", "categorical"),
    ]


def test_column_with_exactly_half_nulls_is_not_dropped():
    df = create_double_df(
        half=[1, 1, np.nan, np.nan], mostly=[1] + [np.nan] * 3, needed=[np.nan] * 4
    )
    assert drop_sparse_columns(df, keep=["needed"]).columns == ["half", "needed"]
    matrix, row_count, null_fractions = FeatureMatrix.pack(df).measured()
    assert row_count == df.count() and drop_sparse_features(
        matrix, null_fractions
    ).names == ("half",)


def test_column_collinear_with_dropped_column_is_also_dropped():
    angle = np.arccos(0.96)
    x = np.array([1, -1, 1, -1.0])
    y = np.array([1, 1, -1, -1.0])
    a, b, c = (np.cos(step * angle) * x + np.sin(step * angle) * y for step in range(3))
    assert drop_collinear(
        create_double_df(id=a, a=a, b=b, c=-c, d=x * y), keep=["id"]
    ).columns == ["id", "a", "d"]


def test_target_correlation_is_null_for_constant_feature(spark):
    df = spark.range(0, 1001, numPartitions=7).selectExpr(
        "int(id % 2) AS y", "0.1D AS constant", "id % 2 * 3 AS same"
    )
    actual = {
        row.feature: row.r
        for row in target_correlation(FeatureMatrix.pack(df, ["y"]), "y").collect()
    }
    assert actual == {"constant": None, "same": pytest.approx(1.0)}


def test_pairwise_correlations_are_numerically_stable_across_partitions_and_batches(
    spark,
):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(4, 600))
    is_rare = rng.random(600) < 0.2
    columns = {
        "plain": noise[0],
        "far_from_zero": 1e6 + noise[0] + noise[1],
        "rare": np.where(is_rare, noise[2] + noise[0], np.nan),
        "constant_where_rare": np.where(is_rare, 0.1, noise[3] * 1e6),
        "far_where_rare": np.where(is_rare, 1e6 + noise[2], noise[1]),
        "never_with_rare": np.where(is_rare, np.nan, noise[3]),
        "one_value": np.where(np.arange(600) == 5, 2.0, np.nan),
        "no_values": np.full(600, np.nan),
    }
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        pairs = correlation_matrix(
            FeatureMatrix.pack(create_double_df(**columns).repartition(5))
        ).collect()
    assert len(pairs) == 28
    for name_a, name_b, count, r in pairs:
        both_present = ~np.isnan(columns[name_a] + columns[name_b])
        a = columns[name_a][both_present]
        b = columns[name_b][both_present]
        expected = (
            np.corrcoef(a, b)[0, 1] if len(set(a)) > 1 and len(set(b)) > 1 else None
        )
        assert (count, r) == (both_present.sum(), pytest.approx(expected, abs=1e-9)), (
            name_a,
            name_b,
        )


def test_approx_summary_statistics_for_history_tables(spark, sources):
    actual = index_by_table_and_column(
        exploration.describe_histories_approx(spark, sources)
    )
    assert actual.keys() == {
        (table, column)
        for table in HISTORY_TABLES
        for column in get_measure_columns(table)
    }
    for table in HISTORY_TABLES:
        rows = run_sql(sources, f"FROM {source_table_sql(table)}")
        for column in get_measure_columns(table):
            row = actual[table, column]
            values = rows[column].drop_null().to_numpy()
            assert row.value_count == len(values)
            if not len(values):
                assert set(row[3:]) == {None}
                continue
            assert row.mean_value == pytest.approx(values.mean())
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            for estimate, q in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
                assert_near_rank(estimate, values, q)


def test_approx_distinct_counts(spark, sources):
    actual = index_by_table_and_column(
        exploration.distinct_counts_approx(spark, sources)
    )
    for table in HISTORY_TABLES:
        rows = run_sql(sources, f"FROM {table}")
        for column in [
            *set(ID_COLUMNS) & set(SCHEMAS[table].names),
            *get_columns_by_type(table, "string"),
        ]:
            row = actual.pop((table, column))
            values = rows[column].drop_null()
            assert row.value_count == len(values)
            assert row.distinct_estimate == pytest.approx(
                len(values.unique()), rel=0.05
            )
    assert not actual


def test_approx_payment_statistics_by_income_type(spark, sources):
    query = f"SELECT name_income_type, amt_payment FROM {PAYMENTS} JOIN {APPLICATIONS} USING (sk_id_curr)"
    expected = dict(
        iter(
            run_sql(sources, query)
            .to_pandas()
            .dropna()
            .groupby("name_income_type")
            .amt_payment
        )
    )
    actual = exploration.segment_payments_approx(spark, sources).collect()
    assert sorted(row.name_income_type for row in actual) == sorted(expected)
    for income_type, count, mean, median, maximum in actual:
        payments = expected[income_type]
        assert (count, mean, maximum) == (
            len(payments),
            pytest.approx(payments.mean()),
            payments.max(),
        )
        assert_near_rank(median, payments, 0.5)


def test_approx_auc_for_application_columns(spark, sources):
    exact = collect_sorted_rows(exploration.roc_auc(spark, sources))
    estimates = collect_sorted_rows(exploration.roc_auc_approx(spark, sources))
    assert estimates == [
        (*fields, pytest.approx(auc, abs=0.002)) for *fields, auc in exact
    ]
