"""Tests for FeatureMatrix, categorical encoding, imputation and scaling."""

import pytest

from riskframe.operators import encoding, imputation
from riskframe.operators.columns import exact_names
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.preprocessing import Preprocessor
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def matrix():
    df = create_df(
        "id int, a int, b double, c boolean", [(1, 1, None, True), (2, None, 5, False)]
    )
    return FeatureMatrix.pack(df, ["id"])


@pytest.fixture
def loans():
    return create_df(
        "id int, kind string", [(1, "b"), (1, "B"), (1, "b"), (2, "a"), (3, None)]
    )


def test_features_are_selected_replaced_and_filled_by_name(matrix):
    assert collect_sorted_rows(matrix.select(["c", "a", "b"]).rows) == [
        (1, [1, 1, None]),
        (2, [0, None, 5]),
    ]
    assert collect_sorted_rows(
        matrix.replace("c", f"{matrix.feature('b')} * 2").rows
    ) == [(1, [1, None, None]), (2, [None, 5, 10])]
    assert collect_sorted_rows(matrix.drop(["c"]).fill({"a": 0.5}).rows) == [
        (1, [1, None]),
        (2, [0.5, 5]),
    ]
    assert collect_sorted_rows(matrix.select([]).to_long()) == []
    with pytest.raises(ValueError, match="lacks the features z"):
        matrix.select(["a", "z"])


def test_matrix_join_returns_nulls_for_unmatched_keys(matrix):
    right_matrix = FeatureMatrix.pack(
        create_df("id int, x int, y int", [(2, 7, 8), (9, 0, 0)]), ["id"]
    )
    joined = matrix.select(["a"]).join([right_matrix], "id")
    assert joined.to_wide().columns == ["id", "a", "x", "y"]
    assert collect_sorted_rows(joined.to_wide()) == [
        (1, 1, None, None),
        (2, None, 7, 8),
    ]


def test_one_hot_preserves_case_sensitive_levels_in_parquet(spark, loans, tmp_path):
    encoding.one_hot(loans).write.parquet(f"{tmp_path}/wide")
    stored_df = spark.read.parquet(f"{tmp_path}/wide")
    assert exact_names(stored_df, ["id"]) == {
        "kind_B": "kind_B",
        "kind_a": "kind_a",
        "kind_b~2": "kind_b",
    }
    assert collect_sorted_rows(stored_df) == [
        (1, 0, 0, 1),
        (1, 0, 0, 1),
        (1, 1, 0, 0),
        (2, 0, 1, 0),
        (3, 0, 0, 0),
    ]
    packed = encoding.one_hot_matrix(FeatureMatrix.pack(loans, ["id", "kind"]))
    assert (packed.names, collect_sorted_rows(packed.to_wide())) == (
        FeatureMatrix.pack(stored_df, ["id"]).names,
        collect_sorted_rows(stored_df),
    )


def test_fit_levels_raises_above_max_levels(loans):
    with pytest.raises(ValueError, match="more than 2 levels"):
        encoding.fit_levels(loans, max_levels=2)


def test_computes_and_attaches_crosstab_counts(loans):
    assert collect_sorted_rows(encoding.crosstab_counts(loans, "id", "kind")) == [
        (1, 1, 0, 2),
        (2, 0, 1, 0),
    ]
    result_df = encoding.attach_crosstab(loans, "id", {"kind": ["a", "b"]})
    assert collect_sorted_rows(result_df) == [
        (1, "B", 0, 2),
        (1, "b", 0, 2),
        (1, "b", 0, 2),
        (2, "a", 1, 0),
        (3, None, 0, 0),
    ]


def test_imputes_nulls_with_mean_or_interpolated_median():
    df = create_df(
        "v int, none int", [(1, None), (2, None), (3, None), (10, None), (None, None)]
    )
    assert [row.v for row in imputation.impute_mean(df).collect()] == [1, 2, 3, 10, 4]
    imputed_df = imputation.impute_median(df)
    assert (imputed_df.dtypes, tuple(imputed_df.collect()[-1])) == (
        [("v", "double"), ("none", "double")],
        (2.5, None),
    )


def test_standardize_uses_population_stddev_and_zeroes_constant_columns():
    df = create_df("v int, constant double", [(1, 0.1), (3, 0.1), (None, 0.1)])
    assert collect_sorted_rows(imputation.standardize(df)) == [
        (-1, 0),
        (1, 0),
        (None, 0),
    ]


def test_reloaded_preprocessor_applies_fitted_state(spark, tmp_path):
    schema = "id int, v double, none double, kind string"
    train_df = create_df(
        schema,
        [
            (1, 0.0, None, "a"),
            (2, 4.0, None, "b"),
            (3, None, None, None),
            (4, None, None, "a"),
        ],
    )
    Preprocessor.fit(train_df, ["v", "none"], ["kind"]).save(
        spark, f"{tmp_path}/state.json"
    )
    test_df = create_df(schema, [(5, None, 1.0, "unseen"), (6, 2 + 2**0.5, 1.0, "b")])
    features = Preprocessor.load(spark, f"{tmp_path}/state.json").transform(
        test_df, keep=["id"]
    )
    assert features.names == ("v", "kind_a", "kind_b")
    assert collect_sorted_rows(features.rows) == [
        (5, [0, 0, 0]),
        (6, [pytest.approx(1), 0, 1]),
    ]
