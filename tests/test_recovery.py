"""Tests that results are unchanged after partial loss of shuffle output, as happens when an executor is lost.

Plans that use partition IDs are at risk here: recomputed output must be consistent with the surviving output.
"""

import pytest

from riskframe.operators.evaluation import roc_auc
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.neighbours import nearest_neighbours
from riskframe.operators.ordering import number_rows
from riskframe.operators.oversampling import synthetic_rows
from riskframe.operators.quantiles import QUARTILES, exact_quantiles, sketch_quantiles
from tests.support import run_with_shuffle_loss

OPERATORS = {
    "roc_auc": lambda df: roc_auc(df, "y", "v"),
    "number_rows": lambda df: number_rows(df.select("y"), ["y"]),
    "exact_quantiles": lambda df: exact_quantiles(df, ["y"], "v", QUARTILES),
    "sketch_quantiles": lambda df: sketch_quantiles(df, ["y"], "v", QUARTILES.values()),
    "nearest_neighbours": lambda df: nearest_neighbours(
        FeatureMatrix.pack(df, ["id"]), "id", cell_points=500
    ),
    "synthetic_rows": lambda df: synthetic_rows(
        FeatureMatrix.pack(df, ["id", "y"]), "id", "y"
    ).rows,
}


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_partial_shuffle_loss(spark, name):
    df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "id", "int(id % 7 = 0) AS y", "id * 7919 % 1009 AS v"
    )
    baseline, recovered = run_with_shuffle_loss(spark, lambda: OPERATORS[name](df))
    assert sorted(map(repr, recovered.to_pylist())) == sorted(
        map(repr, baseline.to_pylist())
    )
