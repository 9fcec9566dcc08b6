"""Pearson correlations over pairwise-complete rows, where both values are non-null.

A correlation is null if there are fewer than two such rows, or if either column is constant across them.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from riskframe.functions.sql import array_of, literal, over, quoted
from riskframe.operators import pair_moments
from riskframe.operators.cleaning import fill_constant
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import aggregate
from riskframe.operators.matrix import FEATURES, FeatureMatrix
from riskframe.operators.ordering import small_group_row_number

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(pair_moments)

_MERGE_PART = "spark_partition_id() DIV 1024"


def target_correlation(matrix: FeatureMatrix, label: str) -> DataFrame:
    """Compute each feature's ``pair_count``, per-class means and correlation ``r`` with a 0/1 label."""
    label_col = quoted(label)
    pairs_df = matrix.cells().filter(f"value IS NOT NULL AND {label_col} IS NOT NULL")
    stat_exprs = {
        "pair_count": "count(*)",
        "mean_repaid": f"avg(if({label_col} = 0, value, NULL))",
        "mean_default": f"avg(if({label_col} = 1, value, NULL))",
        "r": _pearson(
            f"min(value) < max(value) AND min({label_col}) < max({label_col})",
            f"covar_pop(value, {label_col})",
            "var_pop(value)",
            f"var_pop({label_col})",
        ),
    }
    return fill_constant(
        matrix.report(aggregate(pairs_df, ["position"], stat_exprs)), 0, ["pair_count"]
    )


def rank_extreme_correlations(correlations_df: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` target correlations in ``high_rank`` and the bottom ``k`` in ``low_rank``."""
    ranks = {
        "high_rank": small_group_row_number(["-r", "feature"]),
        "low_rank": small_group_row_number(["r", "feature"]),
    }
    top_k_exprs = {
        name: f"if(r IS NOT NULL AND {rank} <= {k}, {rank}, NULL)"
        for name, rank in ranks.items()
    }
    return derive(correlations_df, top_k_exprs)


def pair_correlations(matrix: FeatureMatrix) -> DataFrame:
    """Compute ``pair_count`` and ``r`` for all feature positions ``a < b`` in a single scan.

    Hundreds of features produce tens of thousands of pairs, too many for one aggregate expression each.
    Each task reduces its rows to per-pair moments using matrix products, and only the moments are shuffled.
    """
    zero_moments = [
        "0L AS n",
        *(f"0D AS {name}" for name in ("mean_a", "mean_b", "m2_a", "m2_b", "comoment")),
    ]
    all_pairs_df = matrix.rows.sparkSession.range(
        1, len(matrix.names), numPartitions=1
    ).selectExpr(
        "explode(sequence(0, int(id) - 1)) AS a", "int(id) AS b", *zero_moments
    )
    partials_df = matrix.rows.select(FEATURES).mapInArrow(
        pair_moments.partition_moments, pair_moments.PARTIAL_SCHEMA
    )

    # Use a two-level tree aggregation so that no task receives a pair's moments from every partition.
    merged_df = _merge_moments(
        derive(all_pairs_df.unionByName(partials_df), {"part": _MERGE_PART}),
        ["a", "b", "part"],
    )
    stat_exprs = {
        "pair_count": "n",
        "r": _pearson("m2_a > 0 AND m2_b > 0", "comoment", "m2_a", "m2_b"),
    }
    return project(_merge_moments(merged_df, ["a", "b"]), stat_exprs, ["a", "b"])


def correlation_matrix(matrix: FeatureMatrix) -> DataFrame:
    """Return ``column_a`` (lower position), ``column_b``, ``pair_count`` and ``r`` per pair of distinct features."""
    names_array = array_of(map(literal, matrix.names), "string")
    return pair_correlations(matrix).selectExpr(
        f"{names_array}[a] AS column_a",
        f"{names_array}[b] AS column_b",
        "pair_count",
        "r",
    )


def _merge_moments(moments_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial moments, centring on the largest partial's mean so a constant's variance stays exactly 0."""
    centres = {
        f"centre_{side}": f"max_by(mean_{side}, n) {over(keys)}" for side in "ab"
    }
    deltas = {side: f"(mean_{side} - centre_{side})" for side in "ab"}
    mean_deltas = {
        side: f"(sum(n * {delta}) / greatest(sum(n), 1))"
        for side, delta in deltas.items()
    }

    def build_moment_expr(name: str, left: str, right: str) -> str:
        return f"sum({name} + n * {deltas[left]} * {deltas[right]}) - sum(n) * {mean_deltas[left]} * {mean_deltas[right]}"

    merge_exprs = {
        "n": "sum(n)",
        **{
            f"mean_{side}": f"max(centre_{side}) + {mean_deltas[side]}" for side in "ab"
        },
        **{f"m2_{side}": build_moment_expr(f"m2_{side}", side, side) for side in "ab"},
        "comoment": build_moment_expr("comoment", "a", "b"),
    }
    return aggregate(derive(moments_df, centres), keys, merge_exprs)


def _pearson(is_defined: str, covariance: str, variance_a: str, variance_b: str) -> str:
    r = f"try_divide({covariance}, sqrt({variance_a}) * sqrt({variance_b}))"
    return f"if({is_defined}, if(abs({r}) > 1, signum({r}), {r}), NULL)"
