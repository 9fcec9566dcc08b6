"""Feature selection by dropping sparse and collinear columns.

Each rule produces a report with one row per column and a ``dropped`` flag. Only the names of the dropped
columns are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from riskframe.functions.sql import literal
from riskframe.operators.columns import derive, exact_names, numeric_columns
from riskframe.operators.correlation import pair_correlations
from riskframe.operators.grouping import aggregate
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.profiling import count_missing_values
from riskframe.operators.tally import ObservedMetrics

MAX_MISSING_SHARE = 0.5
MAX_CORRELATION = 0.95


def build_sparsity_report(
    df: DataFrame,
    threshold: float = MAX_MISSING_SHARE,
    tally: ObservedMetrics | None = None,
) -> DataFrame:
    """Count missing values and flag columns as ``dropped`` if their missing share is strictly above the threshold."""
    return _flag_above_threshold(
        count_missing_values(df, tally), "missing_share", threshold
    )


def build_collinearity_report(
    matrix: FeatureMatrix, threshold: float = MAX_CORRELATION
) -> DataFrame:
    """Report each feature's maximum absolute correlation with any earlier feature, including ``dropped`` ones."""
    pairs = pair_correlations(matrix).withColumnRenamed("b", "position")
    max_correlations = aggregate(pairs, ["position"], {"max_abs_r": "max(abs(r))"})
    return _flag_above_threshold(
        matrix.report(max_correlations), "max_abs_r", threshold
    )


def get_dropped_columns(report: DataFrame) -> set[str]:
    """Collect the names flagged as ``dropped`` from the report's first column."""
    return {
        name for (name,) in report.filter("dropped").select(report.columns[0]).collect()
    }


def drop_flagged_columns(
    df: DataFrame, report: DataFrame, keep: Collection[str] = ()
) -> DataFrame:
    """Drop the columns flagged in the report, except those in ``keep``."""
    dropped = get_dropped_columns(report)
    return df.drop(
        *(
            name
            for name, exact_name in exact_names(df, keep).items()
            if exact_name in dropped
        )
    )


def drop_sparse_columns(
    df: DataFrame, threshold: float = MAX_MISSING_SHARE, keep: Collection[str] = ()
) -> DataFrame:
    """Drop the columns whose share of missing values is strictly above the threshold."""
    return drop_flagged_columns(df, build_sparsity_report(df, threshold), keep)


def drop_sparse_features(
    matrix: FeatureMatrix,
    missing_shares: Mapping[str, float],
    threshold: float = MAX_MISSING_SHARE,
) -> FeatureMatrix:
    """Drop the features whose missing share, from ``FeatureMatrix.measured``, is strictly above the threshold."""
    return matrix.drop(
        {name for name, share in missing_shares.items() if share > threshold}
    )


def drop_collinear(
    df: DataFrame, threshold: float = MAX_CORRELATION, keep: Collection[str] = ()
) -> DataFrame:
    """Drop numeric columns highly correlated with an earlier one. Columns in ``keep`` are excluded from the comparison."""
    return drop_flagged_columns(
        df,
        build_collinearity_report(
            FeatureMatrix.pack(df, columns=numeric_columns(df, keep)), threshold
        ),
    )


def _flag_above_threshold(
    report: DataFrame, metric: str, threshold: float
) -> DataFrame:
    return derive(
        report, {"dropped": f"coalesce({metric} > {literal(float(threshold))}, FALSE)"}
    )
