"""Imputation and scaling. The ``fit_*`` functions collect per-feature statistics, which are applied as a projection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.aggregate import statistic_expr
from riskframe.functions.sql import literal, quoted
from riskframe.operators.columns import (
    derive,
    exact_names,
    numeric_columns,
    with_exact_names,
)
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.quantiles import exact_quantiles

# Special-case constant columns, where floating-point rounding can make avg() differ from the constant.
_MEAN = "if(min(value) = max(value), min(value), avg(value))"


def fit_means(matrix: FeatureMatrix) -> dict[str, float]:
    """Compute the mean of each feature, skipping all-null features."""
    means_df = matrix.per_feature({"mean": _MEAN}).filter("mean IS NOT NULL")
    return {
        matrix.names[position]: mean for position, mean in sorted(means_df.collect())
    }


def fit_medians(matrix: FeatureMatrix) -> dict[str, float]:
    """Compute the exact median of each feature, skipping all-null features."""
    medians_df = exact_quantiles(matrix.cells(), ["position"], "value", {"median": 0.5})
    return {
        matrix.names[position]: median
        for position, median in sorted(medians_df.collect())
    }


def fit_scales(matrix: FeatureMatrix) -> dict[str, list[float]]:
    """Compute the mean and population standard deviation of each feature, skipping all-null features."""
    scales_df = matrix.per_feature(
        {"mean": _MEAN, "deviation": statistic_expr("std_pop", "value")}
    ).filter("mean IS NOT NULL")
    return {
        matrix.names[position]: scale
        for position, *scale in sorted(scales_df.collect())
    }


def fill_gaps(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast each listed column to double and replace its nulls with the corresponding fill value."""
    filled_df = derive(
        df,
        {
            name: f"coalesce(double({quoted(name)}), {literal(value)})"
            for name, value in fill_values.items()
        },
    )
    return with_exact_names(filled_df, exact_names(df))


def apply_scales(df: DataFrame, scales: Mapping[str, Sequence[float]]) -> DataFrame:
    """Centre each listed column and divide it by its standard deviation, or by 1 if that is zero."""
    scale_exprs = {
        name: f"({quoted(name)} - {literal(mean)}) / {literal(stddev or 1.0)}"
        for name, (mean, stddev) in scales.items()
    }
    return with_exact_names(derive(df, scale_exprs), exact_names(df))


def impute_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls in each numeric column with its mean. All-null columns remain null."""
    return fill_gaps(df, _fit_columns(df, columns, fit_means, None))


def impute_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls in each numeric column with its exact median. All-null columns remain null."""
    return fill_gaps(df, _fit_columns(df, columns, fit_medians, None))


def standardize(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Scale numeric columns to zero mean and unit population variance. Constants become 0; nulls are preserved."""
    return apply_scales(df, _fit_columns(df, columns, fit_scales, [0.0, 1.0]))


def _fit_columns(
    df: DataFrame,
    columns: Sequence[str] | None,
    fit_fn: Callable[[FeatureMatrix], dict],
    default,
) -> dict:
    columns = numeric_columns(df) if columns is None else columns
    matrix = FeatureMatrix.pack(df, columns=columns)
    fitted_stats = fit_fn(matrix)
    return {
        column: fitted_stats.get(name, default)
        for column, name in zip(columns, matrix.names)
    }
