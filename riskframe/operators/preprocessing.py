"""Preprocessing that is fitted once and then applied unchanged to new data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.encoding import fit_levels, one_hot_matrix
from riskframe.operators.imputation import (
    apply_scales,
    fill_gaps,
    fit_medians,
    fit_scales,
)
from riskframe.operators.matrix import FeatureMatrix
from riskframe.session import run_concurrently
from riskframe.sources.storage import read_text, write_text


@dataclass(frozen=True)
class Preprocessor:
    """Median imputation and standard scaling for numeric columns, and one-hot encoding for categorical columns."""

    medians: dict[str, float]
    scales: dict[str, Sequence[float]]
    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> Preprocessor:
        """Fit on the training data. Scaling is fitted after imputation, and all-null columns are excluded."""
        matrix = FeatureMatrix.pack(df, columns=numeric)
        medians, levels = run_concurrently(
            df.sparkSession,
            lambda: fit_medians(matrix),
            lambda: fit_levels(df, categorical),
        )
        return cls(medians, fit_scales(matrix.fill(medians)), levels)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> FeatureMatrix:
        """Return numeric then one-hot features, plus the ``keep`` columns. Stateless, so it supports streaming."""
        scaled_df = apply_scales(fill_gaps(df, self.medians), self.scales)
        return one_hot_matrix(
            FeatureMatrix.pack(scaled_df, [*keep, *self.levels], list(self.medians)),
            self.levels,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters to a single JSON file."""
        write_text(spark, path, json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a preprocessor written by ``save``."""
        return cls(**json.loads(read_text(spark, path)))
