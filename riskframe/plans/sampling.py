"""Train/validation splits and class balancing for the labelled applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import oversampling, splitting
from riskframe.operators.cleaning import filter_rows, log1p_columns
from riskframe.operators.imputation import impute_mean
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.neighbours import APPROXIMATE_SLACK, nearest_neighbours
from riskframe.plans.applications import AMOUNTS, ROW_KEYS, add_age_and_tenure
from riskframe.sources.schemas import APPLICANT_ID, LABEL_COLUMN
from riskframe.sources.storage import OutputFolder
from riskframe.sources.tables import read_table

# Features used to compute the distance between applications. Amounts are log-transformed first.
DISTANCE_FEATURES = (*AMOUNTS, "age", "years_employed")


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/validation split of the labelled applications."""
    return splitting.holdout_split(
        read_table(spark, source_dir, "application_train").select(*ROW_KEYS),
        APPLICANT_ID,
    )


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the labelled applications 70/30, stratified by label to preserve the default rate."""
    applications = read_table(spark, source_dir, "application_train").select(*ROW_KEYS)
    return splitting.stratified_split(applications, APPLICANT_ID, LABEL_COLUMN)


def minority_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each defaulted application's five exact nearest neighbours within the minority class."""
    return nearest_neighbours(
        _read_distance_features(spark, source_dir).transform(
            filter_rows, LABEL_COLUMN, 1
        ),
        APPLICANT_ID,
    )


def minority_neighbours_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each defaulted application's five approximate nearest minority-class neighbours using a narrower search."""
    minority_matrix = _read_distance_features(spark, source_dir).transform(
        filter_rows, LABEL_COLUMN, 1
    )
    return nearest_neighbours(minority_matrix, APPLICANT_ID, slack=APPROXIMATE_SLACK)


def oversample_smote(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample defaulted applications with SMOTE, write the balanced dataset and return the synthetic rows."""
    balanced = oversampling.oversample_smote(
        _read_distance_features(spark, source_dir), APPLICANT_ID, LABEL_COLUMN
    )
    balanced_df = OutputFolder(spark, output_dir).write("balanced", balanced.to_wide())
    return balanced_df.filter(oversampling.SYNTHETIC).select(
        "base_id", "neighbour_id", "gap", LABEL_COLUMN, *DISTANCE_FEATURES
    )


def _read_distance_features(spark: SparkSession, source_dir: str) -> FeatureMatrix:
    applications = log1p_columns(
        add_age_and_tenure(read_table(spark, source_dir, "application_train")), AMOUNTS
    )
    imputed_df = impute_mean(
        applications.select(*ROW_KEYS, *DISTANCE_FEATURES), DISTANCE_FEATURES
    ).fillna(0.0)
    return FeatureMatrix.pack(imputed_df, ROW_KEYS)
