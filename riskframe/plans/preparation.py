"""Single-table preprocessing: column pruning, imputation, scaling and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import alias_expressions, literal
from riskframe.operators import encoding, imputation
from riskframe.operators.columns import numeric_columns, rename_columns, text_columns
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.preprocessing import Preprocessor
from riskframe.operators.reshaping import map_positions_to_names, union_by_name
from riskframe.operators.selection import (
    drop_flagged_columns,
    build_collinearity_report,
    build_sparsity_report,
)
from riskframe.plans.applications import ROW_KEYS
from riskframe.plans.histories import nullify_milestone_sentinels
from riskframe.session import map_concurrently
from riskframe.sources.schemas import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    APPLICATION_TABLES,
    ID_COLUMNS,
)
from riskframe.sources.storage import OutputFolder, checkpointed
from riskframe.sources.tables import (
    union_applications,
    read_applications,
    read_table,
    read_tables,
)

# (table, threshold) pairs. A column is dropped if its percentage of missing values exceeds the threshold.
PRUNING_THRESHOLDS = (
    *((name, 50) for name in ("applications", *APPLICANT_HISTORY_TABLES)),
    ("bureau", 30),
)


def drop_sparse_columns(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the applications and five history tables without their sparse columns, and return the sparsity report."""
    output = OutputFolder(spark, output_dir)
    tables = read_tables(
        spark, source_dir, [*APPLICATION_TABLES, *APPLICANT_HISTORY_TABLES]
    )
    tables["applications"] = union_applications(tables)

    def prune_table(spec: tuple[str, int]) -> DataFrame:
        table_name, threshold_percent = spec
        report = checkpointed(
            build_sparsity_report(tables[table_name], threshold_percent / 100)
        )
        output.write(
            f"{table_name}_{threshold_percent}",
            drop_flagged_columns(tables[table_name], report),
        )
        metadata_exprs = alias_expressions(
            {
                "table_name": literal(table_name),
                "threshold_percent": literal(threshold_percent),
            }
        )
        return report.drop("row_count").selectExpr(*metadata_exprs, "*")

    return union_by_name(map_concurrently(spark, prune_table, PRUNING_THRESHOLDS))


def drop_collinear(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the applications without numeric columns that are collinear with an earlier one, and return the report."""
    output = OutputFolder(spark, output_dir)
    applications = read_applications(spark, source_dir)
    numeric_matrix = FeatureMatrix.pack(
        applications, columns=numeric_columns(applications, ROW_KEYS)
    )
    report = output.write(
        "collinearity_report", build_collinearity_report(numeric_matrix)
    )
    output.write("applications", drop_flagged_columns(applications, report))
    return rename_columns(report, {"feature": "column_name", "feature_no": "column_no"})


def impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the numeric application columns, imputing missing values with the column mean."""
    numeric_df = _drop_string_columns(read_applications(spark, source_dir))
    return imputation.impute_mean(numeric_df, numeric_columns(numeric_df, ROW_KEYS))


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the numeric previous application columns, imputing missing and sentinel day values with the exact median."""
    numeric_df = _drop_string_columns(
        nullify_milestone_sentinels(
            read_table(spark, source_dir, "previous_application")
        )
    )
    return imputation.impute_median(numeric_df, numeric_columns(numeric_df, ID_COLUMNS))


def standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the numeric bureau columns standardized to zero mean and unit variance."""
    numeric_df = _drop_string_columns(read_table(spark, source_dir, "bureau"))
    return imputation.standardize(numeric_df, numeric_columns(numeric_df, ID_COLUMNS))


def one_hot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the one-hot encoded applications and return the active indicator for each row and string column."""
    applications = read_applications(spark, source_dir)
    levels = encoding.fit_levels(applications)
    OutputFolder(spark, output_dir).write(
        "applications", encoding.one_hot(applications, levels)
    )
    return encoding.one_hot_long(applications, levels, ROW_KEYS)


def fit_apply_preprocessing(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a preprocessor (medians, scales, categorical levels) on the training set, then transform the test set."""
    train_df, test_df = read_tables(spark, source_dir, APPLICATION_TABLES).values()
    path = OutputFolder(spark, output_dir).claim("preprocessor.json")
    Preprocessor.fit(
        train_df, numeric_columns(train_df, ROW_KEYS), text_columns(train_df)
    ).save(spark, path)
    features = Preprocessor.load(spark, path).transform(test_df, keep=[APPLICANT_ID])
    long_df = features.cells().selectExpr(
        APPLICANT_ID, "position + 1 AS feature_no", "position", "value"
    )
    return map_positions_to_names(long_df, features.names, "feature")


def _drop_string_columns(df: DataFrame) -> DataFrame:
    return df.drop(*text_columns(df))
