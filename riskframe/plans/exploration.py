"""Exploratory data analysis: data profiles, distributions and default rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import case_when
from riskframe.operators import correlation, profiling
from riskframe.operators.columns import (
    derive,
    numeric_columns,
    rename_columns,
    text_columns,
)
from riskframe.operators.evaluation import feature_aucs
from riskframe.operators.grouping import group_size, rollup_through
from riskframe.operators.joins import attach_features, join_with_hot_keys
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.quantiles import sketch_quantiles
from riskframe.operators.reshaping import union_with_source
from riskframe.plans.applications import (
    AMOUNTS,
    CONTACT_COUNT_EXPR,
    ROW_KEYS,
    add_age_and_tenure,
)
from riskframe.plans.histories import LATE_RATIO
from riskframe.session import map_concurrently, map_values_concurrently
from riskframe.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    HISTORY_TABLES,
    ID_COLUMNS,
    LABEL_COLUMN,
    BUREAU_LOAN_ID,
    SOURCE_TABLES,
)
from riskframe.sources.storage import OutputFolder
from riskframe.sources.tables import (
    union_applications,
    read_applications,
    read_table,
    read_tables,
)

AGE_BIN_EDGES = tuple(range(20, 71, 5))
TOP_N_MISSING_COLUMNS = 50
TENURE_AND_AGE_SPEC = {
    "years_employed": ("mean", "median", "count", "max"),
    "age": ("median",),
}

# Bands for an applicant's maximum late ratio. Order matters: the first matching condition applies.
DELINQUENCY_BANDS = {
    "no_loans": "loans_count IS NULL",
    "no_reports": "worst_late_ratio IS NULL",
    "never": "worst_late_ratio = 0",
    "rarely": "worst_late_ratio <= 0.25",
    "often": "worst_late_ratio <= 0.5",
    "mostly": "worst_late_ratio > 0.5",
}


def application_profile_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the EDA chart tables for the labelled applications and return the column profile."""
    output = OutputFolder(spark, output_dir)
    applications = _read_labelled_applications(spark, source_dir).drop(APPLICANT_ID)
    with_age_and_tenure = add_age_and_tenure(applications)
    report_builders = {
        "column_profile": lambda: profiling.profile_columns(applications),
        "income_types": lambda: profiling.summarise_segments(
            with_age_and_tenure, ["name_income_type"], TENURE_AND_AGE_SPEC
        ),
        "histograms": lambda: profiling.compute_histogram(
            with_age_and_tenure, ["age", "years_employed"]
        ),
        "class_balance": lambda: profiling.class_balance(applications, LABEL_COLUMN),
        "emptiest_columns": lambda: profiling.profile_missing_values(
            applications, top=TOP_N_MISSING_COLUMNS
        ),
        "level_frequencies": lambda: profiling.compute_category_frequencies(
            applications
        ),
        "default_rate_by_age": lambda: profiling.compute_target_rate_by_bin(
            with_age_and_tenure, "age", AGE_BIN_EDGES, LABEL_COLUMN
        ),
        "contact_channels": lambda: _count_by_contact_channels(applications),
    }
    return map_concurrently(
        spark, lambda name: output.write(name, report_builders[name]()), report_builders
    )[0]


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count and the total, categorical and numeric column counts of each source table."""
    return profiling.table_shapes(read_tables(spark, source_dir, SOURCE_TABLES))


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the class distribution of the default label."""
    return profiling.class_balance(
        _read_labelled_applications(spark, source_dir), LABEL_COLUMN
    )


def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing values per column of the application and history tables, ranked by descending count."""
    tables = read_tables(spark, source_dir, SOURCE_TABLES)
    inputs = {
        "applications": union_applications(tables),
        **{name: tables[name] for name in HISTORY_TABLES},
    }
    return union_with_source(
        {name: profiling.profile_missing_values(df) for name, df in inputs.items()}
    )


def category_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and share of each category in the applications' string columns."""
    return profiling.compute_category_frequencies(read_applications(spark, source_dir))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count monthly bureau reports per status, ranked by descending frequency."""
    return profiling.value_counts(
        read_table(spark, source_dir, "bureau_balance"), "status"
    )


def contact_channel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count labelled applications by the number of contact channels provided."""
    return _count_by_contact_channels(_read_labelled_applications(spark, source_dir))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for numeric application and payment columns."""
    tables = read_tables(
        spark, source_dir, [*APPLICATION_TABLES, "installments_payments"]
    )
    inputs = {
        "applications": union_applications(tables),
        "installments_payments": tables["installments_payments"],
    }
    measures = {name: df.drop(*ID_COLUMNS, LABEL_COLUMN) for name, df in inputs.items()}
    return union_with_source(
        map_values_concurrently(spark, profiling.describe_numeric, measures)
    )


def describe_histories_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the numeric columns of all six history tables in one scan each, with approximate quartiles."""
    tables = read_tables(spark, source_dir, HISTORY_TABLES)
    summaries = {
        name: profiling.describe_numeric_approx(df.drop(*ID_COLUMNS))
        for name, df in tables.items()
    }
    return union_with_source(summaries)


def distinct_counts_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cardinality of each history table's ID and string columns, to size joins and encodings."""

    def estimate_cardinalities(df: DataFrame) -> DataFrame:
        id_columns = [name for name in ID_COLUMNS if name in df.columns]
        return profiling.count_distinct_approx(df, id_columns + text_columns(df))

    return union_with_source(
        {
            name: estimate_cardinalities(df)
            for name, df in read_tables(spark, source_dir, HISTORY_TABLES).items()
        }
    )


def histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute ten-bin equal-width histograms of age, years employed and the four amounts across all applications."""
    return profiling.compute_histogram(
        add_age_and_tenure(read_applications(spark, source_dir)),
        ["age", "years_employed", *AMOUNTS],
    )


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute employment tenure statistics and median age per income type."""
    return profiling.summarise_segments(
        add_age_and_tenure(_read_labelled_applications(spark, source_dir)),
        ["name_income_type"],
        TENURE_AND_AGE_SPEC,
    )


def segment_payments_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the count, mean, approximate median and max of all instalment payments per income type."""
    tables = read_tables(
        spark, source_dir, [*APPLICATION_TABLES, "installments_payments"]
    )
    payments = tables["installments_payments"].select(APPLICANT_ID, "amt_payment")
    income_types = union_applications(tables).select(APPLICANT_ID, "name_income_type")
    joined = join_with_hot_keys(payments, income_types, [APPLICANT_ID], "inner")
    return sketch_quantiles(
        joined, ["name_income_type"], "amt_payment", [0.5]
    ).selectExpr(
        "name_income_type",
        "value_count AS payment_count",
        "mean_value AS payment_mean",
        "quantiles[0] AS payment_median",
        "max_value AS payment_max",
    )


def target_rate_by_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the default rate per five-year age bin."""
    return profiling.compute_target_rate_by_bin(
        add_age_and_tenure(_read_labelled_applications(spark, source_dir)),
        "age",
        AGE_BIN_EDGES,
        LABEL_COLUMN,
    )


def target_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the default rate per category of each string column."""
    return profiling.compute_target_rate_by_category(
        _read_labelled_applications(spark, source_dir), LABEL_COLUMN
    )


def target_rate_by_late_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the default rate per delinquency band, using each applicant's maximum late ratio across bureau loans."""
    tables = read_tables(
        spark, source_dir, ["application_train", "bureau", "bureau_balance"]
    )
    applications, bureau, bureau_balance = tables.values()
    agg_exprs = {"loans_count": "count(*)", "worst_late_ratio": "max(late_ratio)"}
    delinquency = rollup_through(
        bureau_balance, bureau, BUREAU_LOAN_ID, APPLICANT_ID, LATE_RATIO, agg_exprs
    )
    band_expr = case_when(
        (condition, f"'{name}'") for name, condition in DELINQUENCY_BANDS.items()
    )
    banded = derive(
        attach_features(applications.select(*ROW_KEYS), [delinquency], APPLICANT_ID),
        {"band": band_expr},
    )
    return profiling.compute_target_rate(banded, ["band"], LABEL_COLUMN)


def target_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate each numeric application column with the target, ranking the ten highest and the ten lowest."""
    ranked = correlation.rank_extreme_correlations(
        correlation.target_correlation(
            _read_raw_numeric_features(spark, source_dir), LABEL_COLUMN
        )
    )
    return ranked.selectExpr(
        "feature AS column_name", "pair_count", "r", "high_rank", "low_rank"
    )


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate every pair of numeric application columns, using pairwise-complete observations."""
    applications = _read_labelled_applications(spark, source_dir)
    matrix = FeatureMatrix.pack(
        applications, columns=numeric_columns(applications, [APPLICANT_ID])
    )
    return correlation.correlation_matrix(matrix)


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric application column as a predictor of default."""
    aucs = feature_aucs(_read_raw_numeric_features(spark, source_dir), LABEL_COLUMN)
    return rename_columns(aucs.drop("feature_no"), {"feature": "column_name"})


def roc_auc_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each numeric application column in one scan, without sorting."""
    aucs = feature_aucs(
        _read_raw_numeric_features(spark, source_dir), LABEL_COLUMN, exact=False
    )
    return rename_columns(
        aucs.drop("feature_no"), {"feature": "column_name", "auc": "auc_estimate"}
    )


def _read_labelled_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "application_train")


def _read_raw_numeric_features(spark: SparkSession, source_dir: str) -> FeatureMatrix:
    applications = _read_labelled_applications(spark, source_dir)
    return FeatureMatrix.pack(
        applications, [LABEL_COLUMN], numeric_columns(applications, ROW_KEYS)
    )


def _count_by_contact_channels(applications: DataFrame) -> DataFrame:
    return group_size(
        derive(applications, {"contact_cnt": CONTACT_COUNT_EXPR}), ["contact_cnt"]
    )
