"""Feature matrices with one row per applicant, built from the application and history tables.

The main matrix aggregates every numeric column and drops sparse features. The curated and revised
matrices use a fixed set of aggregations and are not pruned. Each matrix is checkpointed after its
joins, so downstream actions do not recompute the history aggregations.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.aggregate import (
    count_where,
    rate_where,
    statistic_expr,
    statistic_exprs,
)
from riskframe.functions.scalar import rescale
from riskframe.operators.cleaning import fill_constant
from riskframe.operators.columns import derive, text_columns
from riskframe.operators.correlation import target_correlation
from riskframe.operators.encoding import Levels, fit_levels, one_hot_matrix
from riskframe.operators.grouping import aggregate, aggregate_by_spec
from riskframe.operators.imputation import fit_means
from riskframe.operators.joins import require_unique_key
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.profiling import observe_missing_counts
from riskframe.operators.reshaping import labelled_rows, union_by_name, to_long
from riskframe.operators.selection import (
    build_collinearity_report,
    drop_sparse_features,
    get_dropped_columns,
    build_sparsity_report,
)
from riskframe.operators.tally import ObservedMetrics
from riskframe.plans import histories
from riskframe.plans.applications import (
    ROW_KEYS,
    clean_applications,
    clean_curated_applications,
    clean_revised_applications,
)
from riskframe.session import map_values_concurrently, run_concurrently
from riskframe.sources.csv_files import read_matrix_csv, write_matrix_csv
from riskframe.sources.schemas import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    APPLICATION_TABLES,
    CARD_MEASURES,
    LABEL_COLUMN,
    SOURCE_TABLES,
)
from riskframe.sources.storage import OutputFolder, create_lookup_table
from riskframe.sources.tables import union_applications, read_tables

CURATED_TABLES = (*APPLICATION_TABLES, *APPLICANT_HISTORY_TABLES)

# History tables with one row per month or payment, too large to scan just for missing value counts.
LARGE_HISTORY_TABLES = (
    "credit_card_balance",
    "pos_cash_balance",
    "installments_payments",
)

# Curated columns and aggregations for each history table.
CURATED_STATISTICS = ("mean", "min", "max", "sum", "var")
CURATED_BUREAU_COLUMNS = (
    "days_credit",
    "days_credit_update",
    "credit_day_overdue",
    "amt_credit_sum",
    "amt_credit_sum_debt",
    "amt_annuity",
)
CURATED_PREVIOUS_COLUMNS = (
    "amt_annuity",
    "amt_application",
    "amt_credit",
    "amt_down_payment",
    "amt_goods_price",
    "cnt_payment",
    "days_decision",
    "hour_appr_process_start",
    "rate_down_payment",
)
CURATED_POS_COLUMNS = ("sk_dpd", "sk_dpd_def")
CURATED_PAYMENT_SPEC = dict.fromkeys(
    ("amt_instalment", "amt_payment"), ("max", "mean", "sum")
)
CARD_PREFIX = "credit__"


class MainMatrix(NamedTuple):
    """The final main matrix (``pruned``) with its intermediate stages, categorical levels and missing value rates."""

    pruned_sources: dict[str, DataFrame]
    joined: FeatureMatrix
    pruned: FeatureMatrix
    levels: Levels
    missing_shares: dict[str, float]


def pack_application_features(applications: DataFrame) -> FeatureMatrix:
    """Pack the numeric columns of cleaned applications into a matrix, passing through ID, label and string columns."""
    return FeatureMatrix.pack(
        applications,
        [
            *(key for key in ROW_KEYS if key in applications.columns),
            *text_columns(applications),
        ],
    )


def build_main_matrix(tables: Mapping[str, DataFrame]) -> MainMatrix:
    """Drop sparse source columns, encode the applications, join the five rollups and drop sparse features.

    Dropping a sparse source column removes its own feature, indicators and aggregates. Derived features,
    such as ratios, are kept until the second pruning pass. Missing values in the large history tables
    are counted during aggregation, so their aggregates are pruned after the joins.
    """
    sources = {
        "applications": union_applications(tables),
        **{name: tables[name] for name in APPLICANT_HISTORY_TABLES},
    }
    spark = sources["applications"].sparkSession
    observations = {
        name: observe_missing_counts(sources[name]) for name in LARGE_HISTORY_TABLES
    }
    small_tables = {
        name: df for name, df in sources.items() if name not in observations
    }
    sparse_columns = map_values_concurrently(
        spark, lambda df: get_dropped_columns(build_sparsity_report(df)), small_tables
    )

    applications = clean_applications(sources["applications"]).drop(
        *sparse_columns["applications"]
    )
    observed_tables = {
        **tables,
        **{name: observation.rows for name, observation in observations.items()},
    }
    skip = sparse_columns | dict.fromkeys(observations, ())
    levels, rollups = run_concurrently(
        spark,
        lambda: fit_levels(applications),
        lambda: _build_main_rollups(observed_tables, skip),
    )
    joined, missing_shares = _join_rollups_and_measure_missing(
        _encode_application_features(applications, levels), rollups
    )

    sparse_columns |= {
        name: get_dropped_columns(
            build_sparsity_report(sources[name], tally=observation)
        )
        for name, observation in observations.items()
    }
    if any(sparse_columns[name] for name in observations):
        joined = joined.drop(
            _get_rollup_columns(rollups)
            - _get_rollup_columns(_build_main_rollups(tables, sparse_columns))
        )
    pruned_sources = {
        name: df.drop(*sparse_columns[name]) for name, df in sources.items()
    }
    return MainMatrix(
        pruned_sources,
        joined,
        drop_sparse_features(joined, missing_shares),
        levels,
        missing_shares,
    )


def build_scoring_matrix(tables: Mapping[str, DataFrame]) -> FeatureMatrix:
    """Build all candidate main matrix features for the unlabelled applicants, leaving string columns unencoded.

    Nothing is fitted or pruned, so a saved model's features are available even if these tables are sparse.
    """
    rollups = _build_main_rollups(tables, dict.fromkeys(APPLICANT_HISTORY_TABLES, ()))
    return _join_rollups(
        pack_application_features(clean_applications(tables["application_test"])),
        rollups,
    )


def build_curated_matrix(tables: Mapping[str, DataFrame]) -> FeatureMatrix:
    """Build the curated application features and 170 history aggregates, leaving string columns unencoded."""
    days_ago_exprs = {
        name: rescale(name, -1) for name in ("days_credit", "days_credit_update")
    }
    rollups = _build_curated_rollups(
        {**tables, "bureau": derive(tables["bureau"], days_ago_exprs)},
        ("mean", "max"),
        {},
    )
    return _join_rollups(
        pack_application_features(
            clean_curated_applications(union_applications(tables))
        ),
        rollups,
    )


def build_revised_matrix(tables: Mapping[str, DataFrame]) -> FeatureMatrix:
    """Like ``build_curated_matrix``, with four durations in years, active loan features and total days past due."""
    active_loan_exprs = {
        "active_count": count_where(histories.IS_ACTIVE),
        "active_ratio": rate_where(histories.IS_ACTIVE),
    }
    rollups = _build_curated_rollups(tables, ("mean", "max", "sum"), active_loan_exprs)
    return _join_rollups(
        pack_application_features(
            clean_revised_applications(union_applications(tables))
        ),
        rollups,
    )


def _build_main_rollups(
    tables: Mapping[str, DataFrame], skip: Mapping[str, Collection[str]]
) -> list[DataFrame]:
    return [
        histories.aggregate_bureau(
            tables["bureau"], tables["bureau_balance"], skip["bureau"]
        ),
        histories.aggregate_previous_applications(
            tables["previous_application"], skip["previous_application"]
        ),
        histories.aggregate_card_balances(
            tables["credit_card_balance"], skip["credit_card_balance"]
        ),
        histories.aggregate_pos_balances(
            tables["pos_cash_balance"], skip["pos_cash_balance"]
        ),
        histories.aggregate_installments(
            tables["installments_payments"], skip["installments_payments"]
        ),
    ]


def _get_rollup_columns(rollups: Sequence[DataFrame]) -> set[str]:
    return {name for rollup in rollups for name in rollup.columns}


def _encode_application_features(
    applications: DataFrame, levels: Levels
) -> FeatureMatrix:
    """One-hot encode the applications, sorting indicators by name because the later of two collinear features is dropped."""
    numeric_matrix = pack_application_features(applications)
    encoded = one_hot_matrix(numeric_matrix, levels)
    return encoded.select(
        [*numeric_matrix.names, *sorted(encoded.names[len(numeric_matrix.names) :])]
    )


def _build_curated_rollups(
    tables: Mapping[str, DataFrame],
    pos_statistics: Sequence[str],
    extra_bureau_exprs: Mapping[str, str],
) -> list[DataFrame]:
    bureau_exprs = {
        "loans_count": "count(*)",
        **statistic_exprs(
            dict.fromkeys(CURATED_BUREAU_COLUMNS, CURATED_STATISTICS), "bureau_agg__"
        ),
        **histories.named_ratio(*histories.DEBT_RATIO),
        **extra_bureau_exprs,
    }
    specs_by_table = {
        "previous_application": (
            dict.fromkeys(CURATED_PREVIOUS_COLUMNS, CURATED_STATISTICS),
            "pre_app__",
        ),
        "credit_card_balance": (
            dict.fromkeys(CARD_MEASURES, CURATED_STATISTICS),
            CARD_PREFIX,
        ),
        "pos_cash_balance": (
            dict.fromkeys(CURATED_POS_COLUMNS, pos_statistics),
            "pos_cash__",
        ),
        "installments_payments": (CURATED_PAYMENT_SPEC, "instal__"),
    }
    return [
        aggregate(tables["bureau"], [APPLICANT_ID], bureau_exprs),
        *(
            aggregate_by_spec(tables[name], [APPLICANT_ID], spec, prefix)
            for name, (spec, prefix) in specs_by_table.items()
        ),
    ]


def _join_rollups(
    application_matrix: FeatureMatrix, rollups: Sequence[DataFrame]
) -> FeatureMatrix:
    return _join_rollups_and_measure_missing(application_matrix, rollups, gaps=False)[0]


def _join_rollups_and_measure_missing(
    application_matrix: FeatureMatrix, rollups: Sequence[DataFrame], gaps: bool = True
) -> tuple[FeatureMatrix, dict[str, float]]:
    joined = application_matrix.join(
        [FeatureMatrix.pack(rollup, [APPLICANT_ID]) for rollup in rollups], APPLICANT_ID
    )
    (matrix, row_count, missing_shares), applicant_count = run_concurrently(
        application_matrix.rows.sparkSession,
        lambda: joined.measured(gaps),
        lambda: require_unique_key(application_matrix.rows, APPLICANT_ID),
    )
    if row_count != applicant_count:
        raise ValueError(
            f"the joins turned {applicant_count} applicants into {row_count} rows"
        )
    return matrix, missing_shares


def feature_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main matrix, one row per applicant, and return its non-null values in long format."""
    matrix = build_main_matrix(read_tables(spark, source_dir, SOURCE_TABLES)).pruned
    OutputFolder(spark, output_dir).write("feature_matrix", matrix.to_wide())
    return matrix.to_long().filter("value IS NOT NULL")


def listed_feature_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the one-hot encoded curated matrix and return its unencoded non-null values in long format."""
    matrix = build_curated_matrix(read_tables(spark, source_dir, CURATED_TABLES))
    OutputFolder(spark, output_dir).write(
        "listed_feature_matrix", one_hot_matrix(matrix).to_wide()
    )
    return _unpivot_matrix(matrix)


def revised_feature_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the one-hot encoded revised matrix and return its unencoded non-null values in long format."""
    matrix = build_revised_matrix(read_tables(spark, source_dir, CURATED_TABLES))
    OutputFolder(spark, output_dir).write(
        "revised_feature_matrix", one_hot_matrix(matrix).to_wide()
    )
    return _unpivot_matrix(matrix)


def _unpivot_matrix(matrix: FeatureMatrix) -> DataFrame:
    string_columns = text_columns(matrix.rows)
    numeric_df = matrix.to_long().drop(*string_columns).filter("value IS NOT NULL")
    string_df = to_long(
        matrix.rows, ROW_KEYS, string_columns, "feature", "string"
    ).filter("value IS NOT NULL")
    return union_by_name(
        [numeric_df, string_df.withColumnRenamed("value", "text_value")]
    )


def export_feature_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the imputed main matrix as CSV and return per-feature statistics computed from the written files.

    The debt and payment ratios are set to 0 where a positive sum is divided by a zero sum. All other
    missing values are imputed with the feature's mean and counted in ``filled_count``.
    """
    tables = read_tables(spark, source_dir, SOURCE_TABLES)
    stages = build_main_matrix(tables)
    matrix = _replace_posinf_ratio_with_zero(
        stages.joined, tables["bureau"], "bureau_", *histories.DEBT_RATIO
    )
    matrix = _replace_posinf_ratio_with_zero(
        matrix, tables["installments_payments"], "instal_", *histories.PAID_RATIO
    )
    matrix = matrix.select(stages.pruned.names)

    path = OutputFolder(spark, output_dir).claim("feature_matrix.csv")
    means, filled_counts_df = _compute_imputation_stats(matrix, stages.missing_shares)
    imputed = matrix.fill(means)
    write_matrix_csv(imputed, path, mode="overwrite")

    summary_exprs = {
        f"{name}_value": statistic_expr(name, "value")
        for name in ("mean", "min", "max")
    }
    summary_df = read_matrix_csv(path, like=imputed).per_feature(
        {"value_count": "count(value)", **summary_exprs}
    )
    report = matrix.report(filled_counts_df.join(summary_df, "position", "left")).drop(
        "feature_no"
    )
    return fill_constant(report, 0, ["filled_count", "value_count"])


def _compute_imputation_stats(
    matrix: FeatureMatrix, missing_shares: Mapping[str, float]
) -> tuple[dict[str, float], DataFrame]:
    """Compute the feature means and the ``filled_count`` for each ``position`` in a single pass.

    Only the debt and payment ratios have changed since ``missing_shares`` was computed, so only their nulls are recounted.
    """
    ratio_names = [
        name
        for name, *_ in (histories.DEBT_RATIO, histories.PAID_RATIO)
        if name in matrix.names
    ]
    null_count_exprs = {
        name: f"count_if({matrix.feature(name)} IS NULL)" for name in ratio_names
    }
    observation = ObservedMetrics(
        matrix.rows, {"row_count": "count(*)", **null_count_exprs}
    )
    means = fit_means(FeatureMatrix(observation.rows, matrix.names))
    row_count, *ratio_null_counts = observation.totals().first()
    null_counts = {
        name: round(share * row_count) for name, share in missing_shares.items()
    } | dict(zip(ratio_names, ratio_null_counts))
    filled_counts = enumerate(null_counts.get(name, 0) for name in matrix.names)
    return means, create_lookup_table(
        matrix.rows.sparkSession, filled_counts, "position int, filled_count bigint"
    )


def _replace_posinf_ratio_with_zero(
    matrix: FeatureMatrix,
    history: DataFrame,
    prefix: str,
    name: str,
    numerator: str,
    denominator: str,
) -> FeatureMatrix:
    """Set a ratio to 0 where a positive sum is divided by zero, rescanning the history only if a sum feature was pruned."""
    sum_exprs = statistic_exprs(
        dict.fromkeys((numerator, denominator), ["sum"]), prefix
    )
    pruned_sum_exprs = {
        feature: expr
        for feature, expr in sum_exprs.items()
        if feature not in matrix.names
    }
    if pruned_sum_exprs:
        matrix = matrix.join(
            [
                FeatureMatrix.pack(
                    aggregate(history, [APPLICANT_ID], pruned_sum_exprs), [APPLICANT_ID]
                )
            ],
            APPLICANT_ID,
        )
    numerator_sum, denominator_sum = map(matrix.feature, sum_exprs)
    return matrix.replace(
        name,
        f"if({denominator_sum} = 0 AND {numerator_sum} > 0, 0D, {matrix.feature(name)})",
    )


def select_matrix_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main matrix without features that are collinear with an earlier one, and return the collinearity report."""
    output = OutputFolder(spark, output_dir)
    matrix = build_main_matrix(read_tables(spark, source_dir, SOURCE_TABLES)).pruned
    report = output.write("collinearity_report", build_collinearity_report(matrix))
    output.write(
        "selected_features", matrix.drop(get_dropped_columns(report)).to_wide()
    )
    return report


def matrix_target_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each main matrix feature's correlation with the target among labelled applicants."""
    matrix = build_main_matrix(read_tables(spark, source_dir, SOURCE_TABLES)).pruned
    return target_correlation(
        matrix.transform(labelled_rows, LABEL_COLUMN), LABEL_COLUMN
    ).drop("feature_no")
