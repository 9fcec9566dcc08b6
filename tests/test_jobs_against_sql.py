"""Test that each job with an exact result matches its reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskframe.plans import (
    applications,
    applications_sql,
    details,
    details_sql,
    exploration,
    exploration_sql,
    histories,
    histories_sql,
    ingestion,
    ingestion_sql,
    matrices,
    matrices_sql,
    preparation,
    preparation_sql,
    refresh,
    refresh_sql,
    sampling,
    sampling_sql,
)
from riskframe.streaming import applications as live_applications
from riskframe.streaming import histories as live_histories
from riskframe.streaming import results_sql
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_table,
    get_physical_plan,
    recorded_plans,
    run_sql,
    session_settings,
)

REFERENCE_SQL = {
    ingestion.csv_scan: ingestion_sql.PARSED_APPLICATIONS,
    ingestion.csv_infer_types: ingestion_sql.INFERRED_TYPES,
    ingestion.csv_sink: ingestion_sql.EXPORTED_APPLICATIONS,
    ingestion.key_integrity_report: ingestion_sql.KEY_INTEGRITY,
    exploration.application_profile_report: exploration_sql.APPLICATION_PROFILE,
    exploration.table_shapes: exploration_sql.TABLE_SHAPES,
    exploration.class_balance: exploration_sql.CLASS_BALANCE,
    exploration.missing_profile: exploration_sql.MISSING_PROFILE,
    exploration.category_frequencies: exploration_sql.CATEGORY_FREQUENCIES,
    exploration.value_counts: exploration_sql.STATUS_COUNTS,
    exploration.contact_channel_counts: exploration_sql.CONTACT_CHANNEL_COUNTS,
    exploration.describe_numeric: exploration_sql.NUMERIC_DESCRIPTIONS,
    exploration.histogram: exploration_sql.HISTOGRAM,
    exploration.segment_summary: exploration_sql.TENURE_AND_AGE_BY_INCOME_TYPE,
    exploration.target_rate_by_bin: exploration_sql.DEFAULT_RATE_BY_AGE,
    exploration.target_rate_by_category: exploration_sql.DEFAULT_RATE_BY_CATEGORY,
    exploration.target_rate_by_late_ratio: exploration_sql.DEFAULT_RATE_BY_LATE_RATIO,
    exploration.target_correlation: exploration_sql.TARGET_CORRELATION,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.roc_auc: exploration_sql.COLUMN_AUCS,
    details.preview: details_sql.FIRST_LOANS,
    details.lookup_entity: details_sql.FIRST_APPLICANTS_PAYMENTS,
    details.entity_history: details_sql.FIRST_APPLICANTS_MONTHLY_BALANCES,
    details.payment_gap: details_sql.PAYMENT_GAPS,
    details.window_stats: details_sql.PAYMENTS_WITH_APPLICANT_STATISTICS,
    details.crosstab_counts: details_sql.LOAN_CROSSTABS,
    details.bureau_row_features: details_sql.LOANS_WITH_CREDIT_HISTORY,
    applications.application_features: applications_sql.APPLICATION_FEATURES,
    applications.listed_application_features: applications_sql.CURATED_APPLICATION_FEATURES,
    histories.applicant_credit_summary: histories_sql.APPLICANT_CREDIT_SUMMARY,
    histories.loan_delinquency: histories_sql.LOAN_DELINQUENCY,
    histories.bureau_features: histories_sql.BUREAU_FEATURES,
    histories.previous_features: histories_sql.PREVIOUS_FEATURES,
    histories.card_features: histories_sql.CARD_FEATURES,
    histories.pos_features: histories_sql.POS_FEATURES,
    histories.installment_features: histories_sql.INSTALLMENT_FEATURES,
    histories.bureau_risk_flags: histories_sql.BUREAU_RISK_FLAGS,
    histories.recent_credit_activity: histories_sql.RECENT_CREDIT_ACTIVITY,
    histories.payment_gap_features: histories_sql.PAYMENT_GAP_FEATURES,
    histories.replace_infinite: histories_sql.RATIOS_WITHOUT_INFINITY,
    refresh.refresh_card_features: refresh_sql.REFRESHED_CARD_FEATURES,
    matrices.feature_matrix: matrices_sql.FEATURE_MATRIX,
    matrices.listed_feature_matrix: matrices_sql.CURATED_FEATURE_MATRIX,
    matrices.revised_feature_matrix: matrices_sql.REVISED_FEATURE_MATRIX,
    matrices.export_feature_matrix: matrices_sql.EXPORTED_FEATURES,
    matrices.select_matrix_features: matrices_sql.MATRIX_COLLINEARITY,
    matrices.matrix_target_correlation: matrices_sql.MATRIX_TARGET_CORRELATION,
    preparation.drop_sparse_columns: preparation_sql.SPARSE_COLUMNS,
    preparation.drop_collinear: preparation_sql.COLLINEAR_COLUMNS,
    preparation.impute_mean: preparation_sql.MEAN_FILLED_APPLICATIONS,
    preparation.impute_median: preparation_sql.MEDIAN_FILLED_PREVIOUS,
    preparation.standardize: preparation_sql.STANDARDIZED_LOANS,
    preparation.one_hot: preparation_sql.NONZERO_INDICATORS,
    preparation.fit_apply_preprocessing: preparation_sql.PREPROCESSED_NEW_APPLICATIONS,
    sampling.minority_neighbours: sampling_sql.NEAREST_DEFAULTS,
    live_histories.stream_loan_delinquency: histories_sql.LOAN_DELINQUENCY,
    live_histories.stream_applicant_late_ratio: results_sql.APPLICANT_LATE_RATIO,
    live_histories.stream_installment_features: results_sql.PAYMENT_FEATURES,
    live_histories.stream_missing_profile: results_sql.CARD_MISSING_PROFILE,
    live_applications.stream_application_intake: results_sql.INTAKE_FEATURES,
}

# Expected row counts for jobs that report per column, bin or table, and so return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    ingestion.key_integrity_report: 6,
    exploration.application_profile_report: 59,
    exploration.table_shapes: 8,
    exploration.missing_profile: 128,
    exploration.describe_numeric: 47,
    exploration.target_rate_by_bin: 10,
    exploration.target_correlation: 42,
    exploration.correlation_matrix: 903,
    exploration.roc_auc: 42,
    preparation.drop_sparse_columns: 140,
    preparation.drop_collinear: 42,
    matrices.export_feature_matrix: 278,
    matrices.select_matrix_features: 278,
    matrices.matrix_target_correlation: 278,
}

parametrize_all_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)


def run_jobs(request, spark, source_dir):
    """Run the selected tests' jobs concurrently, since a single small job leaves most cores idle."""

    def run_job(job):
        result_df = job(spark, source_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.fixture(scope="module")
def on_given_tables(request, spark, small_sources):
    with recorded_plans(spark) as checkpoint_plans:
        return run_jobs(request, spark, small_sources), "".join(checkpoint_plans)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_sources):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        return run_jobs(request, spark, awkward_sources)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_sources):
    return run_jobs(request, spark, empty_sources)


@parametrize_all_jobs
def test_matches_reference_sql_on_sample_data(on_given_tables, small_sources, job):
    futures, checkpoint_plans = on_given_tables
    plan, rows = futures[job].result()
    plan += checkpoint_plans
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]
    assert_same_table(rows, run_sql(small_sources, REFERENCE_SQL[job]))


@parametrize_all_jobs
def test_matches_reference_sql_on_edge_case_data(
    on_awkward_tables, awkward_sources, job
):
    _, rows = on_awkward_tables[job].result()
    assert_same_table(rows, run_sql(awkward_sources, REFERENCE_SQL[job]))


@parametrize_all_jobs
def test_returns_expected_row_count_on_empty_input(on_empty_tables, job):
    _, rows = on_empty_tables[job].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
