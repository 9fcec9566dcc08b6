"""Aggregate the credit history tables to one row per applicant.

Each table's statistics, counts and ratios are computed in a single aggregation, before any join to
the applications. This avoids join fan-out for applicants with very long histories.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.aggregate import (
    any_row,
    count_where,
    max_ratio,
    rate_where,
    ratio_of_sums,
    statistic_expr,
    statistic_exprs,
    sum_where,
)
from riskframe.functions.scalar import status_to_late, unbounded_ratio
from riskframe.operators import cleaning
from riskframe.operators.columns import numeric_columns, select_columns
from riskframe.operators.grouping import (
    aggregate,
    aggregate_numeric,
    count_distinct_by,
    rollup_through,
)
from riskframe.operators.joins import attach_features
from riskframe.operators.matrix import FeatureMatrix
from riskframe.plans.applications import DAYS_SENTINEL, ROW_KEYS
from riskframe.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    ID_COLUMNS,
    LOAN_MILESTONES,
    BUREAU_LOAN_ID,
)
from riskframe.sources.storage import OutputFolder
from riskframe.sources.tables import union_applications, read_table, read_tables

IS_LATE = f"{status_to_late('status')} = 1"
IS_ACTIVE = "credit_active = 'Active'"
IS_APPROVED = "name_contract_status = 'Approved'"

LATE_RATIO = {"late_ratio": rate_where(IS_LATE, empty=0.0)}

# Ratio-of-sums features, as (feature name, numerator column, denominator column).
DEBT_RATIO = ("amt_credit_debit_ratio", "amt_credit_sum_debt", "amt_credit_sum")
PAID_RATIO = ("inatal_payment_ratio", "amt_payment", "amt_instalment")

# Lookback windows, in days before the application.
RECENT_PERIODS = {"6m": 183, "12m": 365}


def compute_loan_delinquency(bureau_balance: DataFrame) -> DataFrame:
    """Compute the monthly report count, late count and late ratio per bureau loan. Supports streaming input."""
    agg_exprs = {
        "tot_count": "count(*)",
        "late_count": count_where(IS_LATE),
        **LATE_RATIO,
    }
    return aggregate(bureau_balance, [BUREAU_LOAN_ID], agg_exprs)


def aggregate_bureau(
    bureau: DataFrame, bureau_balance: DataFrame, skip: Collection[str] = ()
) -> DataFrame:
    """Aggregate bureau loans and their monthly reports per applicant, omitting statistics for columns in ``skip``."""
    columns = [*numeric_columns(bureau, {*ID_COLUMNS, *skip}), *LATE_RATIO]
    agg_exprs = statistic_exprs(
        dict.fromkeys(columns, ("count", "mean", "max", "min", "sum")), "bureau_"
    ) | {
        "loans_count": "count(*)",
        "active_app_count": count_where(IS_ACTIVE),
        "active_app_credit_amt": sum_where("amt_credit_sum", IS_ACTIVE),
        **named_ratio(*DEBT_RATIO),
        "active_ratio": rate_where(IS_ACTIVE),
    }
    rollup = rollup_through(
        bureau_balance, bureau, BUREAU_LOAN_ID, APPLICANT_ID, LATE_RATIO, agg_exprs
    )
    loan_type_counts = count_distinct_by(
        bureau, [APPLICANT_ID], "credit_type", "bureau_loan_types"
    )
    return _join_features_before_column(
        "amt_credit_debit_ratio", rollup, loan_type_counts
    )


def aggregate_previous_applications(
    previous_applications: DataFrame, skip: Collection[str] = ()
) -> DataFrame:
    """Aggregate previous applications per applicant, treating sentinel day values as null."""
    extra_exprs = {
        "tot_pre_count": "count(*)",
        "approve_count": count_where(IS_APPROVED),
        "app_rate": rate_where(IS_APPROVED),
        "previous_app_credit_ratio": ratio_of_sums("amt_application", "amt_credit"),
    }
    stat_names = ("var", "mean", "max", "min", "sum")
    rollup = aggregate_numeric(
        nullify_milestone_sentinels(previous_applications),
        [APPLICANT_ID],
        stat_names,
        "previous_",
        {*ID_COLUMNS, *skip},
        extra_exprs,
    )
    loan_type_counts = count_distinct_by(
        previous_applications, [APPLICANT_ID], "name_contract_type", "onus_loan_types"
    )
    return _join_features_before_column("tot_pre_count", rollup, loan_type_counts)


def aggregate_card_balances(
    card_balances: DataFrame, skip: Collection[str] = ()
) -> DataFrame:
    """Aggregate monthly credit card balances per applicant, across all cards."""
    return aggregate_numeric(
        card_balances,
        [APPLICANT_ID],
        ("mean", "max", "min", "sum"),
        "creditcrd_",
        {*ID_COLUMNS, *skip},
    )


def aggregate_pos_balances(
    pos_balances: DataFrame, skip: Collection[str] = ()
) -> DataFrame:
    """Aggregate monthly cash and point-of-sale loan balances per applicant, across all loans."""
    return aggregate_numeric(
        pos_balances,
        [APPLICANT_ID],
        ("mean", "max", "sum"),
        "pos_",
        {*ID_COLUMNS, *skip},
    )


def aggregate_installments(
    payments: DataFrame, skip: Collection[str] = ()
) -> DataFrame:
    """Aggregate instalment payments per applicant, including the ratio of amount paid to amount due."""
    extra_exprs = named_ratio(*PAID_RATIO)
    return aggregate_numeric(
        payments,
        [APPLICANT_ID],
        ("mean", "max", "sum"),
        "instal_",
        {*ID_COLUMNS, *skip},
        extra_exprs,
    )


def nullify_milestone_sentinels(previous_applications: DataFrame) -> DataFrame:
    """Replace the sentinel day value, which marks a loan milestone that was never reached, with null."""
    return cleaning.sentinel_to_null(
        previous_applications, dict.fromkeys(LOAN_MILESTONES, DAYS_SENTINEL)
    )


def named_ratio(name: str, numerator: str, denominator: str) -> dict[str, str]:
    """Map ``name`` to a ratio-of-sums expression, for a spec such as ``DEBT_RATIO`` or ``PAID_RATIO``."""
    return {name: ratio_of_sums(numerator, denominator)}


def compute_ratio_with_posinf_as_zero(
    history: DataFrame, name: str, numerator: str, denominator: str
) -> DataFrame:
    """Compute a ratio of sums per applicant. On division by zero, +inf is replaced with 0 and -inf is kept."""
    ratio_expr = unbounded_ratio(
        statistic_expr("sum", numerator), statistic_expr("sum", denominator)
    )
    return cleaning.replace_infinite(
        aggregate(history, [APPLICANT_ID], {name: ratio_expr}), [name]
    )


def loan_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fraction of monthly reports with a late status for each bureau loan."""
    return compute_loan_delinquency(read_table(spark, source_dir, "bureau_balance"))


def applicant_credit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise bureau loans per application: total and active counts, distinct types, debt and mean late ratio."""
    tables = read_tables(
        spark, source_dir, [*APPLICATION_TABLES, "bureau", "bureau_balance"]
    )
    summary = aggregate_bureau(
        tables["bureau"], tables["bureau_balance"], skip=tables["bureau"].columns
    ).select(
        APPLICANT_ID,
        "loans_count",
        "active_app_count",
        "active_app_credit_amt",
        "active_ratio",
        "bureau_loan_types",
        "amt_credit_debit_ratio",
        "bureau_late_ratio_mean",
    )
    return _join_rollups_to_applications(tables, summary)


def bureau_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bureau features, one row per applicant, and return them in long format."""
    rollup = aggregate_bureau(
        *read_tables(spark, source_dir, ["bureau", "bureau_balance"]).values()
    )
    return _write_and_unpivot(rollup, "bureau_features", output_dir)


def previous_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the previous application features, one row per applicant, and return them in long format."""
    rollup = aggregate_previous_applications(
        read_table(spark, source_dir, "previous_application")
    )
    return _write_and_unpivot(rollup, "previous_features", output_dir)


def card_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the credit card features, one row per applicant, and return them in long format."""
    rollup = aggregate_card_balances(
        read_table(spark, source_dir, "credit_card_balance")
    )
    return _write_and_unpivot(rollup, "card_features", output_dir)


def pos_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cash and point-of-sale loan features per applicant, including days past due."""
    return aggregate_pos_balances(read_table(spark, source_dir, "pos_cash_balance"))


def installment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute instalment payment features per applicant, including the ratio of amount paid to amount due."""
    return aggregate_installments(
        read_table(spark, source_dir, "installments_payments")
    )


def bureau_risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute risk indicators per applicant for foreign-currency, overdue and prolonged bureau loans."""
    agg_exprs = {
        "any_foreign_currency": any_row("currency != 'local'"),
        "any_overdue": any_row("credit_day_overdue > 0"),
        "any_prolonged": any_row("prolong_count > 0"),
        "max_days_overdue": "max(credit_day_overdue)",
        "max_overdue_amount": "max(amt_credit_max_overdue)",
        "max_overdue_ratio": max_ratio("amt_credit_max_overdue", "amt_credit_sum"),
    }
    return aggregate(read_table(spark, source_dir, "bureau"), [APPLICANT_ID], agg_exprs)


def recent_credit_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the count and total amount of bureau loans opened in the 6 and 12 months before each application."""
    period_conditions = {
        period: f"days_credit BETWEEN -{days} AND 0"
        for period, days in RECENT_PERIODS.items()
    }
    agg_exprs = {
        "loans_count": "count(*)",
        **{
            f"loans_{period}": count_where(condition)
            for period, condition in period_conditions.items()
        },
        **{
            f"credit_{period}": sum_where("amt_credit_sum", condition)
            for period, condition in period_conditions.items()
        },
    }
    return aggregate(read_table(spark, source_dir, "bureau"), [APPLICANT_ID], agg_exprs)


def payment_gap_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the applicant's underpayment rate and payment shortfall statistics for each application."""
    tables = read_tables(
        spark, source_dir, [*APPLICATION_TABLES, "installments_payments"]
    )
    payment_gaps = cleaning.add_payment_features(
        tables["installments_payments"], "amt_payment", "amt_instalment"
    )
    agg_exprs = {
        "payment_count": "count(*)",
        "short_rate": rate_where("payment_diff > 0", empty=0.0),
        **statistic_exprs(
            {"payment_ratio": ("mean", "min"), "payment_diff": ("mean", "max", "sum")}
        ),
    }
    return _join_rollups_to_applications(
        tables, aggregate(payment_gaps, [APPLICANT_ID], agg_exprs)
    )


def replace_infinite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the debt and payment ratios for each application, replacing positive infinity with 0."""
    tables = read_tables(
        spark, source_dir, [*APPLICATION_TABLES, "bureau", "installments_payments"]
    )
    ratios = [
        compute_ratio_with_posinf_as_zero(tables["bureau"], *DEBT_RATIO),
        compute_ratio_with_posinf_as_zero(tables["installments_payments"], *PAID_RATIO),
    ]
    return _join_rollups_to_applications(tables, *ratios)


def _join_rollups_to_applications(
    tables: Mapping[str, DataFrame], *rollups: DataFrame
) -> DataFrame:
    return attach_features(
        select_columns(union_applications(tables), ROW_KEYS), rollups, APPLICANT_ID
    )


def _join_features_before_column(
    column: str, rollup: DataFrame, extra_features: DataFrame
) -> DataFrame:
    insert_index = rollup.columns.index(column)
    column_order = [
        *rollup.columns[:insert_index],
        *extra_features.columns[1:],
        *rollup.columns[insert_index:],
    ]
    return select_columns(
        attach_features(rollup, [extra_features], APPLICANT_ID), column_order
    )


def _write_and_unpivot(
    rollup: DataFrame, name: str, output_dir: str | None
) -> DataFrame:
    written = OutputFolder(rollup.sparkSession, output_dir).write(name, rollup)
    return FeatureMatrix.pack(written, [APPLICANT_ID]).to_long()
