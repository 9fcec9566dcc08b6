"""SQL equivalents of the credit history rollups."""

from riskframe.plans.tables_sql import (
    APPLICATIONS,
    BUREAU,
    PAYMENTS,
    cells,
    get_measure_columns,
    statistic_exprs,
    select_list,
    source_table_sql,
)
from riskframe.sources.schemas import LOAN_MILESTONES

LOAN_DELINQUENCY = """
SELECT sk_id_bureau, count(*) AS tot_count, nullif(count(*) FILTER (late), 0) AS late_count,
    count(*) FILTER (late) / count(*) AS late_ratio
FROM (SELECT *, status IS NULL OR status NOT IN ('C', '0', 'X') AS late FROM bureau_balance)
GROUP BY ALL
"""

LOANS_WITH_LATE_RATIO = (
    f"(FROM {BUREAU} LEFT JOIN ({LOAN_DELINQUENCY}) USING (sk_id_bureau))"
)

CLEANED_PREVIOUS_APPLICATIONS = f"""(
SELECT * REPLACE ({select_list({column: f"nullif({column}, 365243)" for column in LOAN_MILESTONES})})
FROM {source_table_sql("previous_application")}
)"""

ACTIVE_COUNT = "nullif(count(*) FILTER (credit_active = 'Active'), 0)"
DEBT_RATIO = "coalesce(sum(amt_credit_sum_debt), 0) / nullif(sum(amt_credit_sum), 0)"
PAID_RATIO = "coalesce(sum(amt_payment), 0) / nullif(sum(amt_instalment), 0)"
_APPROVED_COUNT = "nullif(count(*) FILTER (name_contract_status = 'Approved'), 0)"

# History table -> (source relation, feature prefix, statistic names, extra feature expressions).
ROLLUPS = {
    "bureau": (
        LOANS_WITH_LATE_RATIO,
        "bureau_",
        "count mean max min sum",
        {
            **statistic_exprs("bureau_", ["late_ratio"], "count mean max min sum"),
            "loans_count": "count(*)",
            "active_app_count": ACTIVE_COUNT,
            "active_app_credit_amt": "sum(coalesce(amt_credit_sum, 0)) FILTER (credit_active = 'Active')",
            "bureau_loan_types": "count(DISTINCT credit_type)",
            "amt_credit_debit_ratio": DEBT_RATIO,
            "active_ratio": f"{ACTIVE_COUNT} / count(*)",
        },
    ),
    "previous_application": (
        CLEANED_PREVIOUS_APPLICATIONS,
        "previous_",
        "var mean max min sum",
        {
            "onus_loan_types": "count(DISTINCT name_contract_type)",
            "tot_pre_count": "count(*)",
            "approve_count": _APPROVED_COUNT,
            "app_rate": f"{_APPROVED_COUNT} / count(*)",
            "previous_app_credit_ratio": "coalesce(sum(amt_application), 0) / nullif(sum(amt_credit), 0)",
        },
    ),
    "credit_card_balance": (
        source_table_sql("credit_card_balance"),
        "creditcrd_",
        "mean max min sum",
        {},
    ),
    "pos_cash_balance": ("pos_cash_balance", "pos_", "mean max sum", {}),
    "installments_payments": (
        PAYMENTS,
        "instal_",
        "mean max sum",
        {"inatal_payment_ratio": PAID_RATIO},
    ),
}


def rollup_feature_exprs(name: str) -> dict[str, str]:
    """Return the aggregate expressions for a history table, keyed by feature name."""
    _, prefix, stat_names, extra_exprs = ROLLUPS[name]
    return statistic_exprs(prefix, get_measure_columns(name), stat_names) | extra_exprs


def build_rollup_query(name: str) -> str:
    """Build a query that aggregates a history table to one row per applicant."""
    return f"SELECT sk_id_curr, {select_list(rollup_feature_exprs(name))} FROM {ROLLUPS[name][0]} GROUP BY sk_id_curr"


def rollup_cells(name: str) -> str:
    """Build a query that unpivots a history table's rollup to one row per applicant and feature."""
    unpivoted = cells(
        f"({build_rollup_query(name)})", rollup_feature_exprs(name), "sk_id_curr"
    )
    return f"SELECT sk_id_curr, column_name AS feature, value FROM {unpivoted}"


BUREAU_FEATURES = rollup_cells("bureau")
PREVIOUS_FEATURES = rollup_cells("previous_application")
CARD_FEATURES = rollup_cells("credit_card_balance")
POS_FEATURES = build_rollup_query("pos_cash_balance")
INSTALLMENT_FEATURES = build_rollup_query("installments_payments")

APPLICANT_CREDIT_SUMMARY = f"""
SELECT sk_id_curr, target, loans_count, active_app_count, active_app_credit_amt, active_ratio,
    bureau_loan_types, amt_credit_debit_ratio, bureau_late_ratio_mean
FROM {APPLICATIONS} LEFT JOIN ({build_rollup_query("bureau")}) USING (sk_id_curr)
"""

BUREAU_RISK_FLAGS = f"""
SELECT sk_id_curr,
    count(*) FILTER (currency <> 'local') > 0 AS any_foreign_currency,
    count(*) FILTER (credit_day_overdue > 0) > 0 AS any_overdue,
    count(*) FILTER (prolong_count > 0) > 0 AS any_prolonged,
    max(credit_day_overdue) AS max_days_overdue,
    max(amt_credit_max_overdue) AS max_overdue_amount,
    max(amt_credit_max_overdue / nullif(amt_credit_sum, 0)) AS max_overdue_ratio
FROM {BUREAU}
GROUP BY sk_id_curr
"""

RECENT_CREDIT_ACTIVITY = f"""
SELECT sk_id_curr, count(*) AS loans_count,
    nullif(count(*) FILTER (days_credit BETWEEN -183 AND 0), 0) AS loans_6m,
    nullif(count(*) FILTER (days_credit BETWEEN -365 AND 0), 0) AS loans_12m,
    sum(coalesce(amt_credit_sum, 0)) FILTER (days_credit BETWEEN -183 AND 0) AS credit_6m,
    sum(coalesce(amt_credit_sum, 0)) FILTER (days_credit BETWEEN -365 AND 0) AS credit_12m
FROM {BUREAU}
GROUP BY sk_id_curr
"""

PAYMENT_GAP_FEATURES = f"""
WITH gaps AS (
    SELECT sk_id_curr, amt_payment / nullif(amt_instalment, 0) AS ratio, amt_instalment - amt_payment AS diff
    FROM {PAYMENTS}
), per_applicant AS (
    SELECT sk_id_curr, count(*) AS payment_count, count(*) FILTER (diff > 0) / count(*) AS short_rate,
        avg(ratio) AS payment_ratio_mean, min(ratio) AS payment_ratio_min,
        avg(diff) AS payment_diff_mean, max(diff) AS payment_diff_max, coalesce(sum(diff), 0) AS payment_diff_sum
    FROM gaps GROUP BY sk_id_curr
)
FROM (SELECT sk_id_curr, target FROM {APPLICATIONS}) LEFT JOIN per_applicant USING (sk_id_curr)
"""


def _ratio_with_posinf_as_zero_query(
    relation: str, name: str, numerator: str, denominator: str
) -> str:
    return f"""(
    SELECT sk_id_curr,
        CASE WHEN below <> 0 THEN above / below WHEN above > 0 THEN 0 WHEN above < 0 THEN '-inf'::DOUBLE END AS {name}
    FROM (
        SELECT sk_id_curr, coalesce(sum({numerator}), 0) AS above, coalesce(sum({denominator}), 0) AS below
        FROM {relation} GROUP BY sk_id_curr
    ))"""


RATIOS_WITHOUT_INFINITY = f"""
FROM (SELECT sk_id_curr, target FROM {APPLICATIONS})
LEFT JOIN {_ratio_with_posinf_as_zero_query(BUREAU, "amt_credit_debit_ratio", "amt_credit_sum_debt", "amt_credit_sum")}
    USING (sk_id_curr)
LEFT JOIN {_ratio_with_posinf_as_zero_query(PAYMENTS, "inatal_payment_ratio", "amt_payment", "amt_instalment")} USING (sk_id_curr)
"""
