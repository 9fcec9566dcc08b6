"""Reference SQL for the loan-level and payment-level jobs, using standard window functions."""

from riskframe.plans.tables_sql import BUREAU, PAYMENTS, cells, source_table_sql

FIRST_LOANS = f"""
SELECT row_number() OVER (ORDER BY sk_id_bureau)::INT AS row_no, * FROM {BUREAU} ORDER BY sk_id_bureau LIMIT 10
"""

FIRST_APPLICANTS_PAYMENTS = f"FROM {PAYMENTS} WHERE sk_id_curr = (SELECT min(sk_id_curr) FROM installments_payments)"

FIRST_APPLICANTS_MONTHLY_BALANCES = f"""
WITH months AS (
    SELECT 'credit_card_balance' AS table_name, * FROM {source_table_sql("credit_card_balance")}
    UNION ALL BY NAME
    SELECT 'pos_cash_balance' AS table_name, * FROM pos_cash_balance
)
SELECT table_name,
    row_number() OVER (
        PARTITION BY table_name
        ORDER BY months_balance, sk_id_prev, amt_balance, amt_credit_limit_actual, sk_dpd, sk_dpd_def
    ) AS row_no,
    sk_id_curr, sk_id_prev, months_balance, amt_balance, amt_credit_limit_actual, sk_dpd, sk_dpd_def
FROM months
WHERE sk_id_curr = (SELECT min(sk_id_curr) FROM credit_card_balance SEMI JOIN pos_cash_balance USING (sk_id_curr))
"""

PAYMENT_GAPS = f"""
SELECT sk_id_curr, sk_id_prev, num_instalment_number, amt_instalment, amt_payment,
    amt_payment / nullif(amt_instalment, 0) AS payment_ratio, amt_instalment - amt_payment AS payment_diff
FROM {PAYMENTS}
"""

PAYMENTS_WITH_APPLICANT_STATISTICS = f"""
SELECT sk_id_curr, sk_id_prev, num_instalment_number, amt_payment,
    count(amt_payment) OVER applicant AS amt_payment_count, avg(amt_payment) OVER applicant AS amt_payment_mean,
    min(amt_payment) OVER applicant AS amt_payment_min, max(amt_payment) OVER applicant AS amt_payment_max
FROM {PAYMENTS}
WINDOW applicant AS (PARTITION BY sk_id_curr)
"""

LOAN_CROSSTABS = f"""
WITH loans AS (
    FROM {cells("bureau", ["credit_active", "credit_type"], "sk_id_curr", "VARCHAR")} WHERE value IS NOT NULL
)
SELECT column_name, sk_id_curr, level, count(*) FILTER (value = level) AS loan_count
FROM loans JOIN (SELECT DISTINCT column_name, value AS level FROM loans) USING (column_name)
GROUP BY column_name, sk_id_curr, level
"""

LOANS_WITH_CREDIT_HISTORY = f"""
WITH record AS (
    SELECT sk_id_bureau, sk_id_curr,
        count(*) OVER applicant AS loans_count,
        count(*) FILTER (credit_active = 'Active') OVER applicant AS active_count,
        count(*) FILTER (credit_active = 'Bad debt') OVER applicant AS bad_debt_count,
        count(*) FILTER (credit_active = 'Closed') OVER applicant AS closed_count,
        count(*) FILTER (credit_active = 'Sold') OVER applicant AS sold_count,
        count(credit_type) OVER (PARTITION BY sk_id_curr, credit_type) AS same_type_count,
        -avg(days_credit) OVER applicant AS days_credit_mean,
        -max(days_credit::DOUBLE) OVER applicant AS days_credit_max,
        -min(days_credit::DOUBLE) OVER applicant AS days_credit_min,
        sum(days_credit) OVER applicant / -183 AS days_credit_6m,
        sum(days_credit) OVER applicant / -365 AS days_credit_12m,
        avg(amt_credit_sum) OVER applicant AS amt_credit_sum_mean,
        max(amt_credit_sum) OVER applicant AS amt_credit_sum_max,
        min(amt_credit_sum) OVER applicant AS amt_credit_sum_min,
        max(amt_credit_sum_debt) OVER applicant AS amt_credit_sum_debt_max,
        max(amt_credit_sum_limit) OVER applicant AS amt_credit_sum_limit_max,
        -max(days_credit_update::DOUBLE) OVER applicant AS days_credit_update_max,
        max(credit_day_overdue::DOUBLE) OVER applicant AS credit_day_overdue_max,
        min(days_credit_enddate) OVER applicant AS days_credit_enddate_min,
        max(days_credit_enddate) OVER applicant AS days_credit_enddate_max,
        max(amt_credit_max_overdue) OVER applicant AS amt_credit_max_overdue_max
    FROM {BUREAU}
    WINDOW applicant AS (PARTITION BY sk_id_curr)
)
SELECT coalesce(COLUMNS('(.*)'), 0) + 0 AS '\\1' FROM record
"""
