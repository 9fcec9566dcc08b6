"""Reference SQL for the streaming jobs' output tables after all input has been processed."""

from riskframe.plans.applications_sql import AFFORDABILITY_AND_CONTACT_FEATURES
from riskframe.plans.histories_sql import LOAN_DELINQUENCY, PAID_RATIO
from riskframe.plans.ingestion_sql import ACCEPTED_LINES
from riskframe.plans.tables_sql import (
    AGE_EXPR,
    PAYMENTS,
    build_missing_counts_query,
    statistic_exprs,
    select_list,
)

APPLICANT_LATE_RATIO = f"""
SELECT sk_id_curr, count(*) AS reported_loans, sum(tot_count)::BIGINT AS report_count,
    avg(late_ratio) AS late_ratio_mean, max(late_ratio) AS late_ratio_max
FROM bureau JOIN ({LOAN_DELINQUENCY}) USING (sk_id_bureau)
GROUP BY sk_id_curr
"""

PAYMENT_FEATURES = f"""
SELECT sk_id_curr, count(*) AS payment_count,
    {select_list(statistic_exprs("instal_", ["amt_instalment", "amt_payment"], "max mean sum"))},
    {PAID_RATIO} AS inatal_payment_ratio
FROM {PAYMENTS}
GROUP BY sk_id_curr
"""

CARD_MISSING_PROFILE = f"""
SELECT *, missing_count / row_count AS missing_share, 2 * missing_count > row_count AS sparse
FROM {build_missing_counts_query("credit_card_balance")}
WHERE row_count > 0
"""

INTAKE_FEATURES = f"""
SELECT line_id, file_name, sk_id_curr, {AGE_EXPR} AS age,
    nullif(days_employed, 365243) / -365.0::DOUBLE + 0 AS years_employed, {AFFORDABILITY_AND_CONTACT_FEATURES}
FROM ({ACCEPTED_LINES}) raw
WHERE code_gender IS DISTINCT FROM 'XNA'
"""

QUARANTINED_LINES = f"""
FROM application_csv ANTI JOIN ({ACCEPTED_LINES}) USING (line_id) WHERE line_no <> 1 AND raw_line <> ''
"""
