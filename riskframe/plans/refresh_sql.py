"""SQL query for the refreshed credit card statistics, fully recomputed from all months."""

from riskframe.plans.matrices_sql import CURATED_CARD_STATISTICS
from riskframe.plans.tables_sql import cells, select_list, source_table_sql

REFRESHED_CARD_FEATURES = f"""
WITH per_applicant AS (
    SELECT sk_id_curr, count(*) AS row_count,
        CASE count(*) FILTER (months_balance >= -1)
            WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated'
        END AS merge_action,
        {select_list(CURATED_CARD_STATISTICS)}
    FROM {source_table_sql("credit_card_balance")}
    GROUP BY sk_id_curr
)
SELECT sk_id_curr, merge_action, row_count, column_name AS feature, value
FROM {cells("per_applicant", CURATED_CARD_STATISTICS, "sk_id_curr, merge_action, row_count")}
"""
