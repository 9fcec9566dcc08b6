"""Reference SQL for the application features."""

from riskframe.plans.tables_sql import (
    AGE_EXPR,
    APPLICATIONS,
    CONTACT_COUNT_EXPR,
    YEARS_EMPLOYED_OR_ZERO_EXPR,
)

_BASE_FEATURES = """
    sk_id_curr, target,
    CASE name_contract_type WHEN 'Cash loans' THEN 0 WHEN 'Revolving loans' THEN 1 END AS name_contract_type,
    CASE code_gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 END AS code_gender,
    CASE flag_own_car WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS flag_own_car,
    CASE flag_own_realty WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS flag_own_realty,
    CASE WHEN amt_income_total > -1 THEN ln(1 + amt_income_total) END AS amt_income_total,
    CASE WHEN amt_credit > -1 THEN ln(1 + amt_credit) END AS amt_credit,
    CASE WHEN amt_annuity > -1 THEN ln(1 + amt_annuity) END AS amt_annuity,
    CASE WHEN amt_goods_price > -1 THEN ln(1 + amt_goods_price) END AS amt_goods_price,
    name_type_suite, name_income_type, name_education_type, name_family_status, name_housing_type
"""

AFFORDABILITY_AND_CONTACT_FEATURES = f"""
    raw.amt_income_total / 12 AS amt_income_monthly,
    raw.amt_credit / nullif(raw.amt_income_total, 0) AS credit_income_ratio,
    raw.amt_annuity / nullif(raw.amt_income_total, 0) AS annuity_income_ratio,
    raw.amt_annuity / nullif(raw.amt_credit, 0) AS payment_ratio,
    {CONTACT_COUNT_EXPR} AS contact_cnt
"""

APPLICATION_FEATURES = f"""
SELECT {_BASE_FEATURES},
    own_car_age, occupation_type, weekday_appr_process_start, organization_type,
    COLUMNS('_(avg|mode|medi)$'),
    {AGE_EXPR} AS age,
    nullif(days_employed, 365243) / -365.0::DOUBLE + 0 AS years_employed,
    days_id_publish / -365.0::DOUBLE + 0 AS yr_id_publish,
    nullif(days_last_phone_change, 0) / -365 AS yr_phone_change,
    {AFFORDABILITY_AND_CONTACT_FEATURES}
FROM {APPLICATIONS} raw
WHERE raw.code_gender IS DISTINCT FROM 'XNA'
"""

CURATED_APPLICATION_FEATURES = f"""
SELECT {_BASE_FEATURES},
    days_id_publish, coalesce(own_car_age, 0) AS own_car_age,
    occupation_type, weekday_appr_process_start, organization_type, housetype_mode, days_last_phone_change,
    {YEARS_EMPLOYED_OR_ZERO_EXPR} AS years_employed,
    {AGE_EXPR} AS age,
    days_employed IS NOT DISTINCT FROM 365243 AS days_employed_anomaly,
    {AFFORDABILITY_AND_CONTACT_FEATURES}
FROM {APPLICATIONS} raw
WHERE raw.code_gender IS DISTINCT FROM 'XNA'
"""
