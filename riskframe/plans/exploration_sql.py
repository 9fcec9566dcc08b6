"""SQL equivalents of the exact profiling plans."""

from riskframe.plans.histories_sql import LOANS_WITH_LATE_RATIO
from riskframe.plans.tables_sql import (
    AGE_EXPR,
    APPLICATIONS,
    CONTACT_COUNT_EXPR,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    LABELLED_APPLICATIONS,
    PAYMENTS,
    YEARS_EMPLOYED_OR_ZERO_EXPR,
    cells,
    get_measure_columns,
    build_missing_counts_query,
    get_columns_by_type,
    pearson_expr,
    union,
)
from riskframe.sources.schemas import HISTORY_TABLES, SCHEMAS, SOURCE_TABLES

_SUMMARY_STATS_EXPRS = """
    avg(value) AS mean_value,
    CASE WHEN count(value) > 1 AND min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
"""
_MISSING_STATS_EXPRS = """
    count(value) AS value_count, count(*) - count(value) AS missing_total,
    100 * (count(*) - count(value)) / count(*) AS missing_percent
"""
_DEFAULT_RATE_EXPRS = """
    count(target) AS row_count, count(*) FILTER (target = 1) AS default_count, avg((target = 1)::INT) AS default_rate
"""
_SELECT_WITH_AGE_AND_TENURE = (
    f"SELECT *, {AGE_EXPR} AS age, {YEARS_EMPLOYED_OR_ZERO_EXPR} AS years_employed"
)

APPLICATION_PROFILE = f"""
WITH texts AS {cells(LABELLED_APPLICATIONS, APPLICATION_STRING_COLUMNS, value_type="VARCHAR")},
top AS (
    SELECT column_name, value AS top_level, count(*) AS top_count
    FROM texts WHERE value IS NOT NULL GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name, 'numerical' AS kind, {_MISSING_STATS_EXPRS}, {_SUMMARY_STATS_EXPRS}
FROM {cells(LABELLED_APPLICATIONS, ["target", *APPLICATION_NUMERIC_COLUMNS])} GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'categorical' AS kind, {_MISSING_STATS_EXPRS}, count(DISTINCT value) AS level_count, top_level, top_count
FROM texts LEFT JOIN top USING (column_name) GROUP BY column_name, top_level, top_count
"""

TABLE_SHAPES = union(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, {len(SCHEMAS[name])} AS column_count,
        {len(get_columns_by_type(name, "string"))} AS categorical_count, column_count - categorical_count AS numerical_count
    FROM {name}"""
    for name in SOURCE_TABLES
)

CLASS_BALANCE = """
SELECT target, count(*) AS total, 100 * count(*) / (SELECT count(*) FROM application_train) AS percent
FROM application_train GROUP BY target
"""

MISSING_PROFILE = union(
    f"""SELECT '{name}' AS table_name, column_name, missing_count AS total,
        100 * missing_count / nullif(row_count, 0) AS percent,
        row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS missing_rank
    FROM {build_missing_counts_query(name)}"""
    for name in ["applications", *HISTORY_TABLES]
)

CATEGORY_FREQUENCIES = f"""
SELECT column_name, value AS level, count(*) AS row_count, count(*) / (SELECT count(*) FROM {APPLICATIONS}) AS share
FROM {cells(APPLICATIONS, APPLICATION_STRING_COLUMNS, value_type="VARCHAR")}
WHERE value IS NOT NULL GROUP BY column_name, value
"""

STATUS_COUNTS = """
SELECT status, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, status)::INT AS frequency_rank
FROM bureau_balance WHERE status IS NOT NULL GROUP BY status
"""

CONTACT_CHANNEL_COUNTS = f"""
SELECT {CONTACT_COUNT_EXPR} AS contact_cnt, count(*) AS row_count
FROM application_train WHERE contact_cnt IS NOT NULL GROUP BY contact_cnt
"""

NUMERIC_DESCRIPTIONS = union(
    f"""SELECT '{name}' AS table_name, column_name, count(value) AS value_count, {_SUMMARY_STATS_EXPRS}
    FROM {cells(relation, columns)} GROUP BY column_name"""
    for name, relation, columns in [
        ("applications", APPLICATIONS, APPLICATION_NUMERIC_COLUMNS),
        (
            "installments_payments",
            PAYMENTS,
            get_measure_columns("installments_payments"),
        ),
    ]
)

HISTOGRAM = f"""
WITH measured AS {cells(
    f"({_SELECT_WITH_AGE_AND_TENURE} FROM {APPLICATIONS})",
    ["age", "years_employed", "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"],
)},
ranges AS (
    SELECT column_name, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi
    FROM measured WHERE value IS NOT NULL GROUP BY column_name
),
bins AS (
    SELECT column_name, bin_no::INT AS bin_no, lo + (bin_no - 1) * ((hi - lo) / 10) AS lower_edge,
        if(bin_no = 10, hi, lo + bin_no * ((hi - lo) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 11)) AS bin_no FROM ranges)
)
SELECT column_name, bin_no, lower_edge, upper_edge,
    count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin_no = 10)) AS row_count
FROM bins JOIN measured USING (column_name) GROUP BY ALL
"""

TENURE_AND_AGE_BY_INCOME_TYPE = f"""
SELECT name_income_type, avg(years_employed) AS years_employed_mean, median(years_employed) AS years_employed_median,
    count(years_employed) AS years_employed_count, max(years_employed) AS years_employed_max, median(age) AS age_median
FROM ({_SELECT_WITH_AGE_AND_TENURE} FROM application_train) WHERE name_income_type IS NOT NULL GROUP BY name_income_type
"""

DEFAULT_RATE_BY_AGE = f"""
WITH bins AS (
    SELECT n::INT AS bin_no, (15 + 5 * n)::DOUBLE AS lower_edge, (20 + 5 * n)::DOUBLE AS upper_edge
    FROM range(1, 11) numbers (n)
)
SELECT bin_no, lower_edge, upper_edge, {_DEFAULT_RATE_EXPRS}
FROM bins LEFT JOIN ({_SELECT_WITH_AGE_AND_TENURE} FROM application_train) ON age > lower_edge AND age <= upper_edge GROUP BY ALL
"""

DEFAULT_RATE_BY_CATEGORY = f"""
SELECT column_name, value AS level, {_DEFAULT_RATE_EXPRS}
FROM {cells(LABELLED_APPLICATIONS, APPLICATION_STRING_COLUMNS, "target", "VARCHAR")} WHERE value IS NOT NULL GROUP BY column_name, value
"""

DEFAULT_RATE_BY_LATE_RATIO = f"""
WITH lateness AS (SELECT sk_id_curr, max(late_ratio) AS worst FROM {LOANS_WITH_LATE_RATIO} GROUP BY sk_id_curr)
SELECT
    CASE
        WHEN lateness.sk_id_curr IS NULL THEN 'no_loans' WHEN worst IS NULL THEN 'no_reports'
        WHEN worst > 0.5 THEN 'mostly' WHEN worst > 0.25 THEN 'often' WHEN worst > 0 THEN 'rarely' ELSE 'never'
    END AS band,
    {_DEFAULT_RATE_EXPRS}
FROM application_train LEFT JOIN lateness ON lateness.sk_id_curr = application_train.sk_id_curr GROUP BY band
"""

TARGET_CORRELATION = f"""
WITH ranked AS (
    SELECT column_name, count(value) AS pair_count, {pearson_expr("value", "target")} AS r,
        row_number() OVER (ORDER BY r DESC NULLS LAST, column_name)::INT AS from_top,
        row_number() OVER (ORDER BY r ASC NULLS LAST, column_name)::INT AS from_bottom
    FROM {cells(LABELLED_APPLICATIONS, APPLICATION_NUMERIC_COLUMNS, "target")} GROUP BY column_name
)
SELECT column_name, pair_count, r,
    CASE WHEN r IS NOT NULL AND from_top <= 10 THEN from_top END AS high_rank,
    CASE WHEN r IS NOT NULL AND from_bottom <= 10 THEN from_bottom END AS low_rank
FROM ranked
"""

CORRELATION_MATRIX = f"""
WITH numbers AS MATERIALIZED {cells(LABELLED_APPLICATIONS, ["target", *APPLICATION_NUMERIC_COLUMNS], "sk_id_curr")}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_count,
    {pearson_expr("a.value", "b.value")} AS r
FROM numbers a JOIN numbers b USING (sk_id_curr)
WHERE a.column_no < b.column_no GROUP BY a.column_name, b.column_name
"""

COLUMN_AUCS = f"""
WITH ranked AS (
    SELECT column_name, if(value IS NULL, NULL, target) AS target,
        rank() OVER (PARTITION BY column_name ORDER BY value NULLS LAST)
            + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mid_rank
    FROM {cells(LABELLED_APPLICATIONS, APPLICATION_NUMERIC_COLUMNS, "target")}
)
SELECT column_name, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
    (sum(mid_rank) FILTER (target = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY column_name
"""
