"""SQL queries for the feature matrices, in long format because the feature set depends on the data."""

from riskframe.plans.applications_sql import (
    APPLICATION_FEATURES,
    CURATED_APPLICATION_FEATURES,
)
from riskframe.plans.histories_sql import (
    ACTIVE_COUNT,
    DEBT_RATIO,
    RATIOS_WITHOUT_INFINITY,
    ROLLUPS,
    rollup_cells,
)
from riskframe.plans.tables_sql import (
    BUREAU,
    APPLICATION_STRING_COLUMNS,
    PAYMENTS,
    cells,
    get_measure_columns,
    build_missing_counts_query,
    statistic_exprs,
    pearson_expr,
    select_list,
    source_table_sql,
    union,
)
from riskframe.sources.schemas import BUILDING_MEASURES, CARD_MEASURES, LOAN_MILESTONES

_BINARY_COLUMNS = [
    "name_contract_type",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
]
_BASE_COLUMNS = [
    *_BINARY_COLUMNS,
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "own_car_age",
]
_YEAR_COLUMNS = ["age", "years_employed", "yr_id_publish", "yr_phone_change"]
_DERIVED_COLUMNS = [
    "amt_income_monthly",
    "credit_income_ratio",
    "annuity_income_ratio",
    "payment_ratio",
    "contact_cnt",
]
_NUMERIC_COLUMNS = [
    *_BASE_COLUMNS,
    *BUILDING_MEASURES,
    *_YEAR_COLUMNS,
    *_DERIVED_COLUMNS,
]
_CATEGORICAL_COLUMNS = [
    column for column in APPLICATION_STRING_COLUMNS if column not in _BINARY_COLUMNS
]
_CURATED_CATEGORICAL_COLUMNS = [
    column for column in _CATEGORICAL_COLUMNS if not column.endswith("_mode")
] + ["housetype_mode"]


def _build_feature_lineage_sql() -> str:
    """Build ordered VALUES rows mapping each history feature to its source table and column, for sparsity pruning."""
    lineage = []
    for table_name, (_, prefix, statistics, extra_features) in ROLLUPS.items():
        for column in get_measure_columns(table_name):
            lineage += [
                (feature, table_name, column)
                for feature in statistic_exprs(prefix, [column], statistics)
            ]
        lineage += [(feature, table_name, "") for feature in extra_features]
    return ", ".join(str((position, *entry)) for position, entry in enumerate(lineage))


_MAIN_MATRIX_CTES = f"""
WITH form AS MATERIALIZED ({APPLICATION_FEATURES}),
sparse AS ({union(
    f"SELECT '{name}' AS table_name, column_name FROM {build_missing_counts_query(name)} WHERE 2 * missing_count > row_count"
    for name in ["applications", *ROLLUPS]
)}),
texts AS MATERIALIZED {cells("form", _CATEGORICAL_COLUMNS, "sk_id_curr", "VARCHAR")},
levels AS (SELECT DISTINCT column_name, value AS level FROM texts WHERE value IS NOT NULL),
origins (place, feature, table_name, column_name) AS (VALUES {_build_feature_lineage_sql()}),
all_cells AS (
    SELECT sk_id_curr, 1 AS part, column_no AS place, column_name AS feature, 'applications' AS table_name,
        column_name, value
    FROM {cells("form", _NUMERIC_COLUMNS, "sk_id_curr")}
    UNION ALL
    SELECT sk_id_curr, 2, 0, column_name || '_' || level, 'applications', column_name,
        (value IS NOT DISTINCT FROM level)::DOUBLE
    FROM texts JOIN levels USING (column_name)
    UNION ALL
    SELECT sk_id_curr, 3, place, feature, table_name, column_name, value
    FROM ({union(map(rollup_cells, ROLLUPS))}) JOIN origins USING (feature)
),
matrix AS MATERIALIZED (
    SELECT sk_id_curr, target, feature, value, part, place
    FROM all_cells ANTI JOIN sparse USING (table_name, column_name) JOIN form USING (sk_id_curr)
    WHERE value IS NOT NULL
    QUALIFY 2 * count(*) OVER (PARTITION BY feature) >= (SELECT count(*) FROM form)
),
features AS (
    SELECT feature, row_number() OVER (ORDER BY part, place, feature)::INT AS feature_no
    FROM (SELECT DISTINCT feature, part, place FROM matrix)
)"""

FEATURE_MATRIX = (
    f"{_MAIN_MATRIX_CTES} SELECT sk_id_curr, target, feature, value FROM matrix"
)

MATRIX_TARGET_CORRELATION = f"""{_MAIN_MATRIX_CTES}
SELECT feature, count(value) AS pair_count,
    avg(value) FILTER (target = 0) AS mean_repaid, avg(value) FILTER (target = 1) AS mean_default,
    {pearson_expr("value", "target")} AS r
FROM features LEFT JOIN (FROM matrix WHERE target < 2) USING (feature)
GROUP BY feature
"""

MATRIX_COLLINEARITY = f"""{_MAIN_MATRIX_CTES},
numbered AS MATERIALIZED (SELECT sk_id_curr, feature_no, value FROM matrix JOIN features USING (feature)),
pairs AS (
    SELECT later.feature_no, abs({pearson_expr("earlier.value", "later.value")}) AS strength
    FROM numbered earlier JOIN numbered later USING (sk_id_curr)
    WHERE earlier.feature_no < later.feature_no
    GROUP BY earlier.feature_no, later.feature_no
)
SELECT feature, feature_no, max(strength) AS max_abs_r, coalesce(max(strength) > 0.95, false) AS dropped
FROM features LEFT JOIN pairs USING (feature_no)
GROUP BY feature, feature_no
"""

EXPORTED_FEATURES = f"""{_MAIN_MATRIX_CTES},
zeroed AS (
    SELECT sk_id_curr, column_name AS feature, value
    FROM {cells(f"({RATIOS_WITHOUT_INFINITY})", ["amt_credit_debit_ratio", "inatal_payment_ratio"], "sk_id_curr")}
    SEMI JOIN form USING (sk_id_curr)
    WHERE value = 0
),
present AS (
    SELECT feature, value FROM matrix
    UNION ALL
    SELECT feature, value FROM zeroed SEMI JOIN features USING (feature) ANTI JOIN matrix USING (sk_id_curr, feature)
)
SELECT feature, (SELECT count(*) FROM form) - count(*) AS filled_count, (SELECT count(*) FROM form) AS value_count,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM present
GROUP BY feature
"""

_CURATED_STATISTICS = "mean min max sum var"
_BUREAU_COLUMNS = "days_credit days_credit_update credit_day_overdue amt_credit_sum amt_credit_sum_debt amt_annuity"
CURATED_CARD_STATISTICS = statistic_exprs(
    "credit__", CARD_MEASURES, _CURATED_STATISTICS
)


def _build_curated_matrix_query(
    applications_sql: str,
    numeric_columns: list[str],
    bureau_sql: str,
    extra_bureau_exprs: dict[str, str],
    pos_statistics: str,
) -> str:
    previous_columns = [
        column
        for column in get_measure_columns("previous_application")
        if column not in LOAN_MILESTONES
    ]
    features_by_source = {
        bureau_sql: statistic_exprs(
            "bureau_agg__", _BUREAU_COLUMNS.split(), _CURATED_STATISTICS
        )
        | {
            "loans_count": "count(*)",
            "amt_credit_debit_ratio": DEBT_RATIO,
            **extra_bureau_exprs,
        },
        source_table_sql("previous_application"): statistic_exprs(
            "pre_app__", previous_columns, _CURATED_STATISTICS
        ),
        source_table_sql("credit_card_balance"): CURATED_CARD_STATISTICS,
        "pos_cash_balance": statistic_exprs(
            "pos_cash__", ["sk_dpd", "sk_dpd_def"], pos_statistics
        ),
        PAYMENTS: statistic_exprs(
            "instal__", ["amt_instalment", "amt_payment"], "mean max sum"
        ),
    }
    subqueries = [cells("form", numeric_columns, "sk_id_curr")] + [
        cells(
            f"(SELECT sk_id_curr, {select_list(features)} FROM {source} GROUP BY sk_id_curr)",
            features,
            "sk_id_curr",
        )
        for source, features in features_by_source.items()
    ]
    return f"""
WITH form AS MATERIALIZED ({applications_sql})
SELECT sk_id_curr, target, column_name AS feature, value, NULL::VARCHAR AS text_value
FROM ({union(subqueries)}) JOIN form USING (sk_id_curr)
WHERE value IS NOT NULL
UNION ALL
SELECT sk_id_curr, target, column_name, NULL, value
FROM {cells("form", _CURATED_CATEGORICAL_COLUMNS, "sk_id_curr, target", "VARCHAR")}
WHERE value IS NOT NULL
"""


CURATED_FEATURE_MATRIX = _build_curated_matrix_query(
    CURATED_APPLICATION_FEATURES,
    [
        *_BASE_COLUMNS,
        "days_id_publish",
        "days_last_phone_change",
        "years_employed",
        "age",
        "days_employed_anomaly",
        *_DERIVED_COLUMNS,
    ],
    f"(SELECT * REPLACE (-days_credit AS days_credit, -days_credit_update AS days_credit_update) FROM {BUREAU})",
    {},
    "mean max",
)

REVISED_FEATURE_MATRIX = _build_curated_matrix_query(
    f"SELECT * REPLACE (coalesce(own_car_age, 0) AS own_car_age) FROM ({APPLICATION_FEATURES})",
    [*_BASE_COLUMNS, *_YEAR_COLUMNS, *_DERIVED_COLUMNS],
    BUREAU,
    {"active_count": ACTIVE_COUNT, "active_ratio": f"{ACTIVE_COUNT} / count(*)"},
    "mean max sum",
)
