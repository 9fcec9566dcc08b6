"""Brute-force SQL nearest neighbour search over defaulted applications. Suitable for small tables only."""

from riskframe.plans.tables_sql import (
    AGE_EXPR,
    LABELLED_APPLICATIONS,
    YEARS_EMPLOYED_OR_ZERO_EXPR,
)

_AMOUNTS = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"]
_DISTANCE_FEATURE_EXPRS = [
    *(f"CASE WHEN {amount} > -1 THEN ln(1 + {amount}) END" for amount in _AMOUNTS),
    AGE_EXPR,
    YEARS_EMPLOYED_OR_ZERO_EXPR,
]

APPLICATION_POINTS = f"""
SELECT sk_id_curr, target, [{", ".join(f"coalesce({expr}, avg({expr}) OVER (), 0)" for expr in _DISTANCE_FEATURE_EXPRS)}] AS point
FROM {LABELLED_APPLICATIONS}
"""

NEAREST_DEFAULTS = f"""
WITH defaults AS MATERIALIZED (FROM ({APPLICATION_POINTS}) WHERE target = 1)
SELECT base.sk_id_curr,
    row_number() OVER (
        PARTITION BY base.sk_id_curr ORDER BY list_distance(base.point, other.point), other.sk_id_curr
    )::INT AS neighbour_no,
    other.sk_id_curr AS neighbour_id, list_distance(base.point, other.point) AS distance
FROM defaults base JOIN defaults other ON base.sk_id_curr <> other.sk_id_curr
QUALIFY neighbour_no <= 5
"""
