"""Feature engineering for loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.scalar import (
    days_to_years,
    flag_sum,
    ratio,
    replace_sentinel,
    rescale,
)
from riskframe.operators.cleaning import (
    fill_constant,
    filter_rows,
    flag_anomaly,
    log1p_columns,
    overwrite_where,
    recode_values,
    sentinel_to_null,
)
from riskframe.operators.columns import derive, drop_columns
from riskframe.sources.schemas import (
    APPLICANT_ID,
    BUILDING_MEASURES,
    CONTACT_FLAGS,
    LABEL_COLUMN,
)
from riskframe.sources.tables import read_applications

# The id and label columns, which are never used as features.
ROW_KEYS = (APPLICANT_ID, LABEL_COLUMN)

# Sentinel values in the source data for a missing day offset and an unknown gender.
DAYS_SENTINEL = 365243
UNKNOWN_GENDER = "XNA"

# 0/1 encodings for the binary categorical columns.
BINARY_CODES = {
    "name_contract_type": {"Cash loans": 0, "Revolving loans": 1},
    "code_gender": {"M": 0, "F": 1},
    "flag_own_car": {"N": 0, "Y": 1},
    "flag_own_realty": {"N": 0, "Y": 1},
}

AMOUNTS = ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price")

# The 30 building columns excluded from the curated feature sets.
BUILDING_COLUMNS = (
    *BUILDING_MEASURES,
    "fondkapremont_mode",
    "wallsmaterial_mode",
    "emergencystate_mode",
)

# Maps each derived year column to its source day-offset column.
YEAR_COLUMNS = {
    "age": "days_birth",
    "years_employed": "days_employed",
    "yr_id_publish": "days_id_publish",
    "yr_phone_change": "days_last_phone_change",
}

AGE_EXPR = days_to_years("days_birth")
YEARS_EMPLOYED_OR_ZERO_EXPR = days_to_years(
    replace_sentinel("days_employed", DAYS_SENTINEL, 0)
)
CONTACT_COUNT_EXPR = flag_sum(CONTACT_FLAGS)

AFFORDABILITY_EXPRS = {
    "amt_income_monthly": rescale("amt_income_total", 12),
    "credit_income_ratio": ratio("amt_credit", "amt_income_total"),
    "annuity_income_ratio": ratio("amt_annuity", "amt_income_total"),
    "payment_ratio": ratio("amt_annuity", "amt_credit"),
}


def add_age_and_tenure(applications: DataFrame) -> DataFrame:
    """Add ``age`` and ``years_employed`` for reporting, treating unemployment as zero years."""
    imputed = overwrite_where(
        applications, "days_employed", f"days_employed = {DAYS_SENTINEL}", 0
    )
    return derive(
        imputed, {"age": AGE_EXPR, "years_employed": days_to_years("days_employed")}
    )


def clean_applications(applications: DataFrame) -> DataFrame:
    """Build application features, replacing sentinels with null. Stateless, so it also works on streaming DataFrames."""
    cleaned = sentinel_to_null(
        applications, {"days_employed": DAYS_SENTINEL, "days_last_phone_change": 0}
    )
    with_years = derive(
        cleaned,
        {
            name: days_to_years(days_column)
            for name, days_column in YEAR_COLUMNS.items()
        },
    )
    return _add_application_features(drop_columns(with_years, YEAR_COLUMNS.values()))


def clean_curated_applications(applications: DataFrame) -> DataFrame:
    """Build the curated feature set, dropping building columns and encoding unemployment as a flag and zero years."""
    with_years = derive(
        applications, {"years_employed": YEARS_EMPLOYED_OR_ZERO_EXPR, "age": AGE_EXPR}
    )
    flagged = flag_anomaly(with_years, "days_employed", DAYS_SENTINEL)
    return _drop_building_columns_and_fill_car_age(
        _add_application_features(
            drop_columns(flagged, ["days_birth", "days_employed"])
        )
    )


def clean_revised_applications(applications: DataFrame) -> DataFrame:
    """Apply ``clean_applications``, then drop the building columns and fill missing car ages with 0."""
    return _drop_building_columns_and_fill_car_age(clean_applications(applications))


def _drop_building_columns_and_fill_car_age(features: DataFrame) -> DataFrame:
    """Handle missing values with fixed rules: drop the building columns and fill missing car ages with 0."""
    return fill_constant(drop_columns(features, BUILDING_COLUMNS), 0, ["own_car_age"])


def _add_application_features(applications: DataFrame) -> DataFrame:
    with_known_gender = filter_rows(
        applications, "code_gender", UNKNOWN_GENDER, negate=True
    )
    features = derive(
        recode_values(with_known_gender, BINARY_CODES),
        {**AFFORDABILITY_EXPRS, "contact_cnt": CONTACT_COUNT_EXPR},
    )
    return drop_columns(log1p_columns(features, AMOUNTS), CONTACT_FLAGS)


def application_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all applications and derive years, affordability ratios, a contact count and log amounts."""
    return clean_applications(read_applications(spark, source_dir))


def listed_application_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all applications and build the curated feature set used by the baseline model."""
    return clean_curated_applications(read_applications(spark, source_dir))
