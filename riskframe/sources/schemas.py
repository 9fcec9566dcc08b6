"""Schemas of the lender's source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

APPLICANT_ID = "sk_id_curr"
BUREAU_LOAN_ID = "sk_id_bureau"
PREVIOUS_APPLICATION_ID = "sk_id_prev"
LABEL_COLUMN = "target"
ID_COLUMNS = (APPLICANT_ID, BUREAU_LOAN_ID, PREVIOUS_APPLICATION_ID)

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "credit_card_balance",
    "pos_cash_balance",
    "installments_payments",
)
SOURCE_TABLES = APPLICATION_TABLES + HISTORY_TABLES
APPLICANT_HISTORY_TABLES = tuple(
    name for name in HISTORY_TABLES if name != "bureau_balance"
)

# One 0/1 indicator column per applicant contact method.
CONTACT_FLAGS = (
    "flag_mobil",
    "flag_emp_phone",
    "flag_work_phone",
    "flag_cont_mobile",
    "flag_phone",
    "flag_email",
)

# Numeric columns describing the applicant's building, in schema order.
BUILDING_MEASURES = (
    "basementarea_avg",
    "commonarea_avg",
    "elevators_avg",
    "entrances_avg",
    "livingapartments_avg",
    "nonlivingapartments_avg",
    "nonlivingarea_avg",
    "basementarea_mode",
    "commonarea_mode",
    "elevators_mode",
    "entrances_mode",
    "floorsmin_mode",
    "landarea_mode",
    "livingapartments_mode",
    "livingarea_mode",
    "nonlivingapartments_mode",
    "nonlivingarea_mode",
    "basementarea_medi",
    "commonarea_medi",
    "elevators_medi",
    "entrances_medi",
    "floorsmax_medi",
    "landarea_medi",
    "livingapartments_medi",
    "livingarea_medi",
    "nonlivingapartments_medi",
    "nonlivingarea_medi",
)

# Day offsets of a previous loan's lifecycle events.
LOAN_MILESTONES = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Amount and count columns of a monthly credit card statement.
CARD_MEASURES = (
    "amt_balance",
    "amt_credit_limit_actual",
    "amt_drawings_atm_current",
    "amt_drawings_current",
    "amt_drawings_other_current",
    "amt_drawings_pos_current",
    "amt_inst_min_regularity",
    "amt_payment_current",
    "amt_payment_total_current",
    "amt_receivable_principal",
    "amt_recivable",
    "amt_total_receivable",
    "cnt_drawings_atm_current",
    "cnt_drawings_current",
    "cnt_drawings_other_current",
    "cnt_drawings_pos_current",
    "cnt_instalment_mature_cum",
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_APPLICATION_FIELDS = [
    *_build_fields(
        _TEXT, "name_contract_type", "code_gender", "flag_own_car", "flag_own_realty"
    ),
    *_build_fields(
        _DOUBLE, "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"
    ),
    *_build_fields(_TEXT, "name_type_suite", "name_income_type", "name_education_type"),
    *_build_fields(_TEXT, "name_family_status", "name_housing_type"),
    *_build_fields(_BIGINT, "days_birth", "days_employed", "days_id_publish"),
    *_build_fields(_DOUBLE, "own_car_age"),
    *_build_fields(_INT, *CONTACT_FLAGS),
    *_build_fields(
        _TEXT, "occupation_type", "weekday_appr_process_start", "organization_type"
    ),
    *_build_fields(_DOUBLE, *BUILDING_MEASURES),
    *_build_fields(
        _TEXT,
        "fondkapremont_mode",
        "housetype_mode",
        "wallsmaterial_mode",
        "emergencystate_mode",
    ),
    *_build_fields(_DOUBLE, "days_last_phone_change"),
]

_FIELDS = {
    "application_train": [
        *_build_fields(_BIGINT, APPLICANT_ID),
        *_build_fields(_INT, LABEL_COLUMN),
        *_APPLICATION_FIELDS,
    ],
    "application_test": [*_build_fields(_BIGINT, APPLICANT_ID), *_APPLICATION_FIELDS],
    "application_csv": [
        *_build_fields(_BIGINT, "line_id"),
        *_build_fields(_TEXT, "file_name"),
        *_build_fields(_INT, "line_no"),
        *_build_fields(_TEXT, "raw_line"),
    ],
    "bureau": [
        *_build_fields(_BIGINT, BUREAU_LOAN_ID, APPLICANT_ID),
        *_build_fields(_TEXT, "credit_active", "currency", "credit_type"),
        *_build_fields(_BIGINT, "days_credit", "days_credit_update"),
        *_build_fields(_DOUBLE, "days_credit_enddate"),
        *_build_fields(_BIGINT, "credit_day_overdue"),
        *_build_fields(_INT, "prolong_count"),
        *_build_fields(
            _DOUBLE, "amt_credit_sum", "amt_credit_sum_debt", "amt_credit_sum_limit"
        ),
        *_build_fields(_DOUBLE, "amt_credit_max_overdue", "amt_annuity"),
    ],
    "bureau_balance": [
        *_build_fields(_BIGINT, BUREAU_LOAN_ID),
        *_build_fields(_INT, "months_balance"),
        *_build_fields(_TEXT, "status"),
    ],
    "previous_application": [
        *_build_fields(_BIGINT, PREVIOUS_APPLICATION_ID, APPLICANT_ID),
        *_build_fields(_TEXT, "name_contract_type", "name_contract_status"),
        *_build_fields(
            _DOUBLE,
            "amt_annuity",
            "amt_application",
            "amt_credit",
            "amt_down_payment",
            "amt_goods_price",
        ),
        *_build_fields(_DOUBLE, "cnt_payment"),
        *_build_fields(_BIGINT, "days_decision"),
        *_build_fields(_INT, "hour_appr_process_start"),
        *_build_fields(_DOUBLE, "rate_down_payment", *LOAN_MILESTONES),
    ],
    "credit_card_balance": [
        *_build_fields(_BIGINT, APPLICANT_ID, PREVIOUS_APPLICATION_ID),
        *_build_fields(_INT, "months_balance"),
        *_build_fields(_DOUBLE, *CARD_MEASURES),
    ],
    "pos_cash_balance": [
        *_build_fields(_BIGINT, APPLICANT_ID, PREVIOUS_APPLICATION_ID),
        *_build_fields(_INT, "months_balance", "sk_dpd", "sk_dpd_def"),
    ],
    "installments_payments": [
        *_build_fields(_BIGINT, APPLICANT_ID, PREVIOUS_APPLICATION_ID),
        *_build_fields(_INT, "num_instalment_number"),
        *_build_fields(
            _DOUBLE,
            "days_instalment",
            "days_entry_payment",
            "amt_instalment",
            "amt_payment",
        ),
    ],
}

SCHEMAS = {name: StructType(fields) for name, fields in _FIELDS.items()}
