"""A small synthetic lending dataset covering the edge cases that the table schemas allow."""

from __future__ import annotations

import random

from riskframe.sources.schemas import (
    APPLICANT_ID,
    PREVIOUS_APPLICATION_ID,
    LABEL_COLUMN,
    BUREAU_LOAN_ID,
    SCHEMAS,
)

# Adversarial strings: near-duplicates, quote and escape characters, line breaks, and null-like values.
EDGE_CASE_TEXT = (
    "plain",
    "Plain",
    "plain ",
    " padded ",
    "",
    "NA",
    "XNA",
    'say "hi", twice',
    "it's a\\b",
    "dotted.name `ticked`",
    "${env:HOME}",
    "#hash",
    "two\nlines",
    "Straße",
    "STRASSE",
    "мир \U0001f30d",
)

TYPICAL_TEXT = {
    "name_contract_type": ("Cash loans", "Revolving loans", "XNA"),
    "code_gender": ("M", "F", "F", "M", "F", "XNA", "m"),
    "flag_own_car": ("Y", "N", "n"),
    "flag_own_realty": ("Y", "N", "N "),
    "credit_active": ("Active", "Active", "active", "Active ", "Closed", "Bad debt"),
    "currency": ("local", "local", "local", "Local"),
    "name_contract_status": ("Approved", "Refused", " Approved"),
    "status": ("C", "0", "X", "C", "0", "1", "5", "c", ""),
}

# Deliberately malformed CSV lines, and valid ones that are easy to parse incorrectly.
EDGE_CASE_LINES = (
    "",
    " ",
    ",",
    "1",
    '2,"Cash, ""big"" loans", F ,N,Y,1e3,+2.5,.5,5.',
    '3,"",NA,"null",XNA,"12",NaN,N/A,nan',
    '4,Cash"loans',
    '5,"Cash loans" ,M',
    '6,"unclosed,M',
    "7" + "," * 58,
    "8" + "," * 59,
    "9,Cash loans,M,N,Y, 12",
    '10,Cash loans,M,N,Y,"1,5"',
    "11,Cash loans,M,N,Y,Infinity",
    "12,Cash loans,M,N,Y,1d",
    "13.0,Cash loans",
    "9223372036854775808,Cash loans",
    "+14,#note,XNA,back\\slash,\\",
    "15" + "," * 18 + "2147483648",
    "16," + "x" * 20_000,
    '17,"' + 'a""' * 10_000 + '"',
    '18,"two\nlines",M,N,Y,0,100,10' + "," * 7 + "-7300,365243,,,1,1,0,1,0,0",
    "NULL,Cash loans",
    "١٢,Cash loans",
    "19,Cash loans,F,N,Y,5\n",
    '20,""""," ",\t',
)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, NaN, zeros, sentinel values, duplicates, orphan rows and key skew.

    One applicant accounts for about a third of the history rows.
    """
    rng = random.Random(seed)

    def make_value(name: str, dtype: str, missing_rate: float):
        if rng.random() < missing_rate:
            return float("nan") if dtype == "double" and rng.random() < 0.3 else None
        if dtype == "string":
            is_high_cardinality = name.endswith("n_type") or name == "credit_type"
            return rng.choice(
                TYPICAL_TEXT.get(
                    name, EDGE_CASE_TEXT if is_high_cardinality else EDGE_CASE_TEXT[:3]
                )
            )
        if name.startswith("flag_"):
            return 1 if name == "flag_mobil" else rng.randrange(2)
        if name.startswith("days_"):
            value = rng.choice(
                [
                    0,
                    365243,
                    -183,
                    -365,
                    -7300,
                    -9125,
                    -rng.randrange(400),
                    -rng.randrange(26000),
                ]
            )
        elif name == "months_balance":
            value = -rng.randrange(6)
        else:
            value = rng.choice(
                [0, 0, -1, -rng.randrange(50), rng.randrange(100), rng.randrange(10**6)]
            )
        return value if dtype != "double" else value / rng.choice([1, 1, 1, 4])

    def make_rows(
        table_name: str, overrides: list[dict], **missing_rates: float
    ) -> list[dict]:
        dtypes = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[table_name]
        }
        rates = {
            name: rng.choice([0.0, 0.05, 0.2, 0.7 if "area" in name else 0.1])
            for name in dtypes
        } | missing_rates
        return [
            {
                name: make_value(name, dtype, rates[name])
                for name, dtype in dtypes.items()
            }
            | row
            for row in overrides
        ]

    def sample_applicant() -> dict:
        return {APPLICANT_ID: 3 if rng.random() < 1 / 3 else rng.randrange(2, 95)}

    def make_monthly_rows(table_name: str, **missing_rates: float) -> list[dict]:
        rows = make_rows(
            table_name,
            [
                sample_applicant() | {PREVIOUS_APPLICATION_ID: rng.randrange(9)}
                for _ in range(400)
            ],
            **missing_rates,
        )
        return rows + rows[:60]

    application_missing_rates = {
        "elevators_avg": 1.0,
        "wallsmaterial_mode": 1.0,
        "housetype_mode": 0.8,
        "amt_annuity": 0.3,
    }
    reports = make_rows(
        "bureau_balance",
        [{BUREAU_LOAN_ID: rng.randrange(60, 280)} for _ in range(600)],
        status=0.1,
    )
    csv_files = [
        ("first.csv", ("sk_id_curr,...", *EDGE_CASE_LINES)),
        ("second.csv", ("header", "21,a,b,c,d,7", "21,a,b,c,d,7")),
    ]
    return {
        "application_train": make_rows(
            "application_train",
            [{APPLICANT_ID: n, LABEL_COLUMN: int(n % 4 == 0)} for n in range(70)],
            **application_missing_rates,
        ),
        "application_test": make_rows(
            "application_test",
            [{APPLICANT_ID: n} for n in range(70, 90)],
            **application_missing_rates,
        )
        + [{APPLICANT_ID: -5, "occupation_type": "never seen"}],
        "application_csv": [
            {
                "line_id": 100 * file_no + line_no,
                "file_name": name,
                "line_no": line_no,
                "raw_line": line,
            }
            for file_no, (name, lines) in enumerate(csv_files)
            for line_no, line in enumerate(lines, 1)
        ],
        "bureau": make_rows(
            "bureau",
            [sample_applicant() | {BUREAU_LOAN_ID: n} for n in range(260)],
            amt_credit_sum_debt=0.6,
        ),
        "bureau_balance": reports + reports[:50],
        "previous_application": make_rows(
            "previous_application",
            [sample_applicant() | {PREVIOUS_APPLICATION_ID: n} for n in range(300)],
            rate_down_payment=0.9,
        ),
        "credit_card_balance": make_monthly_rows(
            "credit_card_balance", amt_recivable=1.0, months_balance=0.1
        ),
        "pos_cash_balance": make_monthly_rows("pos_cash_balance"),
        "installments_payments": make_monthly_rows(
            "installments_payments", amt_payment=0.2
        ),
    }
