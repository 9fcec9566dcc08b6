"""Lookup and enrichment jobs at the grain of individual loans and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.aggregate import scaled_sum, statistic_exprs
from riskframe.functions.scalar import rescale
from riskframe.functions.sql import quoted
from riskframe.operators import cleaning, encoding, ordering, windows
from riskframe.operators.columns import project
from riskframe.operators.grouping import distinct_keys
from riskframe.operators.reshaping import union_with_source
from riskframe.plans.histories import RECENT_PERIODS
from riskframe.sources.keyed_table import with_keys_of
from riskframe.sources.schemas import (
    APPLICANT_ID,
    PREVIOUS_APPLICATION_ID,
    BUREAU_LOAN_ID,
    SCHEMAS,
)
from riskframe.sources.storage import OutputFolder
from riskframe.sources.tables import read_table, read_tables

LOAN_CATEGORIES = ("credit_active", "credit_type")
PAYMENT_KEYS = (APPLICANT_ID, PREVIOUS_APPLICATION_ID, "num_instalment_number")

# The standard bureau loan statuses, keyed by count column name.
STATUS_BY_COUNT_COLUMN = {
    "active_count": "Active",
    "bad_debt_count": "Bad debt",
    "closed_count": "Closed",
    "sold_count": "Sold",
}

# The columns from each monthly balance table to include in an applicant's history.
MONTHLY_BALANCE_COLUMNS = {
    "credit_card_balance": ("amt_balance", "amt_credit_limit_actual"),
    "pos_cash_balance": ("sk_dpd", "sk_dpd_def"),
}


def preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first ten bureau loans, ordered by id."""
    return ordering.preview(read_table(spark, source_dir, "bureau"), [BUREAU_LOAN_ID])


def lookup_entity(
    spark: SparkSession,
    source_dir: str,
    applicant: int | None = None,
    table: str = "installments_payments",
) -> DataFrame:
    """Return all rows in ``table`` for one applicant, defaulting to the smallest applicant id.

    ``table`` can be any source table or a job output stored in ``source_dir``, such as ``feature_matrix``.
    Monthly ``bureau_balance`` rows are looked up through the applicant's bureau loans.
    """
    if table == "bureau_balance":
        loans = lookup_entity(spark, source_dir, applicant, "bureau")
        return with_keys_of(read_table(spark, source_dir, table), loans, BUREAU_LOAN_ID)
    df = (
        read_table(spark, source_dir, table)
        if table in SCHEMAS
        else spark.read.parquet(f"{source_dir}/{table}")
    )
    return cleaning.lookup_entity(
        df, APPLICANT_ID, _get_min_applicant_id(df) if applicant is None else applicant
    )


def entity_history(
    spark: SparkSession, source_dir: str, applicant: int | None = None
) -> DataFrame:
    """Return an applicant's monthly card and loan balances, oldest first. Defaults to the smallest id that has both."""
    tables = read_tables(spark, source_dir, list(MONTHLY_BALANCE_COLUMNS))
    if applicant is None:
        card_applicants, loan_applicants = (
            distinct_keys(df, [APPLICANT_ID]) for df in tables.values()
        )
        applicant = _get_min_applicant_id(
            card_applicants.join(loan_applicants, APPLICANT_ID, "left_semi")
        )
    keys = [APPLICANT_ID, PREVIOUS_APPLICATION_ID, "months_balance"]
    value_columns = [
        name for names in MONTHLY_BALANCE_COLUMNS.values() for name in names
    ]
    monthly_balances = union_with_source(
        {
            name: df.select(*keys, *MONTHLY_BALANCE_COLUMNS[name])
            for name, df in tables.items()
        }
    )
    sort_columns = ["months_balance", PREVIOUS_APPLICATION_ID, *value_columns]
    history = ordering.entity_history(
        monthly_balances, APPLICANT_ID, applicant, sort_columns, by=["table_name"]
    )
    return history.select("table_name", "row_no", *keys, *value_columns)


def payment_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the paid-to-due ratio and the outstanding amount for each payment."""
    payments = read_table(spark, source_dir, "installments_payments")
    amounts = payments.select(*PAYMENT_KEYS, "amt_instalment", "amt_payment")
    return cleaning.add_payment_features(
        amounts, paid="amt_payment", due="amt_instalment"
    )


def window_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the applicant's payment count, mean, min and max to each payment."""
    payments = read_table(spark, source_dir, "installments_payments").select(
        *PAYMENT_KEYS, "amt_payment"
    )
    return windows.window_stats(
        payments, [APPLICANT_ID], {"amt_payment": ("count", "mean", "min", "max")}
    )


def crosstab_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write crosstabs of applicants by loan status and by loan type, and return them in long format."""
    bureau = read_table(spark, source_dir, "bureau")
    levels = encoding.fit_levels(bureau, LOAN_CATEGORIES)
    OutputFolder(spark, output_dir).write_all(
        {
            column: encoding.crosstab_counts(bureau, APPLICANT_ID, column, values)
            for column, values in levels.items()
        }
    )
    long_crosstabs = {
        column: encoding.crosstab_cells(bureau, APPLICANT_ID, column, values)
        for column, values in levels.items()
    }
    return union_with_source(long_crosstabs, "column_name").withColumnRenamed(
        "row_count", "loan_count"
    )


def bureau_row_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each bureau loan with its applicant's credit history aggregates, filling missing values with 0.

    The stored table has a count column for every observed status and credit type. The returned DataFrame
    has counts for the four standard statuses and for the row's own credit type.
    """
    bureau = read_table(spark, source_dir, "bureau")
    levels = encoding.fit_levels(bureau, LOAN_CATEGORIES)
    history_exprs = _credit_history_exprs()
    aggregates = {"loans_count": "count(*)", **history_exprs}
    same_level_counts = {"same_type_count": "credit_type"}
    enriched = encoding.attach_crosstab(
        bureau, APPLICANT_ID, levels, aggregates, same_level_counts
    )
    columns_to_drop = set(bureau.columns) - {
        BUREAU_LOAN_ID,
        APPLICANT_ID,
        *LOAN_CATEGORIES,
    }
    loans = cleaning.fill_constant(enriched.drop(*columns_to_drop), 0, history_exprs)
    stored = OutputFolder(spark, output_dir).write("bureau_row_features", loans)

    count_columns = encoding.level_columns(levels, bureau.columns)
    status_columns = {
        column.level: quoted(column.name)
        for column in count_columns
        if column.source == "credit_active"
    }
    output_exprs = {
        name: status_columns.get(status, "0L")
        for name, status in STATUS_BY_COUNT_COLUMN.items()
    }
    output_exprs |= {name: name for name in [*same_level_counts, *history_exprs]}
    return project(
        stored, output_exprs, keep=[BUREAU_LOAN_ID, APPLICANT_ID, "loans_count"]
    )


def _credit_history_exprs() -> dict[str, str]:
    """Build the aggregate expressions for an applicant's credit history.

    Day offsets are negated after aggregation, so ``days_credit_max`` is the age of the most recent loan.
    """

    def days_ago_exprs(column: str, *statistics: str) -> dict[str, str]:
        return {
            name: rescale(expr, -1)
            for name, expr in statistic_exprs({column: statistics}).items()
        }

    return {
        **days_ago_exprs("days_credit", "mean", "max", "min"),
        **{
            f"days_credit_{period}": scaled_sum("days_credit", -days)
            for period, days in RECENT_PERIODS.items()
        },
        **statistic_exprs({"amt_credit_sum": ("mean", "max", "min")}),
        **statistic_exprs(
            {"amt_credit_sum_debt": ("max",), "amt_credit_sum_limit": ("max",)}
        ),
        **days_ago_exprs("days_credit_update", "max"),
        **statistic_exprs(
            {"credit_day_overdue": ("max",), "days_credit_enddate": ("min", "max")}
        ),
        **statistic_exprs({"amt_credit_max_overdue": ("max",)}),
    }


def _get_min_applicant_id(df: DataFrame) -> int | None:
    return df.selectExpr(f"min({APPLICANT_ID})").first()[0]
