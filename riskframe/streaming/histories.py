"""Incremental updates of history features from streaming reports, payments and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.aggregate import statistic_exprs
from riskframe.operators.grouping import aggregate
from riskframe.operators.selection import build_sparsity_report
from riskframe.plans.histories import PAID_RATIO, compute_loan_delinquency, named_ratio
from riskframe.plans.matrices import CURATED_PAYMENT_SPEC
from riskframe.sources.keyed_table import KeyedTable, with_keys_of, write_clustered
from riskframe.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID
from riskframe.sources.storage import OutputFolder, checkpointed
from riskframe.sources.tables import read_table
from riskframe.streaming.feeds import replay_table
from riskframe.streaming.sinks import LiveTable, stream_writer, upsert_stream


def maintain_loan_delinquency(
    reports: DataFrame, output: OutputFolder, every: str | None = None
) -> LiveTable:
    """Update each bureau loan's late ratio as monthly status reports arrive."""
    return upsert_stream(
        compute_loan_delinquency(reports),
        [BUREAU_LOAN_ID],
        output,
        "loan_delinquency",
        every,
    )


def maintain_installment_features(
    payments: DataFrame, output: OutputFolder, every: str | None = None
) -> LiveTable:
    """Update each applicant's payment features as payments arrive."""
    agg_exprs = {
        "payment_count": "count(*)",
        **statistic_exprs(CURATED_PAYMENT_SPEC, "instal_"),
        **named_ratio(*PAID_RATIO),
    }
    return upsert_stream(
        aggregate(payments, [APPLICANT_ID], agg_exprs),
        [APPLICANT_ID],
        output,
        "installment_features",
        every,
    )


def maintain_missing_profile(
    rows: DataFrame, output: OutputFolder, every: str | None = None
) -> LiveTable:
    """Update each column's missing rate, and whether pruning would drop the column, as rows arrive."""
    profile_df = (
        build_sparsity_report(rows)
        .filter("row_count > 0")
        .withColumnRenamed("dropped", "sparse")
    )
    return upsert_stream(profile_df, ["column_name"], output, "missing_profile", every)


def maintain_applicant_late_ratio(
    reports: DataFrame,
    bureau: DataFrame,
    output: OutputFolder,
    every: str | None = None,
) -> LiveTable:
    """Update each applicant's delinquency statistics across all bureau loans as status reports arrive.

    A loan's new ratio replaces its old one, so an applicant's mean and maximum can decrease, and a
    running aggregate cannot retract the old value. Each micro-batch therefore upserts into a loan-level
    table, then re-aggregates the affected applicants from it. That table and the loan-to-applicant
    mapping are sorted by key, so a micro-batch reads only the Parquet pages containing its keys.
    """
    write_clustered(
        bureau.select(BUREAU_LOAN_ID, APPLICANT_ID),
        output.claim("loan_owners"),
        [BUREAU_LOAN_ID],
        "overwrite",
    )
    owners_df = output.spark.read.parquet(output.path("loan_owners"))
    loan_table = KeyedTable(
        output.spark, output.path("reported_loans"), [APPLICANT_ID, BUREAU_LOAN_ID]
    )
    applicant_table = KeyedTable(
        output.spark, output.path("applicant_late_ratio"), [APPLICANT_ID]
    )
    agg_exprs = {
        "reported_loans": "count(*)",
        "report_count": "sum(tot_count)",
        **statistic_exprs({"late_ratio": ("mean", "max")}),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = checkpointed(batch_df)
        change_id = f"batch-{batch_id}"
        loan_table.upsert(
            with_keys_of(owners_df, changes, BUREAU_LOAN_ID).join(
                changes, BUREAU_LOAN_ID
            ),
            change_id,
        )
        applicant_loans_df = loan_table.read(
            lambda df: with_keys_of(df, loan_table.changed_by(change_id), APPLICANT_ID)
        )
        applicant_table.upsert(
            aggregate(applicant_loans_df, [APPLICANT_ID], agg_exprs), change_id
        )

    writer = stream_writer(
        compute_loan_delinquency(reports), output, "applicant_late_ratio", every
    ).outputMode("update")
    return LiveTable(writer.foreachBatch(process_batch).start(), applicant_table.read)


def stream_loan_delinquency(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the monthly status reports into a table of each bureau loan's late ratio."""
    output = OutputFolder(spark, output_dir)
    return maintain_loan_delinquency(
        replay_table(source_dir, "bureau_balance", output), output
    ).final()


def stream_applicant_late_ratio(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the monthly status reports, via the loan table, into a table of per-applicant delinquency statistics."""
    output = OutputFolder(spark, output_dir)
    reports = replay_table(source_dir, "bureau_balance", output)
    return maintain_applicant_late_ratio(
        reports, read_table(spark, source_dir, "bureau"), output
    ).final()


def stream_installment_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the payments into a table of each applicant's payment features."""
    output = OutputFolder(spark, output_dir)
    return maintain_installment_features(
        replay_table(source_dir, "installments_payments", output), output
    ).final()


def stream_missing_profile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the credit card statements into a table of each column's missing rate."""
    output = OutputFolder(spark, output_dir)
    return maintain_missing_profile(
        replay_table(source_dir, "credit_card_balance", output), output
    ).final()
