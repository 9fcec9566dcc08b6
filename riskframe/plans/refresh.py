"""Incremental refresh of credit card statistics, merging each new month without rescanning earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import case_when, literal
from riskframe.operators.columns import derive, project
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.summaries import (
    merge_summaries,
    summarise,
    summary_statistic_exprs,
)
from riskframe.plans.matrices import CARD_PREFIX, CURATED_STATISTICS
from riskframe.sources.keyed_table import KeyedTable, with_keys_of
from riskframe.sources.schemas import APPLICANT_ID, CARD_MEASURES, SCHEMAS
from riskframe.sources.storage import OutputFolder
from riskframe.sources.tables import read_table

LATEST_MONTH = -1
HISTORY = "history"


def upsert_card_batch(
    summary_table: KeyedTable, statements: DataFrame, delivery_id: str
) -> bool:
    """Upsert a batch of statements into the per-applicant summaries, skipping batches that were already applied."""
    if summary_table.has_applied(delivery_id):
        return False
    batch_summaries = summarise(statements, [APPLICANT_ID], CARD_MEASURES)
    if summary_table.last_change():
        existing_summaries = summary_table.read(
            lambda rows: with_keys_of(rows, statements, APPLICANT_ID)
        )
        merged = merge_summaries(
            existing_summaries, batch_summaries, [APPLICANT_ID], CARD_MEASURES
        )
    else:
        merged = derive(batch_summaries, {"is_new": "TRUE"})
    return summary_table.upsert(
        derive(merged, {"delivery_id": literal(delivery_id)}), delivery_id
    )


def read_card_statistics(summary_table: KeyedTable) -> FeatureMatrix:
    """Return each applicant's card statistics with the ``merge_action`` from the latest batch."""
    is_unchanged = f"delivery_id != {literal(summary_table.last_change())}"
    merge_action = case_when(
        [(is_unchanged, "'unchanged'"), ("is_new", "'inserted'")], "'updated'"
    )
    feature_exprs = summary_statistic_exprs(
        CARD_MEASURES, CURATED_STATISTICS, CARD_PREFIX
    )
    statistics_df = project(
        summary_table.read(),
        {"merge_action": merge_action, "row_count": "row_count", **feature_exprs},
        keep=[APPLICANT_ID],
    )
    return FeatureMatrix.pack(
        statistics_df, [APPLICANT_ID, "merge_action", "row_count"]
    )


def refresh_card_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    delivery_id: str = "newest-month",
) -> DataFrame:
    """Merge the latest month of card statements into the stored statistics and return them in long format.

    The first run for an output directory backfills the earlier months. Later runs read only the latest
    month. Batches are identified by a content fingerprint, so reruns are idempotent and changed batches
    are merged. If a batch is a superset of the previous one, only its additional rows are merged.
    A different ``delivery_id`` marks a new batch, even if it repeats previously merged rows.
    """
    output = OutputFolder(spark, output_dir)
    statements = read_table(spark, source_dir, "credit_card_balance").select(
        *SCHEMAS["credit_card_balance"].names
    )
    summary_table = KeyedTable(spark, output.path("card_summaries"), [APPLICANT_ID])
    is_latest_month = f"months_balance >= {LATEST_MONTH}"
    upsert_card_batch(
        summary_table,
        statements.filter(f"NOT {is_latest_month} OR months_balance IS NULL"),
        HISTORY,
    )

    change_id = (
        f"{delivery_id}-{_compute_fingerprint(statements.filter(is_latest_month))}"
    )
    last_change_id = summary_table.last_change()
    if not summary_table.has_applied(change_id):
        batch_df = output.write(
            f"deliveries/{change_id}", statements.filter(is_latest_month)
        )
        if last_change_id.rpartition("-")[0] == delivery_id:
            previous_batch_df = spark.read.parquet(
                output.path(f"deliveries/{last_change_id}")
            )
            batch_df = (
                batch_df.exceptAll(previous_batch_df)
                if previous_batch_df.exceptAll(batch_df).isEmpty()
                else batch_df
            )
        upsert_card_batch(summary_table, batch_df, change_id)
    return read_card_statistics(summary_table).to_long()


def _compute_fingerprint(rows: DataFrame) -> str:
    """Return a content hash that is independent of row order and file layout."""
    hash_sum = rows.selectExpr(
        "sum(cast(xxhash64(to_json(struct(*))) AS decimal(20, 0)))"
    ).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"
