"""Streaming ingestion and scoring of new applications."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.risk_model import MODEL, RiskModel
from riskframe.models.settings import BASELINE, FULL, Budget
from riskframe.operators.cleaning import overwrite_where
from riskframe.operators.columns import derive
from riskframe.operators.encoding import fit_levels, one_hot_matrix
from riskframe.operators.matrix import FeatureMatrix
from riskframe.plans.applications import AFFORDABILITY_EXPRS, clean_applications
from riskframe.plans.histories import aggregate_bureau
from riskframe.plans.ingestion import (
    OUTCOME_COLUMN,
    QUARANTINE_COLUMNS,
    get_accepted_lines,
    parse_application_lines,
)
from riskframe.plans.matrices import pack_application_features
from riskframe.plans.studies import fit_on_split, prepare_holdout_split
from riskframe.session import run_concurrently
from riskframe.sources.csv_lines import REASON_COLUMN
from riskframe.sources.keyed_table import with_keys_of, write_clustered
from riskframe.sources.schemas import APPLICANT_ID
from riskframe.sources.storage import OutputFolder
from riskframe.sources.tables import read_tables
from riskframe.streaming.feeds import replay_table
from riskframe.streaming.sinks import LiveTable, append_batches, append_stream

INTAKE_COLUMNS = (
    "line_id",
    "file_name",
    APPLICANT_ID,
    "age",
    "years_employed",
    *AFFORDABILITY_EXPRS,
    "contact_cnt",
)


def maintain_application_intake(
    lines: DataFrame, output: OutputFolder, every: str | None = None
) -> LiveTable:
    """Append the features of accepted CSV lines, and rejected lines with their reason, to the ``intake`` table.

    The table is partitioned into ``outcome=accepted`` and ``outcome=quarantined``, so each line is parsed
    once and a micro-batch commits both atomically. Read the partitions with ``intake_features`` and
    ``get_quarantined_lines``.
    """
    parsed_df = parse_application_lines(lines)
    # Cleaning drops applications with gender XNA, so null out the gender on rejected lines to retain them.
    cleaned_df = clean_applications(
        overwrite_where(parsed_df, "code_gender", f"{REASON_COLUMN} IS NOT NULL", None)
    )
    columns = dict.fromkeys([*INTAKE_COLUMNS, *QUARANTINE_COLUMNS, OUTCOME_COLUMN])
    return append_stream(
        cleaned_df.select(*columns),
        output,
        "intake",
        every,
        partition_by=[OUTCOME_COLUMN],
    )


def intake_features(intake_df: DataFrame) -> DataFrame:
    """Return the features of the accepted lines in the intake table."""
    return get_accepted_lines(intake_df).select(*INTAKE_COLUMNS)


def with_history(applications: DataFrame, history_df: DataFrame) -> FeatureMatrix:
    """Join application features with stored history features to build the model input, in batch or streaming mode."""
    return pack_application_features(clean_applications(applications)).join(
        [FeatureMatrix.pack(history_df, [APPLICANT_ID])], APPLICANT_ID
    )


def prepare_scoring(
    source_dir: str, output: OutputFolder, budget: Budget = FULL
) -> None:
    """Write the bureau features, then train and save a model on the labelled applications joined with them."""
    spark = output.spark
    tables = read_tables(
        spark, source_dir, ["application_train", "bureau", "bureau_balance"]
    )
    labelled_df, bureau_df, reports_df = tables.values()
    history_path = output.claim("bureau_features")
    _, levels = run_concurrently(
        spark,
        lambda: write_clustered(
            aggregate_bureau(bureau_df, reports_df),
            history_path,
            [APPLICANT_ID],
            "overwrite",
        ),
        lambda: fit_levels(clean_applications(labelled_df)),
    )
    split = prepare_holdout_split(
        one_hot_matrix(
            with_history(labelled_df, spark.read.parquet(history_path)), levels
        )
    )
    model, _ = fit_on_split(split, BASELINE.within(budget))
    replace(model, levels=levels).save(output)


def maintain_scores(
    applications: DataFrame, output: OutputFolder, every: str | None = None
) -> LiveTable:
    """Append a score for each incoming application, using the artifacts from ``prepare_scoring`` without refitting.

    Each micro-batch filters the stored features to its own applicant IDs to avoid joining the full table.
    """
    model = RiskModel.load(output.path(MODEL))
    history_df = output.spark.read.parquet(output.path("bureau_features"))

    def score_batch(batch_df: DataFrame) -> DataFrame:
        matrix = with_history(
            batch_df, with_keys_of(history_df, batch_df, APPLICANT_ID)
        )
        return model.predict(
            matrix.transform(
                derive, {"loans_count": f"bigint({matrix.feature('loans_count')})"}
            )
        )

    return append_batches(applications, score_batch, output, "scores", every)


def stream_application_intake(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw CSV lines into a table of application features, quarantining invalid lines."""
    output = OutputFolder(spark, output_dir)
    intake = maintain_application_intake(
        replay_table(source_dir, "application_csv", output), output
    )
    return intake_features(intake.final())


def stream_score_applications(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
) -> DataFrame:
    """Stream the unlabelled applications into a table of scores. A resumed run reuses the saved model."""
    output = OutputFolder(spark, output_dir)
    if not RiskModel.is_saved(output.path(MODEL)):
        prepare_scoring(source_dir, output, budget)
    return maintain_scores(
        replay_table(source_dir, "application_test", output), output
    ).final()
