"""CSV ingestion and export, and referential integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literal
from riskframe.operators.cleaning import filter_rows
from riskframe.operators.columns import derive
from riskframe.operators.joins import profile_key_integrity
from riskframe.operators.profiling import table_shapes, observe_missing_counts
from riskframe.operators.reshaping import (
    split_cohorts,
    union_cohorts,
    union_with_source,
)
from riskframe.operators.tally import ObservedMetrics
from riskframe.session import map_concurrently
from riskframe.sources.csv_files import infer_types, read_csv, write_csv
from riskframe.sources.csv_lines import REASON_COLUMN, parse_lines, split_lines
from riskframe.sources.schemas import (
    APPLICANT_ID,
    PREVIOUS_APPLICATION_ID,
    HISTORY_TABLES,
    LABEL_COLUMN,
    BUREAU_LOAN_ID,
    SCHEMAS,
    SOURCE_TABLES,
)
from riskframe.sources.storage import OutputFolder
from riskframe.sources.tables import (
    union_applications,
    csv_path,
    resolve_case_insensitive_path,
    read_applications,
    read_table,
    read_tables,
)

APPLICATION_SCHEMA = SCHEMAS["application_test"]
OUTCOME_COLUMN = "outcome"
ACCEPTED, QUARANTINED = "accepted", "quarantined"
QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", REASON_COLUMN, "raw_line")

# Primary key columns of the history tables that have one.
PRIMARY_KEYS = {
    "bureau": BUREAU_LOAN_ID,
    "previous_application": PREVIOUS_APPLICATION_ID,
}

# Period columns of the monthly snapshot tables that hold only loan state, which rarely changes between months.
PERIOD_COLUMNS = dict.fromkeys(("bureau_balance", "pos_cash_balance"), "months_balance")


def parse_application_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into typed columns and an ``outcome``. Only rejected lines have a ``reason`` and ``raw_line``."""
    parsed = parse_lines(lines, APPLICATION_SCHEMA, required=[APPLICANT_ID])
    routing_exprs = {
        "raw_line": f"if({REASON_COLUMN} IS NULL, NULL, raw_line)",
        OUTCOME_COLUMN: f"if({REASON_COLUMN} IS NULL, {literal(ACCEPTED)}, {literal(QUARANTINED)})",
    }
    return derive(parsed, routing_exprs)


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return filter_rows(parsed, OUTCOME_COLUMN, ACCEPTED)


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the ID, file name, line number, rejection reason and raw text of each quarantined line."""
    return filter_rows(parsed, OUTCOME_COLUMN, QUARANTINED).select(*QUARANTINE_COLUMNS)


def load_source_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the eight ``<name>.csv`` files or directories into typed Parquet tables and return their shapes.

    Row and null counts are observed during the write, so no table is rescanned. The output directory can
    then be used as the source directory of any other job.
    """
    output = OutputFolder(spark, output_dir)

    def load_table(name: str) -> tuple[DataFrame, ObservedMetrics]:
        path = csv_path(source_dir, name)
        metrics = observe_missing_counts(
            read_csv(
                spark, resolve_case_insensitive_path(spark, path) or path, SCHEMAS[name]
            )
        )
        return output.write(f"{name}.parquet", metrics.rows), metrics

    tables, table_metrics = zip(*map_concurrently(spark, load_table, SOURCE_TABLES))
    return table_shapes(
        dict(zip(SOURCE_TABLES, tables)),
        count_missing=True,
        tallies=dict(zip(SOURCE_TABLES, table_metrics)),
    )


def csv_scan(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw application lines into a typed table, quarantining malformed lines with a rejection reason.

    A single write produces the ``outcome=accepted`` and ``outcome=quarantined`` partitions of
    ``applications``, so each line is parsed once and written to exactly one partition.
    """
    parsed = parse_application_lines(read_table(spark, source_dir, "application_csv"))
    written = OutputFolder(spark, output_dir).write(
        "applications", parsed, partition_by=[OUTCOME_COLUMN]
    )
    return get_accepted_lines(written).select("line_id", *APPLICATION_SCHEMA.names)


def csv_infer_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each input file's column types from all of its values, to detect schema drift."""
    lines = split_lines(
        read_table(spark, source_dir, "application_csv"), APPLICATION_SCHEMA.names
    )
    return infer_types(
        lines.filter(f"{REASON_COLUMN} IS NULL"),
        APPLICATION_SCHEMA.names,
        by=["file_name"],
    )


def csv_sink(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export labelled and unlabelled applications to separate CSV directories, then read back and return both."""
    output = OutputFolder(spark, output_dir)
    cohorts = dict(
        zip(
            ("labelled.csv", "unlabelled.csv"),
            split_cohorts(read_applications(spark, source_dir), LABEL_COLUMN),
        )
    )

    def round_trip(name: str) -> DataFrame:
        write_csv(cohorts[name], output.claim(name), mode="overwrite")
        return read_csv(
            spark, output.path(name), cohorts[name].schema, missing_tokens=()
        )

    return union_cohorts(*map_concurrently(spark, round_trip, cohorts), LABEL_COLUMN)


def key_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each history table's join key against its parent table, reporting fan-out, duplicates and orphans."""
    tables = read_tables(spark, source_dir, SOURCE_TABLES)
    applications = union_applications(tables)

    def profile_table(name: str) -> DataFrame:
        parent, join_key = (
            (tables["bureau"], BUREAU_LOAN_ID)
            if name == "bureau_balance"
            else (applications, APPLICANT_ID)
        )
        metrics = profile_key_integrity(
            tables[name],
            parent,
            join_key,
            PRIMARY_KEYS.get(name),
            PERIOD_COLUMNS.get(name),
        )
        return metrics.selectExpr(f"{literal(join_key)} AS key_column", "*")

    return union_with_source(
        dict(
            zip(HISTORY_TABLES, map_concurrently(spark, profile_table, HISTORY_TABLES))
        )
    )
