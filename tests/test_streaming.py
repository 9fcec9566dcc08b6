"""Tests that stopped and resumed streaming jobs produce the same result as a batch computation."""

from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskframe.models.risk_model import RiskModel
from riskframe.models.settings import Budget
from riskframe.plans.histories_sql import LOAN_DELINQUENCY
from riskframe.plans.ingestion import get_quarantined_lines
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.storage import OutputFolder
from riskframe.sources.tables import read_table
from riskframe.streaming import applications, histories, results_sql
from riskframe.streaming.feeds import replay_table, watch_folder
from tests.support import (
    assert_same_table,
    data_dir,
    create_df,
    get_physical_plan,
    recorded_calls,
    collect_sorted_rows,
    count_rows_scanned,
    run_sql,
    write_sources,
)


def write_inbox_file(
    sources,
    table_name,
    inbox: Path,
    part: int,
    parts: int = 3,
    file_format: str = "parquet",
):
    """Write one of `parts` round-robin slices of a source table to a file in the inbox."""
    table = pq.read_table(f"{sources}/{table_name}.parquet")
    inbox.mkdir(parents=True, exist_ok=True)
    write = pq.write_table if file_format == "parquet" else pyarrow.csv.write_csv
    write(
        table.take(list(range(part, len(table), parts))),
        inbox / f"part {part}.{file_format}",
    )


def fail_after_upserts(patch, upsert_count):
    """Fail the query after the Nth upsert is committed, but before Spark commits the micro-batch."""
    original_upsert, results = KeyedTable.upsert, []

    def upsert_then_fail(*args):
        results.append(original_upsert(*args))
        if len(results) == upsert_count:
            raise RuntimeError("made-up crash")
        return results[-1]

    patch.setattr(KeyedTable, "upsert", upsert_then_fail)


@pytest.mark.parametrize(
    ("maintain", "name", "fixed_tables", "upserts_before_crash", "statement"),
    [
        (
            histories.maintain_loan_delinquency,
            "bureau_balance",
            [],
            1,
            LOAN_DELINQUENCY,
        ),
        (
            histories.maintain_installment_features,
            "installments_payments",
            [],
            1,
            results_sql.PAYMENT_FEATURES,
        ),
        (
            histories.maintain_missing_profile,
            "credit_card_balance",
            [],
            1,
            results_sql.CARD_MISSING_PROFILE,
        ),
        (
            histories.maintain_applicant_late_ratio,
            "bureau_balance",
            ["bureau"],
            1,
            results_sql.APPLICANT_LATE_RATIO,
        ),
        (
            histories.maintain_applicant_late_ratio,
            "bureau_balance",
            ["bureau"],
            2,
            results_sql.APPLICANT_LATE_RATIO,
        ),
    ],
    ids=[
        "loans",
        "payments",
        "profile",
        "applicants-between-tables",
        "applicants-after-both-tables",
    ],
)
def test_rows_are_processed_exactly_once_after_mid_batch_crash(
    spark,
    awkward_sources,
    tmp_path,
    monkeypatch,
    maintain,
    name,
    fixed_tables,
    upserts_before_crash,
    statement,
):
    def run_stream():
        stream = watch_folder(spark, f"{tmp_path}/inbox", name, files_per_batch=1)
        static_dfs = [
            read_table(spark, awkward_sources, table) for table in fixed_tables
        ]
        return maintain(
            stream, *static_dfs, OutputFolder(spark, f"{tmp_path}/out")
        ).final()

    write_inbox_file(awkward_sources, name, tmp_path / "inbox", 0)
    run_stream()
    write_inbox_file(awkward_sources, name, tmp_path / "inbox", 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        fail_after_upserts(patch, upserts_before_crash)
        run_stream()
    write_inbox_file(awkward_sources, name, tmp_path / "inbox", 2)
    assert_same_table(run_stream(), run_sql(awkward_sources, statement))


def test_applicant_late_ratio_can_decrease_and_only_changed_rows_are_written(
    spark, tmp_path
):
    bureau_df = create_df(
        "sk_id_bureau bigint, sk_id_curr bigint", [(10, 1), (11, 1), (20, 2)]
    )

    def ingest_statuses(*statuses):
        status_df = create_df("sk_id_bureau bigint, status string", statuses)
        status_df.coalesce(1).write.parquet(f"{tmp_path}/inbox", mode="append")
        stream = watch_folder(spark, f"{tmp_path}/inbox", "bureau_balance")
        live_result = histories.maintain_applicant_late_ratio(
            stream, bureau_df, OutputFolder(spark, str(tmp_path))
        )
        return collect_sorted_rows(live_result.final())

    assert ingest_statuses((10, "3"), (11, "0"), (20, "C")) == [
        (1, 2, 2, 0.5, 1.0),
        (2, 1, 1, 0.0, 0.0),
    ]
    assert ingest_statuses((10, "0"), (99, "5")) == [
        (1, 2, 3, 0.25, 0.5),
        (2, 1, 1, 0.0, 0.0),
    ]
    late_ratio_table = KeyedTable(
        spark, f"{tmp_path}/applicant_late_ratio", ["sk_id_curr"]
    )
    assert collect_sorted_rows(late_ratio_table.changed_by("batch-1")) == [
        (1, 2, 3, 0.25, 0.5)
    ]


def test_intake_resumes_and_quarantines_invalid_records(
    spark, awkward_sources, tmp_path
):
    for part in range(3):
        write_inbox_file(awkward_sources, "application_csv", tmp_path / "inbox", part)
        stream = watch_folder(spark, f"{tmp_path}/inbox", "application_csv")
        intake_df = applications.maintain_application_intake(
            stream, OutputFolder(spark, f"{tmp_path}/out")
        ).final()
    features_df = applications.intake_features(intake_df)
    quarantine_df = get_quarantined_lines(intake_df)
    assert_same_table(
        features_df, run_sql(awkward_sources, results_sql.INTAKE_FEATURES)
    )
    assert_same_table(
        quarantine_df.dropna().drop("reason"),
        run_sql(awkward_sources, results_sql.QUARANTINED_LINES),
    )


def test_streaming_scores_match_saved_model_batch_scores(
    spark, small_sources, tmp_path
):
    output = OutputFolder(spark, f"{tmp_path}/out")
    applications.prepare_scoring(small_sources, output, budget=Budget(3))
    for part in range(3):
        write_inbox_file(small_sources, "application_test", tmp_path / "inbox", part)
        stream = watch_folder(spark, f"{tmp_path}/inbox", "application_test")
        with recorded_calls(applications, "with_keys_of") as lookups:
            scores_df = applications.maintain_scores(stream, output).final()
        assert lookups and all(
            "PushedFilters: [In(sk_id_curr" in get_physical_plan(df)
            for _, df in lookups
        )
    history_df = spark.read.parquet(output.path("bureau_features"))
    batch_matrix = applications.with_history(
        read_table(spark, small_sources, "application_test"), history_df
    )
    assert_same_table(
        scores_df.drop("loans_count"),
        RiskModel.load(output.path("model")).predict(batch_matrix),
    )
    loan_count_sql = "SELECT sk_id_curr, nullif(count(sk_id_bureau), 0) AS loans_count FROM application_test"
    loan_count_sql += " LEFT JOIN bureau USING (sk_id_curr) GROUP BY ALL"
    assert_same_table(
        scores_df.select("sk_id_curr", "loans_count"),
        run_sql(small_sources, loan_count_sql),
    )


def test_stored_history_features_are_not_broadcast(spark, tmp_path):
    feature_exprs = [f"rand({i}) AS figure_{i}" for i in range(60)]
    spark.range(40_000).selectExpr("id AS sk_id_curr", *feature_exprs).write.parquet(
        f"{tmp_path}/history"
    )
    sources = write_sources(
        tmp_path / "sources",
        {"application_test": [{"sk_id_curr": 7}, {"sk_id_curr": -1}]},
    )
    history_df = spark.read.parquet(f"{tmp_path}/history")
    matrix = applications.with_history(
        read_table(spark, sources, "application_test"), history_df
    )
    assert "Broadcast" not in get_physical_plan(matrix.rows)
    result_df = matrix.rows.selectExpr("sk_id_curr", matrix.feature("figure_59"))
    assert collect_sorted_rows(result_df) == [
        (-1, None),
        (7, history_df.filter("sk_id_curr = 7").first().figure_59),
    ]


def test_replay_uses_multiple_batches_and_is_idempotent(
    spark, awkward_sources, tmp_path
):
    for _ in range(2):
        result_df = histories.stream_loan_delinquency(
            spark, awkward_sources, str(tmp_path)
        )
        assert_same_table(result_df, run_sql(awkward_sources, LOAN_DELINQUENCY))
        assert (
            KeyedTable(
                spark, f"{tmp_path}/loan_delinquency", ["sk_id_bureau"]
            ).last_change()
            == "batch-2"
        )


def test_multi_file_table_is_replayed_without_copying(spark, awkward_sources, tmp_path):
    for part in range(5):
        write_inbox_file(
            awkward_sources,
            "bureau_balance",
            tmp_path / "sources" / "bureau_balance.parquet",
            part,
            parts=5,
        )
    output = OutputFolder(spark, f"{tmp_path}/out")
    live_result = histories.maintain_loan_delinquency(
        replay_table(f"{tmp_path}/sources", "bureau_balance", output), output
    )
    assert_same_table(live_result.final(), run_sql(awkward_sources, LOAN_DELINQUENCY))
    assert not Path(output.path("replay")).exists()


@pytest.mark.parametrize("kind", ["parquet", "csv"])
@pytest.mark.parametrize(
    ("job", "name", "statement"),
    [
        (histories.stream_loan_delinquency, "bureau_balance", LOAN_DELINQUENCY),
        (
            applications.stream_application_intake,
            "application_csv",
            results_sql.INTAKE_FEATURES,
        ),
    ],
    ids=["upserting", "appending"],
)
def test_resumed_job_processes_new_source_files(
    spark, tmp_path, job, name, statement, kind
):
    cumulative_sources = write_sources(tmp_path / "so_far", {})
    for part in range(4):
        write_inbox_file(
            data_dir("sf0.001"),
            name,
            tmp_path / "sources" / f"{name}.{kind}",
            part,
            4,
            kind,
        )
        write_inbox_file(data_dir("sf0.001"), name, tmp_path / "parts", part, 4)
        pq.write_table(
            pq.read_table(tmp_path / "parts"), f"{cumulative_sources}/{name}.parquet"
        )
        assert_same_table(
            job(spark, f"{tmp_path}/sources", f"{tmp_path}/out"),
            run_sql(cumulative_sources, statement),
        )


def test_resumed_job_rejects_modified_source_file(spark, tmp_path):
    statuses = [{"sk_id_bureau": loan_id, "status": "C"} for loan_id in range(9)]
    sources = write_sources(tmp_path / "sources", {"bureau_balance": statuses[:1]})
    histories.stream_loan_delinquency(spark, sources, f"{tmp_path}/out")
    write_sources(tmp_path / "sources", {"bureau_balance": statuses})
    with pytest.raises(ValueError, match="may only gain files"):
        histories.stream_loan_delinquency(spark, sources, f"{tmp_path}/out")


def test_single_loan_batch_avoids_full_table_scan(spark, tmp_path):
    bureau_df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "id AS sk_id_bureau", "id DIV 2 AS sk_id_curr"
    )
    for loans_df, status in (
        (bureau_df, "0"),
        (bureau_df.filter("sk_id_bureau = 70000"), "1"),
    ):
        loans_df.selectExpr("sk_id_bureau", f"'{status}' AS status").write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        stream = watch_folder(spark, f"{tmp_path}/inbox", "bureau_balance")
        with recorded_calls(histories, "with_keys_of") as lookups:
            result_df = histories.maintain_applicant_late_ratio(
                stream, bureau_df, OutputFolder(spark, str(tmp_path))
            ).final()
    assert collect_sorted_rows(result_df.filter("late_ratio_max > 0")) == [
        (35_000, 2, 3, 0.25, 0.5)
    ]
    assert len(lookups) == 2 and all(
        count_rows_scanned(df) < 20_000 for _, df in lookups
    )
