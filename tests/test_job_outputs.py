"""Tests for the side outputs and physical plans of the batch jobs."""

import csv
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskframe import cli
from riskframe.operators import encoding
from riskframe.operators.columns import exact_names
from riskframe.operators.matrix import FeatureMatrix
from riskframe.plans import (
    details,
    exploration,
    histories,
    ingestion,
    matrices,
    preparation,
    refresh,
)
from riskframe.plans.details_sql import LOAN_CROSSTABS
from riskframe.plans.refresh_sql import REFRESHED_CARD_FEATURES
from riskframe.plans.tables_sql import source_table_sql
from riskframe.sources.csv_files import write_csv
from riskframe.sources.schemas import SOURCE_TABLES
from riskframe.sources.tables import read_table
from tests.support import (
    assert_same_table,
    data_dir,
    get_physical_plan,
    recorded_calls,
    recorded_plans,
    collect_sorted_rows,
    count_rows_scanned,
    run_sql,
    write_sources,
)


def test_ingested_csv_files_are_usable_as_source_tables(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    for name in SOURCE_TABLES:
        write_csv(
            spark.read.parquet(f"{source_dir}/{name}.parquet"),
            f"{tmp_path}/delivered/{name}.csv",
        )
    first_run = collect_sorted_rows(
        ingestion.load_source_tables(
            spark, f"{tmp_path}/delivered", f"{tmp_path}/stored"
        )
    )
    assert (
        collect_sorted_rows(
            ingestion.load_source_tables(
                spark, f"{tmp_path}/delivered", f"{tmp_path}/stored"
            )
        )
        == first_run
    )
    for name in SOURCE_TABLES:
        assert_same_table(
            read_table(spark, f"{tmp_path}/stored", name),
            run_sql(source_dir, f"FROM {source_table_sql(name)}"),
        )
    assert_same_table(
        matrices.feature_matrix(spark, f"{tmp_path}/delivered"),
        matrices.feature_matrix(spark, source_dir),
    )


def test_every_line_is_skipped_accepted_or_quarantined_once(
    spark, awkward_sources, tmp_path
):
    accepted = ingestion.csv_scan(spark, awkward_sources, str(tmp_path)).toPandas()
    quarantined = pd.read_parquet(tmp_path / "applications" / "outcome=quarantined")
    records = run_sql(
        awkward_sources, "FROM application_csv WHERE line_no > 1 AND raw_line <> ''"
    ).to_pandas()
    assert sorted([*accepted.line_id, *quarantined.line_id]) == sorted(records.line_id)
    assert len(quarantined.merge(records, on=list(records))) == len(quarantined)
    assert Counter(quarantined.reason) == {
        "unclosed or stray quote": 3,
        "too many fields": 1,
        "no sk_id_curr": 2,
        "unreadable number in sk_id_curr": 4,
        "unreadable number in amt_income_total": 5,
        "unreadable number in flag_mobil": 1,
    }


def test_profile_report_writes_chart_tables(spark, small_sources, tmp_path):
    exploration.application_profile_report(spark, small_sources, str(tmp_path))
    jobs_by_table = {
        "class_balance": exploration.class_balance,
        "default_rate_by_age": exploration.target_rate_by_bin,
        "income_types": exploration.segment_summary,
        "contact_channels": exploration.contact_channel_counts,
    }
    for name, job in jobs_by_table.items():
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/{name}"), job(spark, small_sources)
        )
    assert sorted(pd.read_parquet(tmp_path / "emptiest_columns").missing_rank) == list(
        range(1, 51)
    )
    assert pd.read_parquet(tmp_path / "level_frequencies").column_name.nunique() == 16
    assert Counter(pd.read_parquet(tmp_path / "histograms").column_name) == {
        "age": 10,
        "years_employed": 10,
    }


def test_stored_matrix_matches_returned_long_format(spark, awkward_sources, tmp_path):
    long_df = matrices.feature_matrix(spark, awkward_sources, str(tmp_path))
    stored_matrix = FeatureMatrix.pack(
        spark.read.parquet(f"{tmp_path}/feature_matrix"), ["sk_id_curr", "target"]
    )
    assert {
        "occupation_type_plain",
        "occupation_type_Plain",
        "occupation_type_plain ",
    } <= set(stored_matrix.names)
    assert_same_table(stored_matrix.to_long().where("value IS NOT NULL"), long_df)


@pytest.mark.parametrize(
    ("job", "count"),
    [(matrices.listed_feature_matrix, 170), (matrices.revised_feature_matrix, 172)],
)
def test_curated_matrix_is_stored_with_aggregates_and_no_string_columns(
    spark, awkward_sources, tmp_path, job, count
):
    long_df = job(spark, awkward_sources, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/{job.__name__}")
    one_hot_columns = {
        f"{name}_{level}"
        for name, level in long_df.select("feature", "text_value").dropna().collect()
    }
    assert (
        one_hot_columns <= set(exact_names(stored_df).values())
        and "string" not in dict(stored_df.dtypes).values()
    )
    assert sum("__" in name for name in stored_df.columns) == count
    stored_long_df = FeatureMatrix.pack(stored_df, ["sk_id_curr", "target"]).to_long()
    assert set(
        long_df.where("value IS NOT NULL").select(stored_long_df.columns).collect()
    ) <= set(stored_long_df.collect())


def test_export_overwrites_previous_output(spark, awkward_sources, tmp_path):
    matrices.export_feature_matrix(spark, data_dir("sf0.001"), str(tmp_path))
    report = matrices.export_feature_matrix(
        spark, awkward_sources, str(tmp_path)
    ).toPandas()
    records = []
    for part_path in (tmp_path / "feature_matrix.csv").glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    assert set(report.value_count) == {len(records)}
    for record in records:
        assert record.keys() == {"sk_id_curr", "target", *report.feature} and all(
            record.values()
        )


def test_drop_sparse_columns_preserves_rows_and_remaining_columns(
    spark, awkward_sources, tmp_path
):
    report = preparation.drop_sparse_columns(
        spark, awkward_sources, str(tmp_path)
    ).toPandas()
    for (name, percent), table_report in report.groupby(
        ["table_name", "threshold_percent"]
    ):
        stored = pd.read_parquet(tmp_path / f"{name}_{percent}")
        retained = table_report[~table_report.dropped]
        assert stored.isna().sum().to_dict() == dict(
            zip(retained.column_name, retained.missing_count)
        )


def test_stored_tables_exclude_collinear_columns(spark, small_sources, tmp_path):
    report = preparation.drop_collinear(
        spark, small_sources, f"{tmp_path}/form"
    ).toPandas()
    stored_df = spark.read.parquet(f"{tmp_path}/form/applications")
    all_columns = set(read_table(spark, small_sources, "application_train").columns)
    assert (
        all_columns - set(stored_df.columns)
        == set(report[report.dropped].column_name)
        != set()
    )

    report = matrices.select_matrix_features(
        spark, small_sources, f"{tmp_path}/matrix"
    ).toPandas()
    stored_df = spark.read.parquet(f"{tmp_path}/matrix/selected_features")
    assert set(exact_names(stored_df).values()) == {
        "sk_id_curr",
        "target",
        *report[~report.dropped].feature,
    }


def test_stored_loan_rows_have_count_column_per_level(spark, awkward_sources, tmp_path):
    details.bureau_row_features(spark, awkward_sources, str(tmp_path))
    loans = run_sql(awkward_sources, "FROM bureau").to_pandas()
    expected = {
        f"{column}_{level}"
        for column in details.LOAN_CATEGORIES
        for level in loans[column].dropna()
    }
    assert expected <= set(
        exact_names(spark.read.parquet(f"{tmp_path}/bureau_row_features")).values()
    )


def test_card_refresh_is_idempotent(spark, awkward_sources, tmp_path):
    first_run = refresh.refresh_card_features(
        spark, awkward_sources, str(tmp_path)
    ).toArrow()
    rerun_df = refresh.refresh_card_features(spark, awkward_sources, str(tmp_path))
    assert_same_table(rerun_df, first_run)
    assert all("card_summaries" in path for path in rerun_df.inputFiles())


def test_incremental_card_refresh_matches_full_recompute(spark, tmp_path):
    def make_statements(month, applicant_ids, balance):
        return [
            {
                "sk_id_curr": applicant_id,
                "months_balance": month,
                "amt_balance": balance + applicant_id,
            }
            for applicant_id in applicant_ids
        ]

    history = make_statements(-2, [1, 2], 10.0)
    first_batch = make_statements(-1, [2, 3], 20.0)
    second_batch = make_statements(-1, [1, 3], 30.0)
    extended_batch = [*second_batch, second_batch[0], *make_statements(-1, [4], 40.0)]
    both_batches = first_batch + second_batch
    for batch, applied_rows in [
        (first_batch, first_batch),
        (second_batch, both_batches),
        (first_batch, both_batches),
        (extended_batch, first_batch + extended_batch),
    ]:
        source_dir = write_sources(
            tmp_path / "sources", {"credit_card_balance": history + batch}
        )
        merged_df = refresh.refresh_card_features(
            spark, source_dir, f"{tmp_path}/out"
        ).drop("merge_action")
        full_source_dir = write_sources(
            tmp_path / "everything", {"credit_card_balance": history + applied_rows}
        )
        assert_same_table(
            merged_df,
            run_sql(full_source_dir, REFRESHED_CARD_FEATURES).drop_columns(
                "merge_action"
            ),
        )


def test_single_applicant_refresh_avoids_full_scan_of_stored_statistics(
    spark, tmp_path
):
    history = [
        {"sk_id_curr": applicant_id, "months_balance": -2}
        for applicant_id in range(60_000)
    ]
    source_dir = write_sources(
        tmp_path,
        {"credit_card_balance": [*history, {"sk_id_curr": 5, "months_balance": -1}]},
    )
    with recorded_calls(refresh, "with_keys_of") as lookups:
        refresh.refresh_card_features(spark, source_dir)
    assert len(lookups) == 1 and 0 < count_rows_scanned(lookups[0][1]) < 20_000


def test_high_cardinality_column_keeps_all_levels(spark, tmp_path):
    loans = [
        {"sk_id_bureau": i, "sk_id_curr": i % 30, "credit_type": f"{i:05}"}
        for i in range(10_300)
    ]
    source_dir = write_sources(tmp_path / "sources", {"bureau": loans})
    assert_same_table(
        details.crosstab_counts(spark, source_dir, f"{tmp_path}/out"),
        run_sql(source_dir, LOAN_CROSSTABS),
    )
    assert (
        len(pq.ParquetDataset(tmp_path / "out" / "credit_type").schema.names) == 10_301
    )

    bureau_df = read_table(spark, source_dir, "bureau")
    indicators_df = encoding.one_hot_long(
        bureau_df, encoding.fit_levels(bureau_df, ["credit_type"]), ["sk_id_bureau"]
    )
    assert collect_sorted_rows(indicators_df) == [
        (i, "credit_type", f"credit_type_{i:05}", i + 1, 10_300) for i in range(10_300)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_plans_have_no_redundant_passes(spark):
    def collect_plans(job):
        with recorded_plans(spark) as plans:
            plans.append(get_physical_plan(job(spark, data_dir("sf0.001"))))
        return "".join(plans)

    assert collect_plans(exploration.describe_numeric).count("FileScan") == 3
    assert collect_plans(exploration.roc_auc).count("Window") == 1
    matrix_plans = collect_plans(matrices.feature_matrix)
    assert (
        matrix_plans.count("SortMergeJoin") == 8
        and matrix_plans.count("Exchange") <= 12
    )


def test_lookup_finds_applicant_in_any_table(spark, small_sources, tmp_path):
    from_clause = "FROM bureau_balance JOIN bureau USING (sk_id_bureau)"
    applicant_id = run_sql(small_sources, f"SELECT max(sk_id_curr) {from_clause}")[0][
        0
    ].as_py()
    where_clause = f"WHERE sk_id_curr = {applicant_id}"
    result_df = details.lookup_entity(
        spark, small_sources, applicant_id, "bureau_balance"
    )
    assert_same_table(
        result_df,
        run_sql(small_sources, f"SELECT bureau_balance.* {from_clause} {where_clause}"),
    )
    read_table(spark, small_sources, "bureau").write.parquet(f"{tmp_path}/stored_loans")
    for source_dir, name in (
        (small_sources, "bureau"),
        (str(tmp_path), "stored_loans"),
    ):
        result_df = details.lookup_entity(spark, source_dir, applicant_id, name)
        assert_same_table(
            result_df,
            run_sql(small_sources, f"FROM {source_table_sql('bureau')} {where_clause}"),
        )


def test_lookup_uses_predicate_pushdown(spark, small_sources):
    assert "EqualTo(sk_id_curr,123)" in get_physical_plan(
        details.lookup_entity(spark, small_sources, applicant=123)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (histories.installment_features, 1),
        (histories.payment_gap_features, 2),
        (details.payment_gap, 0),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_each_table_is_shuffled_at_most_once(spark, small_sources, job, shuffles):
    assert get_physical_plan(job(spark, small_sources)).count("Exchange") == shuffles


def test_cli_runs_job_and_writes_result(spark, small_sources, tmp_path, capsys):
    cli.main(["crosstab_counts", small_sources, "--output", str(tmp_path)])
    assert {path.name for path in tmp_path.glob("[!_]*")} == {
        "result",
        "credit_active",
        "credit_type",
    }
    assert "loan_count" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
