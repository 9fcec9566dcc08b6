"""Tests that observed metrics are exact and let jobs avoid an extra scan."""

import pytest

from riskframe.operators.profiling import table_shapes
from riskframe.operators.tally import ObservedMetrics
from riskframe.plans import ingestion, matrices, matrices_sql
from riskframe.session import bind_to_isolated_session
from riskframe.sources.schemas import SCHEMAS, SOURCE_TABLES
from riskframe.sources.tables import read_tables
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    count_rows_read,
    run_sql,
    write_sources,
)

APPLICATIONS = [{"sk_id_curr": key, "target": 0} for key in (1, 2, 3)]
COUNTS = {"row_count": "count(*)", "even": "count_if(id % 2 = 0)"}


def write_source_csvs(directory, tables):
    """Write one CSV file per source table, leaving missing fields empty."""
    for name in SOURCE_TABLES:
        header = SCHEMAS[name].names
        records = [
            header,
            *(
                [str(row.get(column, "")) for column in header]
                for row in tables.get(name, [])
            ),
        ]
        (directory / f"{name}.csv").write_text(
            "".join(",".join(record) + "\n" for record in records)
        )
    return str(directory)


def test_totals_avoid_rescan_after_action_in_another_session(spark):
    metrics = ObservedMetrics(spark.range(0, 9, numPartitions=12), COUNTS)
    assert collect_sorted_rows(
        bind_to_isolated_session(metrics.rows, {}).filter("id > 7")
    ) == [(8,)]
    assert collect_sorted_rows(metrics.totals()) == [
        (9, 5)
    ] and "Range" not in get_physical_plan(metrics.totals())


def test_recomputed_partition_is_counted_once(spark, tmp_path):
    spark.range(0, 9, numPartitions=3).write.parquet(f"{tmp_path}/ids")
    metrics = ObservedMetrics(spark.read.parquet(f"{tmp_path}/ids"), COUNTS)
    # A global sort reads its input twice, first to sample the range partition bounds.
    metrics.rows.orderBy("id").collect()
    assert collect_sorted_rows(metrics.totals()) == [(9, 5)]


def test_totals_include_rows_skipped_by_action(spark):
    metrics = ObservedMetrics(spark.range(9), COUNTS)
    spark.range(0).filter("FALSE").join(metrics.rows, "id", "left").collect()
    assert collect_sorted_rows(metrics.totals()) == [(9, 5)]


def test_load_reads_each_row_once(spark, tmp_path):
    sources = write_source_csvs(
        tmp_path,
        dict.fromkeys(SOURCE_TABLES, [{"sk_id_curr": 1, "sk_id_bureau": 1}] * 50),
    )
    assert count_rows_read(
        spark, lambda: ingestion.load_source_tables(spark, sources)
    ) == 50 * len(SOURCE_TABLES)


def test_load_report_matches_stored_data_with_duplicates_nulls_and_empty_tables(
    spark, tmp_path
):
    duplicates = [{"sk_id_bureau": 1, "months_balance": -1, "status": "XNA"}] * 2
    null_rows = [{}, {"sk_id_bureau": "NULL", "months_balance": 0, "status": '"NA"'}]
    sources = write_source_csvs(
        tmp_path,
        {
            "bureau_balance": duplicates + null_rows,
            "bureau": [{"amt_credit_sum": "NaN"}],
        },
    )
    report = collect_sorted_rows(
        ingestion.load_source_tables(spark, sources, f"{tmp_path}/stored")
    )
    stored_tables = {
        name: spark.read.parquet(f"{tmp_path}/stored/{name}.parquet")
        for name in SOURCE_TABLES
    }
    assert report == collect_sorted_rows(
        table_shapes(stored_tables, count_missing=True)
    )
    counts = {
        name: (row_count, missing_count)
        for name, row_count, *_, missing_count in report
    }
    assert counts["bureau_balance"] == (4, 5) and counts["application_train"] == (0, 0)


def test_table_shapes_without_missing_counts_read_no_columns(spark, tmp_path):
    tables = read_tables(
        spark,
        write_sources(tmp_path, {"application_train": APPLICATIONS}),
        ["application_train"],
    )
    assert "ReadSchema: struct<>" in get_physical_plan(table_shapes(tables))


def test_export_scans_each_large_history_table_once(spark, tmp_path):
    history_rows = [
        {"sk_id_curr": i % 3 + 1, "amt_instalment": 2.0, "amt_payment": 1.0}
        for i in range(1000)
    ]
    tables = {"application_train": APPLICATIONS, "bureau": [{"sk_id_curr": 1}]}
    tables |= dict.fromkeys(
        ("credit_card_balance", "pos_cash_balance", "installments_payments"),
        history_rows,
    )
    sources = write_sources(tmp_path, tables)
    assert (
        3000
        < count_rows_read(spark, lambda: matrices.export_feature_matrix(spark, sources))
        < 3100
    )


def test_unmatched_history_rows_count_towards_sparse_column_pruning(spark, tmp_path):
    matched = [
        {"sk_id_curr": key, "months_balance": -1, "sk_dpd": 1, "sk_dpd_def": 1}
        for key in (1, 2, 2)
    ]
    unmatched = [
        {"sk_id_curr": None, "sk_dpd": 1},
        *[{"sk_id_curr": key} for key in (None, None, 9, 9)],
    ]
    sources = write_sources(
        tmp_path,
        {"application_train": APPLICATIONS, "pos_cash_balance": matched + unmatched},
    )
    stages = matrices.build_main_matrix(read_tables(spark, sources, SOURCE_TABLES))
    assert stages.pruned_sources["pos_cash_balance"].columns == ["sk_id_curr", "sk_dpd"]
    for matrix in (stages.joined, stages.pruned):
        pos_df = (
            matrix.to_long()
            .filter("sk_id_curr = 2 AND startswith(feature, 'pos_')")
            .select("feature", "value")
        )
        assert collect_sorted_rows(pos_df) == [
            ("pos_sk_dpd_max", 1.0),
            ("pos_sk_dpd_mean", 1.0),
            ("pos_sk_dpd_sum", 2.0),
        ]


@pytest.mark.parametrize(
    "applicants", [(1, 2, 3, 4), ()], ids=["applicants", "no_applicants"]
)
def test_zeroed_ratio_of_pruned_column_is_not_counted_as_imputed(
    spark, tmp_path, applicants
):
    applications = [{"sk_id_curr": key, "target": 0} for key in applicants]
    paid = [
        {"sk_id_curr": key, "amt_instalment": 8.0 * (key - 1), "amt_payment": 4.0}
        for key in (1, 2, 3)
    ]
    unpaid = [{"sk_id_curr": 2, "amt_instalment": 8.0}] * 4
    sources = write_sources(
        tmp_path,
        {"application_train": applications, "installments_payments": paid + unpaid},
    )
    report = matrices.export_feature_matrix(spark, sources).toArrow()
    filled_counts = dict(
        zip(report["feature"].to_pylist(), report["filled_count"].to_pylist())
    )
    assert (
        filled_counts["inatal_payment_ratio"] == (1 if applicants else 0)
        and "instal_amt_payment_sum" not in filled_counts
    )
    if applicants:
        assert_same_table(report, run_sql(sources, matrices_sql.EXPORTED_FEATURES))
