"""Tests for the query plan and Spark settings used to checkpoint a joined feature matrix."""

from riskframe.operators import matrix
from riskframe.plans.matrices import CURATED_TABLES, build_revised_matrix
from riskframe.sources.tables import read_tables
from tests.support import (
    get_physical_plan,
    recorded_calls,
    collect_sorted_rows,
    session_settings,
    write_sources,
)

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_unpruned_matrix_limits_codegen_method_size_and_skips_null_counts(
    spark, tmp_path
):
    loans = [{"sk_id_bureau": loan_id, "sk_id_curr": 1} for loan_id in range(3)]
    applications = [{"sk_id_curr": key, "target": 0} for key in (1, 2)]
    sources = write_sources(
        tmp_path, {"application_train": applications, "bureau": loans}
    )
    with session_settings(spark, {METHOD_LIMIT: "65535"}), recorded_calls(
        matrix, "checkpointed"
    ) as checkpoint_calls:
        spark.conf.unset(METHOD_LIMIT)
        result = build_revised_matrix(read_tables(spark, sources, CURATED_TABLES))
        assert spark.conf.get(METHOD_LIMIT, None) is None
        [((joined_df,), _)] = checkpoint_calls
        assert joined_df.sparkSession.conf.get(METHOD_LIMIT) == "8000"
    assert "count(features" not in get_physical_plan(joined_df)
    assert result.rows.sparkSession is spark
    assert collect_sorted_rows(
        result.rows.selectExpr("sk_id_curr", result.feature("loans_count"))
    ) == [(1, 3.0), (2, None)]
