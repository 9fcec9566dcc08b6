"""Test helpers for comparing Spark results with DuckDB and building small source directories."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.storage import create_lookup_table

# Disable partition coalescing and automatic broadcast joins so small inputs follow the same execution paths as large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def data_dir(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each source table registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"{field.name} is null in different rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"{field.name} differs"


def write_sources(source_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, source_dir / f"{name}.parquet")
    return str(source_dir)


def create_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame in the active Spark session."""
    return create_lookup_table(SparkSession.active(), rows, schema)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    pair_signs = np.sign(scores[labels == 1, None] - scores[labels == 0])
    return (pair_signs.mean() + 1) / 2 if pair_signs.size else None


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_scanned(df: DataFrame) -> int:
    """Execute the query and return the number of rows decoded by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).longMetric("numOutputRows").value()
        for i in range(leaves.size())
    )


def count_rows_read(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run a job to completion and return the number of rows read from files across all of its actions."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job().collect()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recorded_calls(module: object, name: str) -> Iterator[list[tuple[tuple, object]]]:
    """Patch a module-level function to record the positional arguments and return value of each call."""
    original_func, calls = getattr(module, name), []

    def spy(*args, **kwargs):
        result = original_func(*args, **kwargs)
        calls.append((args, result))
        return result

    with mock.patch.object(module, name, spy):
        yield calls


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan before each checkpoint, since checkpointing truncates the result's lineage."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with mock.patch.object(df_class, "checkpoint", checkpoint_spy):
        yield plans


def run_with_shuffle_loss(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[pa.Table, pa.Table]:
    """Return the result before and after removing half of each shuffle's map outputs to simulate executor loss."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = jvm_sc.env().mapOutputTracker()
    shuffle_server_id = jvm_sc.env().blockManager().shuffleServerId()
    first_shuffle_id = jvm_sc.newShuffleId()
    result_df = build_df()
    baseline = result_df.toArrow()

    shuffle_ids = range(first_shuffle_id, jvm_sc.newShuffleId())
    for status in map(tracker.shuffleStatuses().get, shuffle_ids):
        if status.isDefined():
            for partition in range(0, status.get().numAvailableMapOutputs(), 2):
                status.get().removeMapOutput(partition, shuffle_server_id)
    remaining_outputs = {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in shuffle_ids
    }

    recovered = result_df.toArrow()
    assert any(
        tracker.getNumAvailableOutputs(shuffle_id) > count
        for shuffle_id, count in remaining_outputs.items()
    )
    return baseline, recovered
