"""Test operator physical plans, including pre-checkpoint plans, and recovery from lost shuffle output."""

import pytest

import corpus_pipeline
from riskframe.llm import jobs
from riskframe.llm.frames import join_groups
from riskframe.operators.grouping import group_size
from riskframe.operators.joins import GROUP_SIZE
from tests.llm.support import assert_same_rows, make_documents, make_random_text
from tests.support import (
    data_dir,
    run_with_shuffle_loss,
    get_physical_plan,
    recorded_plans,
    session_settings,
)


@pytest.mark.parametrize(
    "job",
    [jobs.format_chats, jobs.mix_documents, jobs.dedup_lines],
    ids=lambda job: job.__name__,
)
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, job):
    with recorded_plans(spark) as plans:
        plans.append(get_physical_plan(job(spark, data_dir("sf0.001"))))
    assert len(plans) > 1
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if operator in "".join(plans)
    ]


def test_standalone_quality_job_does_not_shuffle_text(spark, as_on_a_cluster):
    plan = get_physical_plan(jobs.judge_quality(spark, data_dir("sf0.001")))
    assert all(
        "xxhash64(text" in line or "FileScan" in line
        for line in plan.splitlines()
        if "text#" in line
    )


def count_shuffle_bytes(node):
    """Return the total uncompressed bytes shuffled by an executed plan."""
    node_bytes = (
        node.longMetric("dataSize").value() if node.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        count_shuffle_bytes(node.children().apply(i))
        for i in range(node.children().size())
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", ["quality_rules", "line_dedup"])
def test_cleaning_stage_shuffles_each_text_once(spark, name):
    texts = [make_random_text(n, 2000) for n in range(20)]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cleaned_df = dict(corpus_pipeline.STAGES)[name](
            spark, make_documents(texts), ""
        )
        assert len(cleaned_df.collect()) == len(texts)
    assert (
        1
        <= count_shuffle_bytes(cleaned_df._jdf.queryExecution().executedPlan())
        / len("".join(texts).encode())
        < 1.2
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_join_key_stays_distributed_across_partitions(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = join_groups(
        skewed_df, group_size(skewed_df, ["key"], GROUP_SIZE), ["key"]
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.sum() == 30_000 and partition_sizes.max() < 3000


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "job",
    [jobs.pack_sequences, jobs.extract_pages, jobs.format_chats, jobs.dedup_lines],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_after_partial_shuffle_loss(spark, job):
    assert_same_rows(
        *run_with_shuffle_loss(spark, lambda: job(spark, data_dir("sf0.001")))
    )
