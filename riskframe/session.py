"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SOURCE_BYTES_PER_PARTITION = 128 * 2**20
MAX_SHUFFLE_PARTITIONS = 100_000

# The JVM does not JIT-compile methods over 8000 bytes, so Spark should split generated code above that size.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **CODEGEN_SETTINGS,
    # A single matrix job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Isolation gives each cloned session its own class loader, so every stream would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_stream_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for a new stream.

    Uses the configured value if set, otherwise one per core, with Spark's default as the minimum on a cluster.
    Each partition commits its own state store in every micro-batch, so extra partitions add overhead.
    """
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is not None:
        return num_partitions
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores if is_local(spark) else max(num_cores, num_partitions)


def configure_shuffle_partitions(spark: SparkSession, source_bytes: int) -> None:
    """Set the shuffle partition count from the input size, with at least one per core, unless already configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        num_partitions = max(
            source_bytes // SOURCE_BYTES_PER_PARTITION,
            spark.sparkContext.defaultParallelism,
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY, min(num_partitions, MAX_SHUFFLE_PARTITIONS)
        )


def bind_to_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a cloned session with extra SQL settings that do not affect other jobs."""
    spark = df.sparkSession
    return bind_to_session(
        df,
        SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
        ),
    )


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a batch or streaming DataFrame to another session in the same application."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.queryExecution().analyzed()),
        spark,
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so that their stages share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def map_values_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Mapping[str, Item]
) -> dict[str, Result]:
    """Apply ``map_concurrently`` to a mapping's values, preserving its keys."""
    return dict(zip(items, map_concurrently(spark, action, items.values())))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
