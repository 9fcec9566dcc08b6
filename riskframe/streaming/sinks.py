"""Fault-tolerant sinks for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.session import (
    SHUFFLE_PARTITIONS_KEY,
    bind_to_isolated_session,
    get_stream_shuffle_partitions,
)
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.storage import OutputFolder, exists, create_lookup_table

# State grows with the number of loans, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(NamedTuple):
    """An output table and the streaming query that updates it."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def stream_writer(
    df: DataFrame, output: OutputFolder, name: str, every: str | None = None
) -> DataStreamWriter:
    """Build a checkpointed stream writer with trigger interval ``every``, or an ``availableNow`` trigger if omitted."""
    spark = df.sparkSession
    defaults = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    writer = bind_to_isolated_session(
        df,
        defaults | {SHUFFLE_PARTITIONS_KEY: str(get_stream_shuffle_partitions(spark))},
    ).writeStream
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", output.path(f"checkpoints/{name}"))


def append_stream(
    df: DataFrame,
    output: OutputFolder,
    name: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> LiveTable:
    """Append a stream to the Parquet table ``name``. Spark's file sink commits each row exactly once."""
    query = (
        stream_writer(df, output, name, every)
        .partitionBy(*partition_by)
        .start(output.path(name), "parquet")
    )
    return LiveTable(
        query, lambda: output.spark.read.schema(df.schema).parquet(output.path(name))
    )


def append_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: OutputFolder,
    name: str,
    every: str | None = None,
) -> LiveTable:
    """Transform each micro-batch and write it idempotently to its own partition of the Parquet table ``name``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"{name}/batch={batch_id}"
        if not exists(output.spark, output.path(f"{partition}/_SUCCESS")):
            output.write(partition, transform(batch_df))

    def read_output() -> DataFrame:
        if not exists(output.spark, output.path(name)):
            return transform(create_lookup_table(output.spark, [], df.schema))
        return output.spark.read.parquet(output.path(name)).drop("batch")

    return LiveTable(
        stream_writer(df, output, name, every).foreachBatch(write_batch).start(),
        read_output,
    )


def upsert_stream(
    df: DataFrame,
    keys: Sequence[str],
    output: OutputFolder,
    name: str,
    every: str | None = None,
) -> LiveTable:
    """Upsert a streaming aggregate into the keyed table ``name``, writing only the rows each micro-batch changes."""
    table = KeyedTable(output.spark, output.path(name), keys)
    writer = stream_writer(df, output, name, every).outputMode("update")
    return LiveTable(
        writer.foreachBatch(partial(upsert_batch, table)).start(), table.read
    )


def upsert_batch(table: KeyedTable, changes: DataFrame, batch_id: int) -> str:
    """Idempotently upsert a micro-batch of changed rows and return its change ID."""
    change_id = f"batch-{batch_id}"
    if not table.upsert(changes, change_id):
        # This batch was committed before a restart, but it must still be evaluated to advance the state store.
        changes.write.format("noop").mode("append").save()
    return change_id
