"""Streaming sources for the lender's tables."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literals
from riskframe.operators.cleaning import nans_to_null
from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.storage import (
    OutputFolder,
    exists,
    get_file_sizes,
    is_directory,
    read_text,
    write_text,
)
from riskframe.sources.tables import is_parquet, read_table, resolve_table_path

REPLAY_BATCHES = 3


def watch_folder(
    spark: SparkSession,
    directory: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nans_to_null(reader.parquet(directory))


def replay_table(
    source_dir: str, name: str, output: OutputFolder, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of up to ``num_batches`` micro-batches.

    A Parquet directory is streamed in place, regardless of its file count. Single files and CSV sources
    cannot be, so their rows are staged in the output directory first. A resumed query must use its
    original source, and processes each newly added file exactly once.
    """
    spark = output.spark
    source_path = resolve_table_path(spark, source_dir, name)
    source_df = read_table(spark, source_dir, name)
    in_place = is_parquet(source_path) and is_directory(spark, source_path)
    marker_path = output.path(f"checkpoints/{name}.source")
    input_dir = source_path if in_place else f"replay/{name}"
    if not exists(spark, marker_path):
        write_text(spark, marker_path, input_dir)
    elif read_text(spark, marker_path) != input_dir:
        raise ValueError(
            f"the stream in {output.root} began with another source than {source_path}"
        )
    if in_place:
        return watch_folder(
            spark,
            source_path,
            name,
            math.ceil(len(source_df.inputFiles()) / num_batches),
        )
    num_files = _copy_new_files(source_df, source_path, input_dir, output, num_batches)
    return watch_folder(
        spark, output.path(f"{input_dir}/*"), name, math.ceil(num_files / num_batches)
    )


def _copy_new_files(
    df: DataFrame,
    source_path: str,
    staging_dir: str,
    output: OutputFolder,
    num_batches: int,
) -> int:
    """Copy rows from unstaged source files into the next staging subdirectory, and return its file count.

    The manifest is written last, so an incomplete copy is retried before any query reads it.
    """
    spark, staged_files, load_id = output.spark, {}, 0
    while exists(
        spark, manifest_path := output.path(f"{staging_dir}/{load_id}/_sources.json")
    ):
        staged_files |= json.loads(read_text(spark, manifest_path))
        load_id += 1
    source_files = get_file_sizes(spark, source_path)
    if changed_paths := [
        path for path, size in staged_files.items() if source_files.get(path) != size
    ]:
        raise ValueError(
            f"{changed_paths[0]} was changed or removed after it was streamed; a source may only gain files"
        )

    new_files = {
        path: size for path, size in source_files.items() if path not in staged_files
    }
    if load_id and not new_files:
        return 0
    new_df = (
        df.filter(f"_metadata.file_path IN ({literals(new_files)})")
        if staged_files
        else df
    )
    num_files = max(num_batches, new_df.rdd.getNumPartitions())
    output.write(f"{staging_dir}/{load_id}", new_df.repartition(num_files))
    write_text(spark, manifest_path, json.dumps(new_files))
    return num_files
