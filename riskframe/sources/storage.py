"""Shared storage utilities: checkpoints, output directories and lookup tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.session import is_local, map_concurrently


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that folder would be
    private to one machine, so there the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of fitted values, such as column names or bin edges, inlined in the query plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists, on any file system that Spark can read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def get_directory_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each data file at or under the path, keyed by ``_metadata.file_path``."""
    files_df = spark.read.format("binaryFile").load(path)
    return dict(files_df.select("_metadata.file_path", "length").collect())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker file or model settings."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by ``write_text``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OutputFolder:
    """The root directory for a job's named outputs.

    Writing to the same name again overwrites only that output. Existing files and directories that
    are not job outputs are never overwritten. If ``root`` is omitted, a new subdirectory of the
    shared directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            root.rstrip("/")
            if root
            else f"{get_shared_dir(spark)}/riskframe-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def claim(self, name: str) -> str:
        """Reserve an output path with a marker file and return it. Raise if the path exists without a marker."""
        marker_path = self.path(f"_results/{name}.claimed")
        if not exists(self.spark, marker_path):
            if exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} exists and is no result of an earlier run"
                )
            write_text(self.spark, marker_path, "")
        return self.path(name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        df.write.parquet(
            self.claim(name), mode="overwrite", partitionBy=list(partition_by) or None
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda item: self.write(*item), tables.items()
                ),
            )
        )
