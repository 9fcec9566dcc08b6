"""Readers for the lender's tables in a source directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import nans_to_null
from riskframe.operators.columns import rename_columns, require_columns
from riskframe.operators.reshaping import union_cohorts
from riskframe.session import map_concurrently
from riskframe.sources.csv_files import read_csv
from riskframe.sources.schemas import APPLICATION_TABLES, LABEL_COLUMN, SCHEMAS
from riskframe.sources.storage import exists, list_directory


def parquet_path(source_dir: str, table_name: str) -> str:
    """Return a source table's Parquet path, which may be a file or a directory."""
    return f"{source_dir.rstrip('/')}/{table_name}.parquet"


def csv_path(source_dir: str, table_name: str) -> str:
    """Return a source table's CSV path, which may be a file or a directory."""
    return f"{source_dir.rstrip('/')}/{table_name}.csv"


def resolve_case_insensitive_path(spark: SparkSession, path: str) -> str | None:
    """Return the path if it exists, otherwise a case-insensitive match in the same directory, or None."""
    if exists(spark, path):
        return path
    parent, _, name = path.rpartition("/")
    return next(
        (
            f"{parent}/{entry}"
            for entry in list_directory(spark, parent)
            if entry.lower() == name.lower()
        ),
        None,
    )


def resolve_table_path(spark: SparkSession, source_dir: str, table_name: str) -> str:
    """Return the path of ``<table_name>.parquet``, falling back to ``<table_name>.csv``. Matching ignores case."""
    parquet_candidate = parquet_path(source_dir, table_name)
    csv_candidate = csv_path(source_dir, table_name)
    path = resolve_case_insensitive_path(
        spark, parquet_candidate
    ) or resolve_case_insensitive_path(spark, csv_candidate)
    if path is None:
        raise FileNotFoundError(
            f"neither {parquet_candidate} nor {csv_candidate} exists"
        )
    return path


def is_parquet(path: str) -> bool:
    """Return whether a path from ``resolve_table_path`` is Parquet rather than CSV."""
    return path.lower().endswith(".parquet")


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read the table located by ``resolve_table_path``, converting NaN to null.

    Column names are lowercased, and an error is raised if a declared column is missing. Extra
    columns are allowed and are picked up by jobs that process every numeric column.
    """
    path = resolve_table_path(spark, source_dir, table_name)
    if is_parquet(path):
        df = nans_to_null(spark.read.parquet(path))
    else:
        df = read_csv(spark, path, SCHEMAS[table_name], open_schema=True)
    df = rename_columns(df, {column: column.lower() for column in df.columns})
    require_columns(df, SCHEMAS[table_name].names, table_name)
    return df


def read_tables(
    spark: SparkSession, source_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several tables, listing their files concurrently."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, source_dir, name), names
            ),
        )
    )


def union_applications(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the labelled and unlabelled applications from the loaded source tables."""
    return union_cohorts(
        tables["application_train"], tables["application_test"], LABEL_COLUMN
    )


def read_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all applications from a source directory. Unlabelled applications get the label 2."""
    return union_applications(read_tables(spark, source_dir, APPLICATION_TABLES))
