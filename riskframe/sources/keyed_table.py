"""A Parquet table that supports upserts, and key lookups that use predicate pushdown."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literals, over, quoted
from riskframe.operators.grouping import distinct_keys
from riskframe.operators.joins import join_with_hot_keys
from riskframe.sources.storage import exists, get_directory_size, read_text, write_text

MAX_PUSHDOWN_KEYS = 4096
MAX_ROWS_PER_PAGE = 2000

_VERSION = "_version"
_CHANGE_ID_PATTERN = re.compile(r"[A-Za-z0-9_-]+")


def write_clustered(
    df: DataFrame, path: str, keys: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Write Parquet files sorted by key with small pages, so that a lookup can skip nearly all pages."""
    sorted_df = df.sortWithinPartitions(*map(quoted, keys))
    sorted_df.write.option("parquet.page.row.count.limit", MAX_ROWS_PER_PAGE).parquet(
        path, mode=mode
    )


def with_keys_of(stored_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key appears in the batch.

    Up to ``MAX_PUSHDOWN_KEYS`` keys are pushed down as a scan filter. Larger key sets use an equivalent join.
    """
    keys_df = distinct_keys(batch_df, [key])
    key_values = [value for (value,) in keys_df.limit(MAX_PUSHDOWN_KEYS + 1).collect()]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return join_with_hot_keys(stored_df, keys_df, [key], "inner")
    return stored_df.filter(
        f"{quoted(key)} IN ({literals(key_values)})" if key_values else "FALSE"
    )


class _Manifest(NamedTuple):
    """Metadata for one table version: its change ID and the size in bytes of each folder, oldest first."""

    version: int
    change_id: str
    folders: dict[str, int]


class KeyedTable:
    """A merge-on-read table with one current row per key, where newer folders take precedence.

    An upsert writes the changed rows to a new folder, then commits a manifest of the active folders.
    An interrupted write therefore leaves either the old version or the new one, and no directory listing
    is needed. At ``max_folders``, an upsert compacts the newer folders but skips an older one that is larger
    than all of them combined, so a large table is not rewritten for small changes. Nothing is deleted: folders
    not referenced by the latest manifest may be expired. Only one writer is supported at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_folders: int = 16
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.max_folders = max_folders

    def last_change(self) -> str | None:
        """Return the ID of the latest committed change, or ``None`` if there is none."""
        manifest = self._newest_manifest()
        return manifest and manifest.change_id

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change has been committed."""
        return self._manifest_of(change_id) is not None

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest row per key. ``key_filter`` runs before versions are merged to reduce the data scanned."""
        manifest = self._newest_manifest()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        df = self._open(list(manifest.folders))
        df = df if key_filter is None else key_filter(df)
        return (df if len(manifest.folders) == 1 else self._newest_rows(df)).drop(
            _VERSION
        )

    def changed_by(self, change_id: str) -> DataFrame:
        """Return the rows upserted by the given change."""
        version, _, folders = self._manifest_of(change_id)
        return (
            self._open(list(folders)[-1:])
            .filter(f"{_VERSION} = {version}")
            .drop(_VERSION)
        )

    def upsert(self, changes_df: DataFrame, change_id: str) -> bool:
        """Insert or replace one row per key. Return ``False`` without writing if the change was already applied."""
        if self.has_applied(change_id):
            return False
        manifest = self._newest_manifest() or _Manifest(0, "", {})
        version = manifest.version + 1
        folders_to_compact = self._folders_to_merge(manifest.folders)
        df = changes_df.selectExpr("*", f"{version}L AS {_VERSION}")
        if folders_to_compact:
            df = self._newest_rows(df.unionByName(self._open(folders_to_compact)))
        folder = f"{version:010d}.{uuid.uuid4().hex[:8]}"
        write_clustered(df, f"{self.path}/{folder}", self.keys)

        active_folders = {
            name: size
            for name, size in manifest.folders.items()
            if name not in folders_to_compact
        }
        active_folders[folder] = get_directory_size(self.spark, f"{self.path}/{folder}")
        self._write(f"_changes/{change_id}", version)
        self._write(
            f"_manifests/{version}",
            _Manifest(version, change_id, active_folders)._asdict(),
        )
        return True

    def _folders_to_merge(self, folders: dict[str, int]) -> list[str]:
        if len(folders) < self.max_folders:
            return []
        sizes, num_skipped = list(folders.values()), 0
        while num_skipped < self.max_folders // 2 and sizes[num_skipped] > sum(
            sizes[num_skipped + 1 :]
        ):
            num_skipped += 1
        return list(folders)[num_skipped:]

    def _newest_manifest(self) -> _Manifest | None:
        """Find the latest complete manifest by binary search, since versions are consecutive from 1.

        Falls back to the previous version if an interrupted write left the last manifest truncated.
        """

        def is_missing(version: int) -> bool:
            return not exists(self.spark, f"{self.path}/_manifests/{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._manifest(latest_version) or self._manifest(latest_version - 1)

    def _manifest_of(self, change_id: str) -> _Manifest | None:
        if not _CHANGE_ID_PATTERN.fullmatch(change_id):
            raise ValueError(
                f"a change id holds only letters, digits, - and _, unlike {change_id!r}"
            )
        version = self._read(f"_changes/{change_id}")
        manifest = version and self._manifest(version)
        return manifest if manifest and manifest.change_id == change_id else None

    def _manifest(self, version: int) -> _Manifest | None:
        fields = self._read(f"_manifests/{version}")
        return fields and _Manifest(**fields)

    def _write(self, name: str, value: object) -> None:
        write_text(self.spark, f"{self.path}/{name}.json", json.dumps(value) + "\n")

    def _read(self, name: str) -> dict | int | None:
        """Read JSON written by ``_write``. Return ``None`` if the file is missing or truncated (no trailing newline)."""
        path = f"{self.path}/{name}.json"
        text = read_text(self.spark, path) if exists(self.spark, path) else ""
        return json.loads(text) if text.endswith("\n") else None

    def _open(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        row_number_expr = (
            f"row_number() {over(self.keys, [f'{_VERSION} DESC'])} AS _age"
        )
        return df.selectExpr("*", row_number_expr).filter("_age = 1").drop("_age")
