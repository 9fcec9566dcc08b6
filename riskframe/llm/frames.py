"""Shared helpers for the corpus operators: per-text and per-group Arrow transforms, and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.sql import literal, quoted
from riskframe.llm.kernels.arrays import (
    split_batch_by_size,
    small_batches,
    whole_groups,
)
from riskframe.operators.columns import project
from riskframe.operators.joins import GROUP_SIZE, MAX_HOT_KEYS, join_with_hot_keys

WORD = r"[^\x20\x09-\x0D]+"
WORD_COUNT = f"bigint(coalesce(regexp_count(text, {literal(WORD)}), 0))"

# Composite key that distinguishes documents with duplicate ids. Null ids sort last.
DOCUMENT_KEY = {
    "id_key": f"coalesce(bigint(doc_id), {2**63 - 1})",
    "text_key": "xxhash64(text)",
}

TEXT_BATCH_BYTES = 2 * 2**20
HOT_GROUP_ROWS = 256


def flat_map_texts(
    df: DataFrame,
    keep: Mapping[str, str],
    kernel: Callable[[pa.Array], tuple],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Map each text to zero or more rows, each prefixed with the ``keep`` expressions from its source row.

    The kernel receives whole texts in batches of a few megabytes, with nulls replaced by empty strings.
    It returns the source text index of each output row, and the columns of ``schema``.
    """
    input_df = project(df, {**keep, "_text": f"make_valid_utf8(coalesce({text}, ''))"})

    def rebatch_by_text_size(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from split_batch_by_size(
                batch, pc.binary_length(batch["_text"]).to_numpy(), TEXT_BATCH_BYTES
            )

    def apply_with_passthrough(batch: pa.RecordBatch) -> list:
        row_indices, columns = kernel(batch["_text"])
        return [*(column.take(row_indices) for column in batch.columns[:-1]), *columns]

    return _map_rebatched(
        input_df,
        rebatch_by_text_size,
        apply_with_passthrough,
        f"{input_df.drop('_text').schema.toDDL()}, {schema}",
    )


def map_texts(
    df: DataFrame,
    keep: Mapping[str, str],
    kernel: Callable[[pa.Array], list],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Map each text to exactly one row. Like ``flat_map_texts``, but the kernel returns only the columns."""
    return flat_map_texts(
        df, keep, lambda texts: (np.arange(len(texts)), kernel(texts)), schema, text
    )


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply the kernel to record batches of at most a few megabytes and return its output columns."""
    return _map_rebatched(df, small_batches, kernel, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Callable[[pa.RecordBatch], list],
    schema: str,
) -> DataFrame:
    """Apply the kernel to sorted batches of complete groups. Keys must be integers and group sizes bounded."""
    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return _map_rebatched(partitioned, partial(whole_groups, keys=keys), kernel, schema)


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a checkpointed table with one narrow row per key and that key's row count in ``GROUP_SIZE``.

    At most ``MAX_HOT_KEYS`` groups are broadcast: all of them if they fit that limit, otherwise the largest.
    Only rows in the remaining groups are shuffled.
    """
    keys = list(keys)
    largest_groups = (
        groups.select(*keys, GROUP_SIZE)
        .orderBy(desc(GROUP_SIZE))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    if len(largest_groups) <= MAX_HOT_KEYS:
        return df.join(broadcast(groups), keys, how)
    return join_with_hot_keys(
        df,
        groups,
        keys,
        how,
        [row[:-1] for row in largest_groups[:-1] if row[-1] > HOT_GROUP_ROWS],
    )


def annotate(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    columns: Mapping[str, str],
    inputs: Mapping[str, str] | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Left-join a lookup table with one row per key, then add or replace ``columns`` on ``df``.

    ``on`` derives the join keys from each row, and ``inputs`` any additional values. Expressions in ``columns``
    reference these and the lookup columns by name, and the input row through the ``doc`` struct, which avoids
    column name collisions. Set ``grouped`` when many rows share a key, to join with ``join_groups``.
    """
    nested = project(df, {**on, **(inputs or {}), "doc": "struct(*)"})
    joined = (
        join_groups(nested, lookup_df, list(on), "left")
        if grouped
        else nested.join(lookup_df, list(on), "left")
    )
    original_columns = {
        name.lower() if name.lower() in columns else name: f"doc.{quoted(name)}"
        for name in df.columns
    }
    return project(joined, original_columns | dict(columns))


def let_binding(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated only once, even when used inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def remove_lines(text: str, line_numbers: str) -> str:
    """Remove the lines at the 0-based ``line_numbers``. A null array leaves the text unchanged."""
    remaining_lines = f"transform(array_except(sequence(0, size(all_lines) - 1), {line_numbers}), n -> all_lines[n])"
    filtered_text = let_binding(
        "all_lines", rf"split({text}, '\n')", rf"array_join({remaining_lines}, '\n')"
    )
    return f"if({line_numbers} IS NULL, {text}, {filtered_text})"


def _map_rebatched(
    df: DataFrame,
    rebatch: Callable,
    kernel: Callable[[pa.RecordBatch], list],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.record_batch(kernel(batch), schema=arrow_schema)
        # Release Arrow memory, as the Python worker may sit idle during stages that need all executor memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_kernel, schema)
