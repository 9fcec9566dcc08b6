"""Aggregate metrics collected during an existing action with Spark's Observation API."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from riskframe.functions.sql import alias_expressions
from riskframe.operators.columns import derive
from riskframe.operators.grouping import aggregate
from riskframe.sources.storage import create_lookup_table

# Holds the partition id on each partition's first row and null elsewhere. The lower 33 bits of
# monotonically_increasing_id() are the row index within the partition.
_PARTITION_COLUMN = "_partition"
_FIRST_ROW_PARTITION_ID_EXPR = (
    f"if(monotonically_increasing_id() % {2**33} = 0, spark_partition_id(), NULL)"
)


class ObservedMetrics:
    """Aggregates computed without an extra scan. Run an action that reads all of ``rows``, then call ``totals``."""

    def __init__(self, df: DataFrame, aggregates: Mapping[str, str]) -> None:
        self._scanned = aggregate(df, [], aggregates)
        self._seen = Observation()
        metrics = map(
            expr,
            alias_expressions(
                {**aggregates, _PARTITION_COLUMN: f"collect_list({_PARTITION_COLUMN})"}
            ),
        )
        self.rows = (
            derive(df, {_PARTITION_COLUMN: _FIRST_ROW_PARTITION_ID_EXPR})
            .observe(self._seen, *metrics)
            .drop(_PARTITION_COLUMN)
        )

    def totals(self) -> DataFrame:
        """Return the aggregates as a single row. Blocks until the first action on ``rows`` completes.

        Spark double-counts a partition when it reruns a lost task, and reports no metrics for a branch
        pruned from the plan. Both cases fall back to a separate scan, so the totals are always exact.
        """
        # PySpark cannot convert the empty metrics row of a pruned branch.
        metrics = self._seen.get if self._seen._jo.getRow().length() else {}
        partition_ids = metrics.pop(_PARTITION_COLUMN, None)
        if partition_ids is None or len(set(partition_ids)) < len(partition_ids):
            return self._scanned
        return create_lookup_table(
            self.rows.sparkSession, [list(metrics.values())], self._scanned.schema
        )
