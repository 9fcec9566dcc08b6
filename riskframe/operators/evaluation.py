"""ROC AUC: the probability that a positive row scores higher than a negative one, with ties counted as half."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskframe.functions.scalar import ratio
from riskframe.functions.sql import CUMULATIVE_FRAME, over, quoted
from riskframe.operators.cleaning import fill_constant
from riskframe.operators.columns import derive
from riskframe.operators.grouping import aggregate
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.ordering import SLICE, range_partition
from riskframe.operators.quantiles import sketch_quantiles

# Number of evenly spaced quantiles used to summarize each class. Including the sketch's own
# error, this keeps the approximate AUC within 0.0016 of the exact value.
QUANTILES_PER_CLASS = 1000


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group. AUC is null for single-class groups.

    Rows with a null score are excluded. Counts per score are pre-aggregated map-side, then range
    partitioned and sorted. Pairs within a partition are counted locally, and pairs across partitions
    are derived from the partition totals, so no task has to process an entire group.
    """
    counts_df = aggregate(
        df,
        [*by, score],
        {
            "positives": f"count_if({quoted(label)} = 1)",
            "negatives": f"count_if({quoted(label)} = 0)",
        },
    )
    totals = {
        "positives": "coalesce(sum(positives), 0)",
        "negatives": "coalesce(sum(negatives), 0)",
    }
    sorted_df = range_partition(counts_df, by, [score]).sortWithinPartitions(
        *map(quoted, [*by, score])
    )
    concordant_expr = "sum(positives * (so_far - negatives / 2)) - double(sum(positives)) * min(so_far - negatives)"
    partials_df = aggregate(
        _with_cumulative_negatives(sorted_df),
        [*by, SLICE],
        {**totals, "wins": concordant_expr},
    )
    preceding_negatives = (
        f"sum(negatives) {over(by, [SLICE], CUMULATIVE_FRAME)} - negatives"
    )
    combined_df = derive(
        partials_df, {"wins": f"wins + double(positives) * ({preceding_negatives})"}
    )
    return aggregate(
        combined_df,
        by,
        {
            **totals,
            "auc": ratio("sum(wins)", "double(sum(positives)) * sum(negatives)"),
        },
    )


def roc_auc_approx(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Approximate ``roc_auc`` with one quantile sketch per class, in a single scan and without shuffling scores."""
    midpoints = [(i + 0.5) / QUANTILES_PER_CLASS for i in range(QUANTILES_PER_CLASS)]
    sketches_df = sketch_quantiles(df, [*by, label], score, midpoints)
    points_df = sketches_df.selectExpr(
        *map(quoted, [*by, label]), "value_count", "explode_outer(quantiles) AS point"
    )
    count_exprs = {}
    for name, label_value in (("positives", 1), ("negatives", 0)):
        count_exprs[name] = f"count_if({quoted(label)} = {label_value})"
        count_exprs[f"all_{name}"] = (
            f"max(if({quoted(label)} = {label_value}, value_count, 0))"
        )
    ranked_df = derive(
        aggregate(points_df, [*by, "point"], count_exprs),
        {"wins": _concordant_pairs(by, "point")},
    )
    return aggregate(
        ranked_df,
        by,
        {
            "positives": "coalesce(max(all_positives), 0)",
            "negatives": "coalesce(max(all_negatives), 0)",
            "auc": ratio("sum(wins)", "sum(positives) * sum(negatives)"),
        },
    )


def class_outcomes(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and ROC AUC (``class_auc``) of 0/1 predictions for each group."""
    outcomes = {
        "true_positives": (1, 1),
        "false_negatives": (1, 0),
        "true_negatives": (0, 0),
        "false_positives": (0, 1),
    }
    count_exprs = {
        name: f"count_if({quoted(label)} = {actual} AND {quoted(prediction)} = {predicted})"
        for name, (actual, predicted) in outcomes.items()
    }
    sensitivity = ratio("true_positives", "true_positives + false_negatives")
    specificity = ratio("true_negatives", "true_negatives + false_positives")
    return derive(
        aggregate(df, by, count_exprs),
        {"class_auc": f"({sensitivity} + {specificity}) / 2"},
    )


def feature_aucs(matrix: FeatureMatrix, label: str, exact: bool = True) -> DataFrame:
    """Compute the univariate AUC of every feature in a single scan, using its values as scores."""
    auc_df = (roc_auc if exact else roc_auc_approx)(
        matrix.cells(), label, "value", ["position"]
    )
    return fill_constant(matrix.report(auc_df), 0, ["positives", "negatives"])


def _with_cumulative_negatives(counts_df: DataFrame) -> DataFrame:
    """Append the cumulative sum of negatives within each partition, avoiding the extra shuffle of a window."""

    def append_cumulative_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = pa.array([0])
        for batch in filter(len, batches):
            running_totals = pc.cumulative_sum(
                batch["negatives"], start=running_totals[-1]
            )
            yield batch.append_column("so_far", running_totals)

    return counts_df.mapInArrow(
        append_cumulative_sum, f"{counts_df.schema.toDDL()}, so_far bigint"
    )


def _concordant_pairs(partition_by: Sequence[str], score: str) -> str:
    """Build an expression counting pairs of a positive at this score and a lower-scored negative; ties count half."""
    return f"positives * (sum(negatives) {over(partition_by, [quoted(score)], CUMULATIVE_FRAME)} - negatives / 2)"
