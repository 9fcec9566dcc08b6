"""Deterministic train/validation splits.

Rows are assigned by a seeded hash of their key. Unlike ``randomSplit``, the assignment does not depend on
row order or file layout, and is stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.scalar import equals, seeded_hash, uniform_draw
from riskframe.functions.sql import CUMULATIVE_FRAME, case_when, literal, over, quoted
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import group_size
from riskframe.operators.joins import broadcast_if_small

SPLIT_COLUMN = "split"
TRAIN, VALID = "train", "valid"
SPLIT_SEED = 42

MAX_CLASSES = 1000
_BUCKET_BITS = 12


def holdout_split(
    df: DataFrame, key: str, fraction: float = 0.2, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``split`` column without a shuffle: validation with probability ``fraction``, otherwise training."""
    return _add_split_column(
        df, f"{uniform_draw(quoted(key), seed)} < {_fraction_literal(fraction)}"
    )


def assign_folds(
    df: DataFrame, key: str, folds: int = 5, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a one-based ``fold`` column. With the same seed, fold 1 matches the holdout set of a ``1 / folds`` split."""
    return derive(df, {"fold": f"int({uniform_draw(quoted(key), seed)} * {folds}) + 1"})


def stratified_split(
    df: DataFrame, key: str, label: str, fraction: float = 0.3, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``split`` column assigning exactly ``fraction`` of each class to validation, rounded to the nearest row.

    Keys must be unique. Rows with the smallest hashes go to validation. Per-bucket counts identify the hash bucket
    containing each class's cutoff, and only that bucket is sorted. Rows with a null label go to training.
    """
    hashes = project(
        df, {"class": quoted(label), "draw": seeded_hash(quoted(key), seed)}
    )
    hashes = derive(hashes, {"bucket": f"shiftright(draw, {64 - _BUCKET_BITS})"})
    target_count = (
        f"round({_fraction_literal(fraction)} * sum(row_count) {over(['class'])})"
    )
    preceding_count = (
        f"sum(row_count) {over(['class'], ['bucket'], CUMULATIVE_FRAME)} - row_count"
    )
    buckets = derive(
        group_size(hashes, ["class", "bucket"]),
        {"wanted": f"{target_count} - ({preceding_count})"},
    )
    cutoff_buckets = broadcast_if_small(
        buckets.filter("wanted BETWEEN 1 AND row_count")
    )
    rank_expr = f"row_number() {over(['class', 'bucket'], ['draw'])}"
    ranked = derive(
        hashes.join(cutoff_buckets, ["class", "bucket"]), {"place": rank_expr}
    )
    cutoffs = (
        ranked.filter("place = wanted")
        .select("class", "draw")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(cutoffs) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    cutoff_expr = case_when(
        (equals(quoted(label), value), literal(max_hash)) for value, max_hash in cutoffs
    )
    return _add_split_column(df, f"{seeded_hash(quoted(key), seed)} <= {cutoff_expr}")


def split_side(df: DataFrame, side: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.filter(f"{SPLIT_COLUMN} = {literal(side)}")


def _add_split_column(df: DataFrame, validation_condition: str) -> DataFrame:
    return derive(
        df,
        {
            SPLIT_COLUMN: f"if({validation_condition}, {literal(VALID)}, {literal(TRAIN)})"
        },
    )


def _fraction_literal(fraction: float) -> str:
    if not 0 <= fraction <= 1:
        raise ValueError("the validation fraction lies from 0 to 1")
    return literal(float(fraction))
