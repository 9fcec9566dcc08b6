"""Class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from riskframe.functions.scalar import uniform_draw
from riskframe.functions.sql import quoted
from riskframe.operators.cleaning import filter_rows
from riskframe.operators.columns import derive, project
from riskframe.operators.joins import join_with_hot_keys
from riskframe.operators.matrix import FEATURES, FeatureMatrix
from riskframe.operators.neighbours import nearest_neighbours
from riskframe.operators.ordering import number_rows
from riskframe.operators.reshaping import union_by_name
from riskframe.session import run_concurrently
from riskframe.sources.storage import checkpointed

OVERSAMPLING_SEED = 12
SYNTHETIC = "synthetic"


def synthetic_rows(
    matrix: FeatureMatrix,
    key: str,
    label: str,
    k: int = 5,
    ratio: float = 1.0,
    seed: int = OVERSAMPLING_SEED,
    trees: int | None = None,
) -> FeatureMatrix:
    """Generate enough synthetic rows with label 1 to bring that class to ``ratio`` times the size of class 0.

    Each sample is interpolated, by a random fraction ``gap``, between a random minority row (``base_id``) and
    one of its ``k`` nearest minority neighbours (``neighbour_id``). Features must not contain nulls. Random
    draws are hashes of the sample index, so they do not depend on partitioning. ``trees`` is passed to
    ``nearest_neighbours``. The result is empty if there are fewer than two minority rows.
    """
    spark = matrix.rows.sparkSession
    negatives, positives = matrix.rows.selectExpr(
        *(f"count_if({quoted(label)} = {value})" for value in (0, 1))
    ).first()
    sample_count = max(round(ratio * negatives) - positives, 0) if positives > 1 else 0

    minority = checkpointed(
        project(
            filter_rows(matrix.rows, label, 1),
            {"base_id": quoted(key), FEATURES: FEATURES},
        )
    )
    base_ids, neighbours = run_concurrently(
        spark,
        lambda: number_rows(minority.select("base_id"), ["base_id"], name="base_no"),
        lambda: checkpointed(
            nearest_neighbours(
                FeatureMatrix(minority, matrix.names), "base_id", k, trees=trees
            )
        ),
    )
    # Duplicate points share the same neighbours, so the join on neighbour_id can be heavily skewed.
    neighbour_features = join_with_hot_keys(
        neighbours,
        minority.toDF("neighbour_id", "neighbour"),
        ["neighbour_id"],
        "inner",
    )
    pairs = neighbour_features.join(minority, "base_id").join(base_ids, "base_id")

    draws = project(
        spark.range(sample_count),
        {
            "base_no": f"bigint({uniform_draw('id, 1', seed)} * {positives}) + 1",
            "neighbour_no": f"int({uniform_draw('id, 2', seed)} * {min(k, positives - 1)}) + 1",
            "gap": uniform_draw("id, 3", seed),
        },
    )
    rows = project(
        draws.join(pairs, ["base_no", "neighbour_no"]),
        {
            label: "1",
            FEATURES: f"zip_with({FEATURES}, neighbour, (x, y) -> x + gap * (y - x))",
        },
        keep=["base_id", "neighbour_id", "gap"],
    )
    return FeatureMatrix(rows, matrix.names)


def oversample_smote(
    matrix: FeatureMatrix, key: str, label: str, **options
) -> FeatureMatrix:
    """Union the original rows with ``synthetic_rows``. New rows are flagged ``synthetic`` and have no key."""
    samples = synthetic_rows(matrix, key, label, **options)
    rows = union_by_name(
        [
            derive(matrix.rows, {SYNTHETIC: "FALSE"}),
            derive(samples.rows, {SYNTHETIC: "TRUE"}),
        ]
    )
    return FeatureMatrix(rows, matrix.names)
