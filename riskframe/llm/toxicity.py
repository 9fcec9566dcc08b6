"""Score document toxicity using ordinal regression on word features."""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, lit, xxhash64

from riskframe.functions.sql import case_when, literal
from riskframe.llm.frames import map_batches, map_texts
from riskframe.llm.kernels.ordinal import (
    FEATURES_SCHEMA,
    SeverityModel,
    chosen_entries,
    word_features,
)
from riskframe.llm.ordinal_fit import fit_cumulative_link
from riskframe.operators.columns import project
from riskframe.operators.grouping import aggregate
from riskframe.sources.storage import checkpointed, read_text, write_text


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    max_documents: int = 50_000,
    max_features: int = 2048,
    l1: float = 0.5,
    l2: float = 0.05,
    seed: int = 42,
) -> SeverityModel:
    """Fit the model on documents labelled in ``grades`` with an integer ``grade``, where 0 means clean.

    Training uses at most ``max_documents`` documents, sampled by a seeded hash of ``doc_id``. Spark counts
    all of their words and selects the ``max_features`` most strongly associated with a grade above 0; only
    those columns are collected. Texts are deduplicated, and an id or text with several grades takes the
    highest. Null ids, texts and grades are ignored. With no labelled texts, the model always predicts clean.
    """
    labels = aggregate(
        grades.filter("grade IS NOT NULL"), ["doc_id"], {"grade": "int(max(grade))"}
    )
    sample = labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_documents
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    texts = aggregate(texts, ["text"], {"grade": "max(grade)"})
    examples = checkpointed(
        map_texts(
            texts,
            {"text_key": "xxhash64(text)", "grade": "grade"},
            word_features,
            FEATURES_SCHEMA,
        )
    )
    toxic_rate = examples.selectExpr("avg(int(grade > 0))").first()[0]
    if toxic_rate is None:
        return SeverityModel()

    features = _select_top_features(examples, toxic_rate, max_features)
    schema = "text_key long, grade int, columns array<int>, values array<float>"
    matrix = map_batches(
        examples, partial(chosen_entries, np.array(features, np.int32)), schema
    ).toArrow()
    # Sort the rows so that the fit is exactly reproducible.
    matrix = matrix.sort_by("text_key")
    columns = matrix["columns"].combine_chunks()
    values = matrix["values"].combine_chunks()
    entries = tuple(
        array.to_numpy()
        for array in (
            pc.list_parent_indices(columns),
            columns.flatten(),
            values.flatten(),
        )
    )
    unique_grades, levels = np.unique(matrix["grade"].to_numpy(), return_inverse=True)
    weights, thresholds = fit_cumulative_link(entries, levels, len(features), l1, l2)
    nonzero_indices = np.flatnonzero(weights)
    model_arrays = (
        np.array(features, int)[nonzero_indices],
        weights[nonzero_indices],
        unique_grades,
        thresholds,
    )
    return SeverityModel(*(tuple(array.tolist()) for array in model_arrays))


def predict_severity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.25
) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``toxic_probability``, ``expected_severity`` and the median ``grade`` per row.

    A document is toxic if the probability of a grade above 0 exceeds ``threshold``. The default assumes a
    false negative costs as much as three false positives. Each row is scored independently on its full text,
    without a shuffle. A null or empty text has no features and gets the model's base rates.
    """
    scored = map_texts(
        docs, {"doc_id": "doc_id"}, model.probabilities, "p array<double>"
    )

    def probability_above(cutoff: int) -> str:
        return " + ".join(
            [
                "0D",
                *(
                    f"p[{level}]"
                    for level, grade in enumerate(model.grades)
                    if grade > cutoff
                ),
            ]
        )

    output_columns = {
        "toxic": f"{probability_above(0)} > {threshold}",
        "toxic_probability": probability_above(0),
        "expected_severity": " + ".join(
            f"{grade} * p[{level}]" for level, grade in enumerate(model.grades)
        ),
        "grade": case_when(
            (f"{probability_above(grade)} <= 0.5", str(grade)) for grade in model.grades
        ),
    }
    return project(scored, output_columns, ["doc_id"])


def save_model(spark: SparkSession, model: SeverityModel, path: str) -> None:
    """Write the model to a single JSON file."""
    write_text(spark, path, json.dumps(asdict(model)))


def load_model(spark: SparkSession, path: str) -> SeverityModel:
    """Load a model written by ``save_model``."""
    return SeverityModel(
        **{
            name: tuple(values)
            for name, values in json.loads(read_text(spark, path)).items()
        }
    )


def _select_top_features(
    examples: DataFrame, toxic_rate: float, max_features: int
) -> list[int]:
    """Return the sorted hashes of the words whose toxic rate exceeds the base rate by the most standard errors."""
    excess_expr = (
        f"(count_if(grade > 0) - count(*) * {literal(toxic_rate)}) / sqrt(count(*))"
    )
    words = examples.selectExpr("grade", "explode(features) AS feature")
    words = aggregate(
        words, ["feature"], {"excess": excess_expr, "documents": "count(*)"}
    )
    top_features = (
        words.filter("documents > 1 AND excess > 0")
        .orderBy(desc("excess"), "feature")
        .limit(max_features)
    )
    return sorted(row.feature for row in top_features.collect())
