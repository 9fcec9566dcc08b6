"""Quality rules: remove per-host boilerplate lines and reject documents with too little content left."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.llm.frames import (
    DOCUMENT_KEY,
    annotate,
    join_groups,
    map_texts,
    remove_lines,
)
from riskframe.llm.kernels.measures import COUNT_COLUMNS, MEASURES_SCHEMA, measure_texts
from riskframe.operators.grouping import aggregate
from riskframe.operators.joins import GROUP_SIZE
from riskframe.sources.storage import checkpointed


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than ``max_documents`` of its host's documents.
    Single words recur by chance on a large host, so a line with fewer than two words, ignoring punctuation,
    must also appear in more than ``max_share`` of those documents.

    A document must have at least ``min_words`` before and after removal. At most ``max_lost_percent`` of
    its words may be removed, and at most ``max_repeat_percent`` may be part of repeated word trigrams.
    """

    max_documents: int = 4
    max_share: float = 0.005
    min_words: int = 50
    max_lost_percent: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return every row with frequent lines removed from ``text``, metrics for the original text, and a ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_repeat_words``. ``base_failed`` flags a text that is too short or repetitive before
    removal, and ``depleted`` one that lost too many words; see ``n_removed_lines`` and ``n_removed_words``.

    Line matching ignores case, punctuation, whitespace and numeric values. Identical texts, including
    duplicate rows, count as one document, so copying a text does not make its lines boilerplate. ``host`` is
    a SQL expression, and null is treated as a regular host. A null text stays null, has no words and fails.
    """
    keys = {**DOCUMENT_KEY, "host_key": f"xxhash64({host})"}
    metrics = checkpointed(map_texts(docs, keys, measure_texts, MEASURES_SCHEMA))
    lines = metrics.selectExpr(*keys, "inline(lines)")
    removed_lines = join_groups(
        lines, _find_frequent_lines(metrics, lines, rules), ["host_key", "line"]
    )
    removed_lines = aggregate(
        removed_lines, list(keys), {"removed": "collect_set(struct(line_no, words))"}
    )
    annotations = (
        metrics.groupBy(*keys)
        .max(*COUNT_COLUMNS)
        .toDF(*keys, *COUNT_COLUMNS)
        .join(removed_lines, list(keys), "left")
    )

    n_removed_words = (
        "coalesce(aggregate(removed, 0L, (total, line) -> total + line.words), 0L)"
    )
    base_failed = f"(n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words)"
    depleted = f"(lost > 0 AND (n_words - lost < {rules.min_words} OR 100 * lost > {rules.max_lost_percent} * n_words))"
    output_columns = {
        "text": remove_lines("doc.text", "removed.line_no"),
        **{name: name for name in COUNT_COLUMNS},
        "base_failed": base_failed,
        "kept": f"NOT {base_failed} AND NOT {depleted}",
        "depleted": depleted,
        "n_removed_lines": "bigint(coalesce(array_size(removed), 0))",
        "n_removed_words": "lost",
    }
    return annotate(
        docs,
        annotations.selectExpr("*", f"{n_removed_words} AS lost"),
        keys,
        output_columns,
    )


def _find_frequent_lines(
    metrics: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    count_exprs = {"documents": "count(DISTINCT text_key)", GROUP_SIZE: "count(*)"}
    host_counts = checkpointed(
        aggregate(metrics, ["host_key"], count_exprs).withColumnRenamed(
            "documents", "host_documents"
        )
    )
    candidates = aggregate(
        lines, ["host_key", "line", "is_phrase"], count_exprs
    ).filter(f"documents > {rules.max_documents}")
    candidates = join_groups(
        candidates.withColumnRenamed(GROUP_SIZE, "uses"), host_counts, ["host_key"]
    )
    frequent_lines = candidates.filter(
        f"is_phrase OR documents > {rules.max_share} * host_documents"
    )
    return checkpointed(
        frequent_lines.selectExpr("host_key", "line", f"uses AS {GROUP_SIZE}")
    )
