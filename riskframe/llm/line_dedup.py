"""Deduplication of runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every window with enough lines or words to count as a run, the line with the smallest hash is selected as a
fingerprint. Identical windows select the same line, so a repeated run always shares a fingerprint with its first
occurrence, even though only a subset of lines is shuffled. Each fingerprint stores the hashes and word counts of
the surrounding lines in its windows. A match is extended over that context, and the run's subsequent
fingerprints cover the rest, so no stage has to compare two full documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.sql import case_when, literal
from riskframe.llm.frames import (
    DOCUMENT_KEY,
    WORD,
    annotate,
    let_binding,
    join_groups,
    remove_lines,
)
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import aggregate
from riskframe.operators.joins import GROUP_SIZE
from riskframe.sources.storage import checkpointed

_POSITION = "struct(id_key, text_key, line_no)"
_EDGE_SPACE = literal(" \t\v\f\r")


def remove_repeated_runs(
    docs: DataFrame, run_lines: int = 3, passage_words: int | None = 50
) -> DataFrame:
    """Remove repeated runs from ``text`` and add ``removed_lines`` (zero-based) and ``emptied``, keeping all rows.

    See ``find_repeated_spans`` for what is removed. ``emptied`` flags a text that had words and has none
    left. Null texts and texts without a repeated run are unchanged.
    """
    spans = find_repeated_spans(docs, run_lines, passage_words)
    line_numbers = "sort_array(array_distinct(flatten(collect_set(sequence(first_line, last_line)))))"
    removed_lines = aggregate(spans, list(DOCUMENT_KEY), {"removed": line_numbers})
    columns = {
        "text": remove_lines("doc.text", "removed"),
        "removed_lines": "coalesce(removed, array())",
        "emptied": "removed IS NOT NULL",
    }
    return derive(
        annotate(docs, removed_lines, DOCUMENT_KEY, columns),
        {"emptied": r"emptied AND NOT text RLIKE '\\S'"},
    )


def find_repeated_spans(
    docs: DataFrame, run_lines: int = 3, passage_words: int | None = 50
) -> DataFrame:
    """Return per-document spans (``first_line`` to ``last_line``) that together cover exactly the repeated runs.

    A run is at least ``run_lines`` lines, or fewer lines with more than ``passage_words`` words in total. It is
    repeated if it also starts earlier in the same document, or anywhere in a document with a smaller
    ``doc_id``. Lines are trimmed before comparison, and blank lines are skipped. Null ids sort last.
    Different texts with the same id are ordered deterministically, and duplicate rows count as one document.
    """
    if run_lines < 1:
        raise ValueError("a run needs at least one line")
    radius = run_lines - 1
    fingerprints = checkpointed(_compute_fingerprints(docs, radius, passage_words))
    hash_columns = ", ".join(
        _hash_column_name(step) for step in range(-radius, radius + 1)
    )
    matches = derive(
        _join_first_occurrence(
            fingerprints, _hash_column_name(0), f"struct({hash_columns})"
        ),
        {
            "back": _count_matching_lines(range(-1, -radius - 1, -1)),
            "ahead": _count_matching_lines(range(1, radius + 1)),
        },
    )
    matches = checkpointed(matches.drop("earliest"))

    windows = _candidate_windows(radius, passage_words)
    extended_spans = project(
        matches.filter(
            " OR ".join(
                f"({predicate} AND {_is_covered(steps)})"
                for steps, predicate in windows.items()
            )
        ),
        {
            "first_line": f"numbers[{radius} - back]",
            "last_line": f"numbers[{radius} + ahead]",
        },
        keep=list(DOCUMENT_KEY),
    )
    return extended_spans.unionByName(
        _match_uncovered_windows(matches, radius, windows)
    )


def _compute_fingerprints(
    docs: DataFrame, radius: int, passage_words: int | None
) -> DataFrame:
    """Return each window's minimum-hash line, with the hashes, ``numbers`` and ``words`` of lines within ``radius``."""
    word_count = (
        "0" if passage_words is None else f"regexp_count(line, {literal(WORD)})"
    )
    line_struct = f"struct(n AS line_no, xxhash64(line) AS hash, {word_count} AS words)"
    trimmed = rf"transform(split(text, '\n'), line -> btrim(line, {_EDGE_SPACE}))"
    non_blank = f"array_compact(transform({trimmed}, (line, n) -> if(line = '', NULL, {line_struct})))"
    steps = range(-radius, radius + 1)
    neighbours = ", ".join(f"get(filled, n + {step})" for step in steps)
    line_contexts = let_binding(
        "filled", non_blank, f"transform(filled, (_, n) -> array({neighbours}))"
    )
    # Compute keys first: in the same projection as the explode, the full text would be copied and hashed per line.
    keyed_docs = project(docs, DOCUMENT_KEY, ["text"])
    lines = project(
        keyed_docs, {"near": f"explode({line_contexts})"}, list(DOCUMENT_KEY)
    )
    lines = project(
        lines,
        {
            "line_no": f"near[{radius}].line_no",
            "numbers": "near.line_no",
            "words": "near.words",
            **{
                _hash_column_name(step): f"near[{radius + step}].hash" for step in steps
            },
        },
        keep=list(DOCUMENT_KEY),
    )
    return lines.filter(" OR ".join(_candidate_windows(radius, passage_words).values()))


def _join_first_occurrence(
    occurrences: DataFrame, join_key: str, payload: str = "0"
) -> DataFrame:
    """Join each later occurrence of a key to the first one, whose ``payload`` is exposed as ``earliest.carried``."""
    earliest = f"min(struct({_POSITION} AS position, {payload} AS carried))"
    duplicate_keys = aggregate(
        occurrences, [join_key], {"earliest": earliest, GROUP_SIZE: "count(*)"}
    ).filter(f"{GROUP_SIZE} > 1")
    joined = join_groups(occurrences, checkpointed(duplicate_keys), [join_key]).drop(
        GROUP_SIZE
    )
    return joined.filter(f"{_POSITION} > earliest.position")


def _match_uncovered_windows(
    matches: DataFrame, radius: int, windows: dict[range, str]
) -> DataFrame:
    """Find duplicates among the windows that match extension did not cover, by hashing their full content.

    This is needed because later occurrences of a fingerprint may share a run that its first occurrence lacks.
    """
    run_exprs = [
        f"if({predicate} AND NOT {_is_covered(steps)}, struct("
        f"xxhash64({', '.join(map(_hash_column_name, steps))}) AS run, "
        f"numbers[{radius + steps[0]}] AS first_line, numbers[{radius + steps[-1]}] AS last_line), NULL)"
        for steps, predicate in windows.items()
    ]
    uncovered = matches.selectExpr(
        *DOCUMENT_KEY,
        "line_no",
        f"inline(array_compact(array({', '.join(run_exprs)})))",
    )
    return _join_first_occurrence(uncovered, "run").select(
        *DOCUMENT_KEY, "first_line", "last_line"
    )


def _candidate_windows(radius: int, passage_words: int | None) -> dict[range, str]:
    """Map each window around a line, as relative offsets, to a predicate that it is a run fingerprinted by that line."""
    windows = {}
    for preceding in range(radius + 1):
        for following in range(radius - preceding + 1):
            steps = range(-preceding, following + 1)
            if preceding + following == radius:
                windows[steps] = _is_minimum(steps)
            elif passage_words is not None:
                word_count = " + ".join(f"words[{radius + step}]" for step in steps)
                windows[steps] = (
                    f"({_is_minimum(steps)} AND {word_count} > {passage_words})"
                )
    return windows


def _is_covered(window: range) -> str:
    """Build a predicate that checks whether the extended match covers the whole window."""
    return f"(back >= {-window[0]} AND ahead >= {window[-1]})"


def _is_minimum(window: range) -> str:
    """Build a predicate that checks whether the window is complete and the line is its rightmost minimum."""
    comparisons = [
        f"{_hash_column_name(step)} {'>' if step > 0 else '>='} {_hash_column_name(0)}"
        for step in window
    ]
    return f"coalesce({' AND '.join(comparisons)}, FALSE)"


def _count_matching_lines(steps: range) -> str:
    """Build an expression that counts the consecutive lines in one direction that match the first occurrence."""
    mismatches = [
        f"NOT coalesce({_hash_column_name(step)} = earliest.carried.{_hash_column_name(step)}, FALSE)"
        for step in steps
    ]
    return case_when(zip(mismatches, map(str, range(len(steps)))), str(len(steps)))


def _hash_column_name(step: int) -> str:
    return (
        "hash" if step == 0 else f"hash_{'after' if step > 0 else 'before'}_{abs(step)}"
    )
