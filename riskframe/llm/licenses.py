"""Licence notice detection using patience alignment against templates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.llm.frames import map_texts
from riskframe.llm.kernels.notices import MATCHES_SCHEMA, NoticeFinder, Template
from riskframe.llm.license_templates import TEMPLATES
from riskframe.operators.columns import project


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    max_stretch: float = 1.3,
) -> DataFrame:
    """Return each row's ``doc_id``, best-match ``license`` and ``coverage``, and all ``licenses`` and ``matches``.

    Words are lowercased alphanumeric sequences, so punctuation, comment markers and line breaks are
    ignored. Coverage is the fraction of a template's words that align, in order, with a single span of at
    most ``max_stretch`` times the template's length, anywhere in the text. A match covers the zero-based
    word range from ``first_word`` to ``end_word`` (exclusive). When matches overlap, the most similar is
    kept; ties go to the longer match, then the earlier one.

    Rows are scanned independently in one pass without a shuffle, so null and duplicate ids have no effect.
    A text that is null, empty or has no notice gets a null licence, coverage 0 and empty lists.
    """
    scanned = map_texts(
        docs,
        {"doc_id": "doc_id"},
        NoticeFinder(templates, min_coverage, max_stretch),
        MATCHES_SCHEMA,
    )
    summary_columns = {
        "license": "get(matches, 0).license",
        "coverage": "coalesce(get(matches, 0).coverage, 0D)",
        "licenses": "sort_array(array_distinct(matches.license))",
        "matches": "matches",
    }
    return project(scanned, summary_columns, ["doc_id"])
