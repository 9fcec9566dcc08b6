"""Mixing sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.sql import case_when, literal, literals
from riskframe.llm.frames import WORD_COUNT, annotate, join_groups
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import aggregate
from riskframe.operators.joins import GROUP_SIZE
from riskframe.operators.ordering import number_rows
from riskframe.sources.storage import checkpointed

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_SOURCE_KEY = {"source_key": "coalesce(concat('=', source), '')"}
_RATE_COLUMNS = {name: name for name in ("source_size", "target", "rate")}
_HAS_EXTRA_COPY = (
    f"shiftrightunsigned(xxhash64(lot, {{draw}}), 11) < (rate - floor(rate)) * {2**53}"
)
_COPIES = f"floor(rate) + int({_HAS_EXTRA_COPY.format(draw='draw')})"


@dataclass(frozen=True)
class Mixture:
    """Allocates ``total_share`` of the corpus size to sources by weight, using each at most ``max_repeats`` times.

    ``size`` is an expression for a document's token count (word count by default); null counts as 0. A single
    random sample can be far from a small source's target, so each source uses the best of ``draws`` seeds.
    """

    weigh: Weighting
    size: str = WORD_COUNT
    total_share: float = 1.0
    max_repeats: float = 3.0
    draws: int = 32
    seed: int = 42


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        (f"source <=> {literal(source)}", literal(float(weight)))
        for source, weight in weights.items()
    ]
    return lambda sources: derive(
        sources, {"weight": case_when(cases, literal(float(default)))}
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    weight = (
        f"array({literals(map(float, weights))})[int((row_no - 1) % {len(weights)})]"
    )
    return lambda sources: project(
        number_rows(sources, ["source"]), {"weight": weight}, sources.columns
    )


def mix_sources(docs: DataFrame, mixture: Mixture, audit: bool = False) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability rate - floor(rate); ``copy`` is one-based.

    Sampling uses a seeded hash of ``doc_id``, or of the size if the id is null, so results are reproducible
    and duplicate rows are sampled identically. Null is treated as a regular source. A source with zero weight
    or zero size produces no rows.

    With ``audit``, rows include their source's statistics, and unsampled rows are kept with a null ``copy``.
    """
    copy_numbers = f"if({_COPIES} > 0, sequence(1L, {_COPIES}), NULL)"
    columns = (
        _RATE_COLUMNS | {"copy": f"explode_outer({copy_numbers})"}
        if audit
        else {"copy": f"explode({copy_numbers})"}
    )
    return annotate(
        docs,
        compute_source_rates(docs, mixture),
        _SOURCE_KEY,
        columns,
        _sampling_key(mixture),
        grouped=True,
    )


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Annotate each row with ``compute_source_rates`` statistics and the number of ``copies`` ``mix_sources`` emits."""
    columns = _RATE_COLUMNS | {"copies": _COPIES}
    return annotate(
        docs,
        compute_source_rates(docs, mixture),
        _SOURCE_KEY,
        columns,
        _sampling_key(mixture),
        grouped=True,
    )


def compute_source_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's ``source_size``, ``weight``, ``target`` size, sampling ``rate`` and selected ``draw``.

    Any allocation above a source's ``max_repeats`` cap is redistributed to the other sources by weight.
    """
    sizes = checkpointed(
        project(docs, {"size": mixture.size, **_SOURCE_KEY, **_sampling_key(mixture)})
    )
    aggregations = {"source_size": "coalesce(sum(size), 0)", GROUP_SIZE: "count(*)"}
    source_name = "if(source_key = '', NULL, substr(source_key, 2))"
    sources = mixture.weigh(
        checkpointed(
            derive(
                aggregate(sizes, ["source_key"], aggregations), {"source": source_name}
            )
        )
    )
    sources = checkpointed(derive(sources, {"weight": "greatest(double(weight), 0D)"}))
    max_rate = literal(float(mixture.max_repeats))
    allocation = f"{literal(_solve_size_per_weight(sources, mixture))} * weight"
    rate = f"if(source_size > 0, least({allocation} / source_size, {max_rate}), 0D)"
    rates = derive(
        sources,
        {"target": f"least({allocation}, {max_rate} * source_size)", "rate": rate},
    )
    return checkpointed(
        rates.join(_select_best_draws(sizes, rates, mixture.draws), "source_key")
    )


def _select_best_draws(sizes: DataFrame, rates: DataFrame, n_draws: int) -> DataFrame:
    """For each source, select the draw whose extra copies are closest to their expected size; ties go to the first."""
    extra_sizes = ", ".join(
        f"sum(if({_HAS_EXTRA_COPY.format(draw=draw)}, coalesce(size, 0), 0))"
        for draw in range(n_draws)
    )
    aggregations = {
        "won": f"array({extra_sizes})",
        "expected": "max((rate - floor(rate)) * source_size)",
    }
    draw_stats = aggregate(
        join_groups(sizes, rates, ["source_key"]), ["source_key"], aggregations
    )
    best_draw = "array_min(transform(won, (size, draw) -> struct(abs(size - expected) AS miss, draw AS draw))).draw"
    return project(draw_stats, {"draw": best_draw}, ["source_key"])


def _solve_size_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Solve for the size per unit weight by water-filling: increase it until uncapped sources use the remaining budget."""
    size_cap = f"{literal(float(mixture.max_repeats))} * source_size"
    level = 0.0
    while True:
        is_capped = f"{size_cap} <= {literal(level)} * weight"
        remaining = f"{literal(float(mixture.total_share))} * sum(source_size) - sum(if({is_capped}, {size_cap}, 0))"
        next_level = (
            aggregate(
                sources,
                [],
                {"level": f"try_divide({remaining}, sum(if({is_capped}, 0, weight)))"},
            )
            .first()
            .level
        )
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _sampling_key(mixture: Mixture) -> dict[str, str]:
    return {
        "lot": f"if(doc_id IS NULL, xxhash64({mixture.seed}, {mixture.size}), xxhash64({mixture.seed}, doc_id))"
    }
