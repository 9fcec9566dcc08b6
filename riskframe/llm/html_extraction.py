"""Extract the main text of web pages by removing boilerplate shared with neighbouring pages on the same host."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from riskframe.functions.sql import literal, over
from riskframe.llm.frames import map_batches
from riskframe.llm.kernels.pages import (
    MAIN_TEXT_SCHEMA,
    OUTLINE_SCHEMA,
    SliceBounds,
    difference_pages,
    outline_pages,
)
from riskframe.operators.columns import derive, project
from riskframe.operators.ordering import number_rows

SLICE_PAGES = 768
MAX_SLICES = 65_536

_URL = literal(
    r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)
_HOST = f"coalesce(lower(regexp_extract(url, {_URL}, 1)), '')"
_PATH = f"coalesce(regexp_extract(url, {_URL}, 2), '')"
# Sort by host, then path, with the page id hash as a deterministic tie-breaker.
_SORT_KEY = f"binary(concat_ws(char(0), {_HOST}, {_PATH}, hex(xxhash64(page_id))))"


def extract_main_text(
    pages: DataFrame,
    num_neighbours: int = 4,
    reach: int = 128,
    use_markup: bool = True,
    slice_pages: int = SLICE_PAGES,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` (one line per ``html`` block) and ``n_chars``.

    Pages are sorted by path within each host. Each is compared with up to ``num_neighbours`` nearby pages
    that share the longest path prefix with it, excluding its duplicates. Because a host may use several
    templates, pages within ``reach`` rows that have the same first line are preferred. The lines of each pair
    are aligned by longest common subsequence, and lines shared with most neighbours are removed.
    ``n_lines``, ``n_shared_lines`` and ``n_neighbours`` report the corresponding counts.

    Diffing alone misses boilerplate that no neighbour has, and would remove a sentence that two articles
    happen to share. With ``use_markup``, remaining lines are also removed if they are marked up as a menu,
    advert, comment or other non-article content, and a line inside ``<article>`` is removed only if all
    surrounding pages (at least three) share it.

    Null html is treated as an empty page and yields empty text. A page with no host, or the only page on its
    host, has no neighbours. Each input row yields one output row, even if its id or URL is null or duplicated.
    """
    slice_bounds = _compute_slice_bounds(
        pages.selectExpr(f"{_SORT_KEY} AS place"),
        max(reach, num_neighbours),
        slice_pages,
    )
    projection = {
        "host": _HOST,
        "path": _PATH,
        "place": _SORT_KEY,
        "html": "make_valid_utf8(coalesce(html, ''))",
    }
    projection = project(pages, projection, ["page_id", "url"])
    schema = f"{projection.drop('html').schema.toDDL()}, {OUTLINE_SCHEMA}"
    outlines_df = map_batches(projection, partial(outline_pages, slice_bounds), schema)
    neighbours_df = _with_neighbours(outlines_df, num_neighbours, reach)
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, {MAIN_TEXT_SCHEMA}"
    extracted_df = map_batches(
        neighbours_df, partial(difference_pages, num_neighbours, use_markup), schema
    )
    return extracted_df.selectExpr(
        *extracted_df.columns[:3],
        "bigint(length(text)) AS n_chars",
        *extracted_df.columns[3:],
    )


def _with_neighbours(
    outlines_df: DataFrame, num_neighbours: int, reach: int
) -> DataFrame:
    """Add same-host neighbours (``around``: adjacent, ``alike``: same first line) and drop slice overlap rows."""
    order_by = ["place", "hashes"]

    def build_neighbours_expr(*keys: str) -> str:
        page = "struct(path, hashes, row_no)"
        window = over(["slice", "host", *keys], order_by)
        exprs = (
            f"{func}({page}, {i + 1}) {window}"
            for i in range(num_neighbours)
            for func in ("lag", "lead")
        )
        return f"array_compact(array({', '.join(exprs)}))"

    numbered_df = derive(
        outlines_df,
        {
            "row_no": f"row_number() {over(['slice', 'host'], order_by)}",
            "first": "get(hashes, 0)",
        },
    )
    neighbours_df = derive(
        numbered_df,
        {"around": build_neighbours_expr(), "alike": build_neighbours_expr("first")},
    ).filter("NOT is_guest")
    is_near = (
        f"host != '' AND abs(other.row_no - row_no) <= {max(reach, num_neighbours)}"
    )
    return derive(
        neighbours_df,
        {name: f"filter({name}, other -> {is_near})" for name in ("around", "alike")},
    )


def _compute_slice_bounds(
    sort_keys_df: DataFrame, reach: int, slice_pages: int
) -> SliceBounds:
    """Range-partition the sort keys into at most ``MAX_SLICES`` equal slices, so a large host spans many tasks.

    Only the sort keys are read here, so the pages are parsed and shuffled just once.
    """
    slice_size = max(slice_pages, 2 * reach + 1, -(-sort_keys_df.count() // MAX_SLICES))
    numbered_df = derive(
        number_rows(sort_keys_df, ["place"]), {"step": f"(row_no - 1) % {slice_size}"}
    )
    boundary_rows = sorted(
        numbered_df.filter(
            f"step IN (0, {reach}, {slice_size - reach}) AND row_no > {reach + 1}"
        ).collect()
    )
    return SliceBounds(
        *(
            [bytes(row.place) for row in boundary_rows if row.step == offset]
            for offset in (slice_size - reach, 0, reach)
        )
    )
