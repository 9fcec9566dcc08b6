"""HTML line extraction and boilerplate removal by diffing against neighbouring pages."""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard

from riskframe.llm.kernels.alignment import lcs_positions

OUTLINE_SCHEMA = (
    "hashes array<long>, zones binary, lines binary, slice long, is_guest boolean"
)
MAIN_TEXT_SCHEMA = "text string, n_lines long, n_shared_lines long, n_neighbours long"

# Elements whose content is not rendered as body text.
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object select textarea button".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that start and end a line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr "
    "ul".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("p li dd dt td th tr a".split())
# Elements and class, id or role keywords that mark content as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_BOILERPLATE_NAME = re.compile(
    r"(?:^|\s)(?!(?:has|with|no|is|tag|category)[-_])(?:\S*[-_])?"
    r"(?:ads?|advert|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|"
    r"masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|sponsored)(?:[-_\s]|$)"
)
_WHITE_SPACE = re.compile(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")

_VOTES_INSIDE_ARTICLE = 3


class Zone(IntEnum):
    """A line's page region, inferred from the markup. Higher values are more likely to be main text."""

    UNSEEN = 0
    FURNITURE = 1
    FORM = 2
    PLAIN = 3
    MAIN = 4
    ARTICLE = 5


class SliceBounds(NamedTuple):
    """Range partition bounds: the sort keys a few pages before, at and a few pages after each slice boundary."""

    before: list[bytes]
    cuts: list[bytes]
    after: list[bytes]

    def holding(self, sort_key: bytes) -> list[tuple[int, bool]]:
        """Return ``(slice, is_guest)`` for a page's primary slice and each slice whose boundary overlap includes it."""
        primary_slice = bisect_right(self.cuts, sort_key)
        return [
            (n, n != primary_slice)
            for n in range(
                bisect_left(self.after, sort_key),
                bisect_right(self.before, sort_key) + 1,
            )
        ]


class _HTMLLineParser(HTMLParser):
    """Collects the text of each block element as a line. Tolerates unclosed and unmatched tags."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[str] = []
        self.zones = bytearray()
        self.open = [("", Zone.PLAIN)]
        self.depths: Counter[str] = Counter()
        self.parts: list[str] = []
        self.zone = Zone.PLAIN
        self.only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag == "a" and "href" not in attributes:
            return
        if tag in _IMPLICITLY_CLOSED_TAGS and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self.handle_endtag("p")
        if tag not in _VOID_TAGS:
            self.open.append((tag, _classify_zone(tag, attributes, self.open[-1][1])))
            self.depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        depth = self.depths.get(tag)
        while depth and self.depths[tag] == depth:
            self.depths[self.open.pop()[0]] -= 1

    def handle_data(self, data: str) -> None:
        zone = self.open[-1][1]
        if zone == Zone.UNSEEN or (self.parts and zone < self.zone):
            return
        if self.parts and zone > self.zone:
            self.end_line()
        self.parts.append(data)
        self.zone = zone
        self.only_links = self.only_links and (
            self.depths["a"] > 0 or not any(map(str.isalnum, data))
        )

    def end_line(self) -> None:
        if self.parts:
            line = _WHITE_SPACE.sub(" ", "".join(self.parts)).strip(" ")
            if line and not line.isspace():
                self.lines.append(line)
                self.zones.append(
                    Zone.FURNITURE
                    if self.only_links and self.zone == Zone.PLAIN
                    else self.zone
                )
            self.parts, self.only_links = [], True


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    if parent_zone == Zone.UNSEEN or tag in _IGNORED_TAGS or "hidden" in attributes:
        return Zone.UNSEEN
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    if (
        parent_zone == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and parent_zone < Zone.MAIN)
    ):
        return Zone.FURNITURE
    if attributes and tag not in ("html", "body"):
        if "display:none" in (attributes.get("style") or "").replace(" ", ""):
            return Zone.UNSEEN
        if _BOILERPLATE_NAME.search(
            " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            ).lower()
        ):
            return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if tag == "article"
        else Zone.FORM if tag == "form" else parent_zone
    )


def extract_lines(html: str) -> tuple[list[str], bytes]:
    """Return a page's visible blocks in order, unescaped and with whitespace collapsed, and the ``Zone`` of each."""
    parser = _HTMLLineParser()
    # Browsers treat "<![" as the start of a comment, whereas the parser rejects most of what may follow it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    return parser.lines, bytes(parser.zones)


def outline_pages(slices: SliceBounds, batch: pa.RecordBatch) -> list:
    """Replace ``html`` with the ``OUTLINE_SCHEMA`` columns, replicating each page to every slice that needs it.

    The line text is only shuffle payload, so it is compressed, and omitted from boundary replicas (``is_guest``).
    """
    compressor = zstandard.ZstdCompressor(level=1)
    outlines = []
    for row, (html, sort_key) in enumerate(
        zip(batch["html"], batch["place"].to_pylist())
    ):
        lines, zones = extract_lines(html.as_py())
        hashes = [
            xxhash.xxh3_64_intdigest(line.encode(), zone) >> 1
            for line, zone in zip(lines, zones)
        ]
        payload = compressor.compress("\n".join(lines).encode())
        outlines += [
            (row, hashes, zones, b"" if is_replica else payload, n, is_replica)
            for n, is_replica in slices.holding(sort_key)
        ]
    rows, hashes, *other_columns = zip(*outlines)
    pages = batch.drop_columns("html").take(list(rows))
    return [
        *pages.columns,
        pa.array(hashes, pa.list_(pa.int64())),
        *map(pa.array, other_columns),
    ]


def difference_pages(neighbours: int, use_markup: bool, batch: pa.RecordBatch) -> list:
    """Diff outlines against ``around`` and ``alike``; return ``page_id``, ``url`` and the ``MAIN_TEXT_SCHEMA`` columns."""
    decompressor = zstandard.ZstdDecompressor()
    columns = [
        batch[name].to_pylist()
        for name in ("path", "hashes", "zones", "lines", "around", "alike")
    ]
    results = []
    for path, hashes, zones, lines, adjacent_pages, similar_pages in zip(*columns):
        zones = zones if use_markup else [Zone.PLAIN] * len(zones)
        shared, n_neighbours = _find_shared_lines(
            path, hashes, zones, adjacent_pages, similar_pages, neighbours
        )
        lines = decompressor.decompress(lines).decode().split("\n")
        remaining = [
            (zone, line)
            for idx, (zone, line) in enumerate(zip(zones, lines))
            if idx not in shared
        ]
        results.append(
            (
                "\n".join(_select_main_lines(remaining)),
                len(hashes),
                len(shared),
                n_neighbours,
            )
        )
    return [batch["page_id"], batch["url"], *map(pa.array, zip(*results))]


def _find_shared_lines(
    path: str,
    hashes: list[int],
    zones: bytes,
    adjacent_pages: list[dict],
    similar_pages: list[dict],
    neighbours: int,
) -> tuple[set[int], int]:
    """Return the line indices shared with the nearest pages and how many pages voted. Duplicates of the page are ignored."""
    content_lines = {idx for idx, zone in enumerate(zones) if zone >= Zone.PLAIN}
    article_lines = {idx for idx in content_lines if zones[idx] == Zone.ARTICLE}

    def align_pages(pages: list[dict]) -> list[set[int]]:
        nearest_first = sorted(
            pages, key=lambda page: -len(os.path.commonprefix([path, page["path"]]))
        )
        aligned = (set(lcs_positions(hashes, page["hashes"])) for page in nearest_first)
        return [common for common in aligned if not content_lines <= common]

    adjacent_alignments = align_pages(adjacent_pages)
    alignments = (align_pages(similar_pages) or adjacent_alignments)[:neighbours]
    shared = {
        idx
        for idx, votes in Counter(chain(*alignments)).items()
        if 2 * votes > len(alignments)
    } - article_lines
    if len(adjacent_alignments) >= _VOTES_INSIDE_ARTICLE:
        shared |= article_lines.intersection(*adjacent_alignments, *alignments)
    return shared, len(alignments)


def _select_main_lines(lines: list[tuple[int, str]]) -> list[str]:
    """Return the article lines, falling back to main and then all content if a zone has under 20% of the content text."""
    content_lines = [line for zone, line in lines if zone >= Zone.PLAIN]
    for min_zone in (Zone.ARTICLE, Zone.MAIN):
        candidates = [line for zone, line in lines if zone >= min_zone]
        if candidates and 5 * sum(map(len, candidates)) >= sum(map(len, content_lines)):
            return candidates
    return content_lines
