"""Test HTML line extraction and boilerplate removal by diffing neighbouring pages. The sites are synthetic."""

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm.html_extraction import extract_main_text
from riskframe.llm.jobs import read_corpus_table
from riskframe.llm.kernels.alignment import lcs_positions
from riskframe.llm.kernels.pages import extract_lines
from tests.llm.support import make_random_text, read_stored_rows
from tests.support import create_df, collect_sorted_rows

lines = st.lists(st.integers(0, 5), max_size=25)
markup_pieces = st.sampled_from(
    [*'<>/&#;![-?"= \n\x00pa', "<p>", "</p>", "<script>", "&#xD800;", "CDATA["]
)


def extract_texts(pages, **options):
    pages_df = create_df(
        "page_id long, url string, html string",
        [(n, *page) for n, page in enumerate(pages)],
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, **options).select("page_id", "text")
        )
    ]


def make_non_semantic_page(*blocks):
    """Build a page of plain divs, with no semantic markup to distinguish content from boilerplate."""
    return "".join(f"<div>{block}</div>" for block in blocks)


def assert_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = lcs_positions(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in remaining for position in positions)


@given(lines, lines)
def test_lcs_positions_form_longest_common_subsequence(left, right):
    assert_longest_common_subsequence(left, right)


@pytest.mark.parametrize("distinct", [2, 5, 20, 200])
def test_alignment_is_exact_with_repeated_lines(distinct):
    rng = random.Random(distinct)
    for _ in range(20):
        assert_longest_common_subsequence(
            *(rng.choices(range(distinct), k=rng.randint(60, 150)) for _ in range(2))
        )


def test_very_long_page_aligns_with_rotated_copy():
    line_ids = list(range(200_000))
    assert (
        lcs_positions(line_ids, line_ids[50_000:] + line_ids[:50_000])
        == line_ids[50_000:]
    )


@given(st.lists(markup_pieces).map("".join))
def test_parses_arbitrary_markup(markup):
    extracted_lines, zones = extract_lines(markup)
    assert len(extracted_lines) == len(zones) and all(
        line.encode() and "\n" not in line for line in extracted_lines
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p> a \n\t<b>b</b>c &amp;&#233;&lt;p&gt;<br>d<p>e", ["a bc &é<p>", "d", "e"]),
        (
            '<title>t</title><script>x="</p>a"</script><style>p{}</style><!-- c -->a<i hidden>b</i>',
            ["a"],
        ),
        (
            "<ul><li>a<li>b</ul></div><table><tr><td>c<td>d</table>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p>a <span class='ad'>buy</span> b<svg/> c</p>", ["a b c"]),
    ],
)
def test_blocks_become_lines(markup, expected):
    assert extract_lines(markup)[0] == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_removes_section_templates_across_slice_boundaries():
    section_sizes = {"blog": 40, "docs": 4, "shop": 9}
    page_keys = [
        (host, section, n)
        for host in ("a", "b")
        for section, size in section_sizes.items()
        for n in range(size)
    ]
    articles = [make_random_text(page_key, 9) for page_key in page_keys]
    pages = [
        (
            f"https://{host}.example/{section}/{n}",
            make_non_semantic_page(host, f"In {section}", article, "Imprint"),
        )
        for (host, section, n), article in zip(page_keys, articles)
    ]
    assert extract_texts(pages, reach=4, slice_pages=1) == articles


def test_slice_size_does_not_affect_page_pairing(spark):
    bodies = [
        make_non_semantic_page(
            f"Menu {n % 3}", n, *(n // step * 1000 + step for step in range(2, 9))
        )
        for n in range(100)
    ]
    pages = [(f"http://a.example/{n % 90:03}", body) for n, body in enumerate(bodies)]
    assert extract_texts(pages, reach=7, slice_pages=1) == extract_texts(
        pages, reach=7, slice_pages=1000
    )


def test_drops_link_only_lines_but_keeps_text_after_unclosed_anchor(spark):
    page = "<a name=top><p>Story with <a href=x>a link</a><p><a href=y>Older</a> | <a href=z>Newer</a>"
    assert extract_texts([(None, page)]) == ["Story with a link"]


def test_handles_host_with_many_rotating_templates(spark):
    pages = [
        (
            f"//a.example/{n:03}",
            make_non_semantic_page(
                f"Menu {n % 20}", make_random_text(n, 9), f"Offer {n % 20}"
            ),
        )
        for n in range(60)
    ]
    assert extract_texts(pages) == [make_random_text(n, 9) for n in range(60)]


def test_duplicate_pages_other_hosts_and_coincidental_matches_do_not_remove_content(
    spark,
):
    pages = [
        (f"http://a.example/story?ref={n}", make_non_semantic_page("Menu", "Story"))
        for n in range(3)
    ]
    pages += [
        ("http://a.example/tale", make_non_semantic_page("Menu", "Tale")),
        ("http://b.example/", make_non_semantic_page("Menu", "Alone")),
    ]
    pages += [
        (None, make_non_semantic_page("Menu", "No")),
        (None, make_non_semantic_page("Menu", "host")),
    ]
    pages += [
        (f"http://c.example/{n}", f"Menu<article><p>Text {n}<p>Thanks.</article>")
        for n in range(2)
    ]
    unchanged_texts = ["Menu\nAlone", "Menu\nNo", "Menu\nhost"]
    assert extract_texts(pages) == [
        *["Story"] * 3,
        "Tale",
        *unchanged_texts,
        "Text 0\nThanks.",
        "Text 1\nThanks.",
    ]


def test_removes_boilerplate_detected_by_repetition_or_markup(spark):
    def make_page(n):
        return (
            f"<body class='has-sidebar'><header>Site {n}</header><div id='cookie-notice'>Cookies {n}</div><main>"
            f"<article><header><h1>Title {n}</h1></header><p>Tell your friends<p>{make_random_text(n, 30)}"
            f"<div class='ad slot'>Buy {n}</div><form><label>Mail {n}</label></form></article><p>Up next: {n}"
            f"<section id='comments'><article>First {n}</article></section></main><aside>More {n}</aside>"
        )

    pages = [(f"http://a.example/{n}", make_page(n)) for n in range(5)]
    assert extract_texts(pages) == [
        f"Title {n}\n{make_random_text(n, 30)}" for n in range(5)
    ]


def get_article_text(page):
    blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n".join(
        " ".join(html.unescape(block).split()) for block in blocks if block.strip()
    )


def test_extracts_articles_from_sample_pages(spark, small_sources):
    articles = {
        page["page_id"]: get_article_text(page["html"])
        for page in read_stored_rows(small_sources, "pages")
    }
    extracted_df = extract_main_text(
        read_corpus_table(spark, small_sources, "pages")
    ).select("page_id", "text", "n_chars")
    assert collect_sorted_rows(extracted_df) == sorted(
        (page_id, text, len(text)) for page_id, text in articles.items()
    )


def test_diffing_alone_extracts_sample_articles_when_host_boilerplate_is_constant(
    spark, small_sources
):
    """Menus vary across the sample pages, so reuse a single page's boilerplate for each host."""
    split_pages = [
        re.split("(?s)(<article>.*</article>)", page["html"])
        for page in read_stored_rows(small_sources, "pages")
    ]
    pages = [
        (
            f"//{n % 20}.example/{n}",
            split_pages[n % 20][0] + parts[1] + split_pages[n % 20][2],
        )
        for n, parts in enumerate(split_pages)
    ]
    exact_matches = [
        text == get_article_text(page)
        for text, (_, page) in zip(extract_texts(pages, use_markup=False), pages)
    ]
    assert sum(exact_matches) >= 0.95 * len(pages)
