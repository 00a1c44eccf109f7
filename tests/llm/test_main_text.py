"""Tests for main text extraction, using synthetic HTML pages."""

import random
import re
from html import unescape
from math import e, log

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import assert_rows_equal, create_df, table_to_rows
from tickloom.llm import queries
from tickloom.llm.html_tree import parse_html
from tickloom.llm.main_text import extract_main_text, html_to_main_text, measure

_RNG = random.Random(1)
PARAGRAPHS = [generate_text(_RNG, num_words) for num_words in (60, 3, 45, 80)]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(_RNG, 3)}</a>' for n in range(12))
    + "</ul>"
)
FILLER_HTML = f"<p>{generate_text(_RNG, 200)}</p>" * 3


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{links}</div><div><h1>Title</h1>{story}</div><div>{links}<p>Small print</p></div>",
        "<table><tr><td>{links}<td><h1>Title</h1>{story}<td><p>Buy now</p>{links}</table>",
        "<div>{links}<div><h1>Title</h1><div>{story}{links}</div></div></div>",
        "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><div>{story}</div></article>",
        '<main><h1>Title</h1>{story}<div class="ad-slot">Buy</div></main><div id="userComments">{chatter}</div>',
        '<form><div class="page sidebar-left"><h1>Title</h1>{story}<aside>{chatter}</aside></div></form>',
        "<div>{links}</div><article><header><h1>Title</h1></header>{story}</article><div>{chatter}</div>",
        '<div role="dialog">{chatter}</div><h1>Title</h1>{story}<p hidden>x</p><form><p>Join<input></form>',
    ],
)
def test_extracts_article_across_layouts(layout):
    assert html_to_main_text(
        layout.format(links=LINK_LIST_HTML, story=ARTICLE_HTML, chatter=FILLER_HTML)
    ).split("\n") == ["Title", *PARAGRAPHS]


def test_concatenates_article_sections_in_document_order():
    page = f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}<p>End</p></div></div>"
    assert html_to_main_text(page).split("\n") == [*PARAGRAPHS, *PARAGRAPHS, "End"]


@pytest.mark.parametrize(
    "layout",
    [
        '<main><div class="lead"><p>{lead}</p></div><div class="body">{body}</div><section>{end}</section></main>',
        '<div><p>{lead}</p><div class="body">{body}</div><p>{end}</p><aside>{end}</aside></div>',
        '<div class="lead">{lead}</div><div><div class="body">{body}</div></div><div class="end">{end}</div>',
    ],
)
def test_keeps_short_sections_adjacent_to_long_body(layout):
    article = layout.format(
        lead=PARAGRAPHS[0], body=ARTICLE_HTML * 10, end=PARAGRAPHS[2]
    )
    page = f"<div>{LINK_LIST_HTML}</div>{article}<div>{LINK_LIST_HTML}</div>"
    assert html_to_main_text(page).split("\n") == [
        PARAGRAPHS[0],
        *PARAGRAPHS * 10,
        PARAGRAPHS[2],
    ]


def test_text_densities_match_formula():
    nodes = parse_html("<div><p>0123456789</p><p>01234<a>012</a></p></div><a>01</a>")
    densities = measure(nodes)
    assert densities[1].composite == pytest.approx(
        18 / 3 * log(18 / 3 * 3 / 1, log(18 / 15 * 3 + 5 / 20 * 18 + e))
    )
    assert densities[1].total == sum(
        densities[child].composite for child in nodes[1].children
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; &#233;&#x1F600;&nbsp;\n\t b<p>un<B>believ</b>able<br/>next",
            "a &lt; é😀 b\nunbelievable\nnext",
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><!-- <p>no --><p title="a>b">1 < 2</p><style>p{}',
            "1 < 2",
        ),
        ("just text", "just text"),
        ("<nav>menu</nav><footer>small print</footer>", ""),
        (f"<p>&#{'9' * 5000};</div></b><!-- never closed", "�"),
    ],
    ids=["entities", "raw text", "no markup", "no content", "broken"],
)
def test_parses_html_leniently(html, text):
    assert html_to_main_text(html) == text


def test_handles_edge_case_deeply_nested_and_large_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (ARTICLE_HTML * 2000, "\n".join(PARAGRAPHS * 2000)),
    ]
    cases += [("<a " * 50_000, ""), ("<div>tie</div><div>tie</div>", "tie\ntie")] * 2
    df = add_conflicting_columns(
        create_df(
            spark, "html string, text string", [(html, "old") for html, _ in cases]
        )
    )
    assert_rows_equal(extract_main_text(df).select("html", "text"), cases)
    assert_rows_equal(extract_main_text(df.limit(0)), [])


def test_extracts_articles_from_sample_pages(spark, data_root):
    expected = []
    pages = pq.read_table(
        data_root / "sf0.1/pages.parquet", columns=["page_id", "url", "html"]
    )
    for page_id, url, html in table_to_rows(pages):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, str(data_root / "sf0.1")), expected)
