"""Tests for article extraction across HTML layouts. All pages are hand-written test data."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.main_text import (
    ElementStats,
    composite_density,
    extract_main_text,
    extract_article_text,
)
from tests.llm.support import generate_text, with_clashing_columns

A, B, C = (generate_text(seed, 60) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p>"
ARTICLE_TEXT = f"Title\n{A}\nShort.\n{B}\n{C}"
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>Section number {i}</a>" for i in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><a href='/u'>reader {i}</a> <time>today</time><p>{generate_text(i, 14)}</p></div>"
    for i in range(4)
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> <li> <td> <h1> </h2> <![x <!-- &#x &# < > x <nav> <a/>".split()

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{generate_text(5, 300)}</aside></main><footer>{generate_text(6)}</footer>",
    "class names": f"<div class='cookie-notice'>{generate_text(5)}</div><div class='post has-sidebar'>{ARTICLE_HTML}</div>"
    f"<div id='userComments'><article><p>{generate_text(6, 900)}</p></article></div>",
    "no names": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div><div>{COMMENTS_HTML}</div>"
    "<div>All rights reserved. <a href='/terms'>Terms</a></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>Imprint <a href='/'>Home</a></table>",
    "page in a form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "bare body": f"<title>Not this</title>{LINKS_HTML}{ARTICLE_HTML}",
    "headline beside the text": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div>",
    "sections": f"<div><section><h1>Title</h1><p>{A}</p><p>Short.</p></section><div class='ad'>Buy it</div>"
    f"<section><p>{B}</p><p>{C}</p></section></div><div>{LINKS_HTML}</div>",
    "uneven sections": f"<div><div class='x'><h1>Title</h1></div><div class='x'>{ARTICLE_HTML[14:]}</div>"
    f"<div class='y'><p>Sign up now</p></div></div><div>{LINKS_HTML}</div>",
    "long thread after an article": f"<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML * 200}</div>",
    "thread after a div": f"<div>{LINKS_HTML * 9}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML * 12}</div>",
    "long thread after a div": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML * 200}</div>",
    "long thread as a list": f"<div><div>{ARTICLE_HTML}</div><div><h3>Readers say</h3>"
    f"<ol>{COMMENTS_HTML.replace('div>', 'li>') * 50}</ol></div></div>",
    "paragraphs as divs": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div>",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{ARTICLE_TEXT.replace(chr(10), '<br><br>')}</div>",
    "no end tags": f"<article>{ARTICLE_HTML.replace('</p>', '').replace('<p>', '<p><b>')}</article><footer>End",
    "clutter inside": "<article><header><h1>Title</h1><span>By someone</span></header>"
    f"<p>{A}<script>x='</p>'</script><form><label>Mail</label></form><p>Short.<!-- note -->"
    f"<div hidden>No</div><p>{B}</p><style>p{{}}</style><p style='display: none'>No</p>"
    f"<p>{C}</p>{LINKS_HTML}<section class='comments'>{COMMENTS_HTML}</section></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_article_text(
            f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE_TEXT
    )


def test_decodes_entities_once_and_collapses_whitespace_within_blocks():
    page = "<p> a\n\t<i>b</i>c&nbsp;&amp;lt; &#233;&#x41; <a href='/'>link</a> </p>"
    page += "<ul><li>one<li>two</ul><pre>x\n y</pre>"
    assert extract_article_text(page) == "a bc &lt; éA link\none\ntwo\nx y"


def test_keeps_article_text_around_long_blockquote_or_table():
    blockquote = f"<blockquote><p>{A}</p><p>{B}</p></blockquote>"
    page = f"<div><p>Before.</p>{blockquote}<table><tr><td>{C}<td>2</table></div>"
    assert (
        extract_article_text(f"<div>{LINKS_HTML}</div>{page}")
        == f"Before.\n{A}\n{B}\n{C}\n2"
    )


def test_extracts_timestamped_entries_under_headline_as_article():
    entries = "".join(
        f"<div><time>{i}:00</time><p>{text}</p></div>"
        for i, text in enumerate((A, B, C))
    )
    page = f"<div>{LINKS_HTML}</div><div><h1>Live</h1><div>{entries}</div></div>"
    assert extract_article_text(page) == f"Live\n0:00\n{A}\n1:00\n{B}\n2:00\n{C}"


def test_composite_density_matches_formula():
    base = math.log(200 / 160 * 40 + 0.25 * 200 + math.e)
    density = composite_density(
        ElementStats(chars=200, link_chars=40, tags=4, link_tags=2), 0.25
    )
    assert density == pytest.approx(200 / 4 * math.log(200 / 40 * 4 / 2, base))


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    assert all(
        block == block.strip()
        for block in extract_article_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", "<a href='", "<script>"])
def test_drops_unterminated_trailing_markup(unfinished):
    assert (
        extract_article_text("<p>Fish &amp chips" + unfinished * 20_001)
        == "Fish & chips"
    )


def test_handles_edge_case_pages(spark):
    nested_page, long_page, oversized_char_ref = (
        "<div>" * 5000 + "deep",
        "<p>ñ\U0001f9fa" * 30_000,
        "&#" + "9" * 5000,
    )
    pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        nested_page,
        long_page,
        oversized_char_ref,
    ]
    rows = [(i or None, None, page) for i, page in enumerate(pages)] * 2
    pages_df = spark.createDataFrame(rows, "page_id int, url string, html string")
    pages_df = with_clashing_columns(pages_df).selectExpr("*", "1 AS text")
    results = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [row.n_chars for row in results[::2]] == [0, 0, 0, 4, 89_999, 1]
    assert results[::2] == results[1::2] and results[0] == (None, None, "", 0)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
