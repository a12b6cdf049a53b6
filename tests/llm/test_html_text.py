"""Tests that HTML extraction returns the full article without boilerplate. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import queries
from reelkin.llm.corpus import SCHEMAS
from reelkin.llm.html_text import extract_articles, main_text
from tests.comparison import assert_same_rows
from tests.llm.helpers import (
    generate_random_words,
    read_table_rows,
    with_conflicting_columns,
)

ONE, TWO, THREE, FOUR, OTHER = (
    ", ".join(generate_random_words(25, seed)) + "." for seed in range(5)
)
LINKS = "<ul>" + "<li><a href='/x'>Another story, and more of it</a>" * 6 + "</ul>"
BOILERPLATE = f"""
    <header><h1>Site</h1><p>Slogan</p></header><nav>{LINKS}</nav><div id="cookieNotice"><p>{OTHER}</p></div>
    <aside><p>{OTHER}</p></aside><div class="top ad-slot">{OTHER}</div><form><p>Sign up</p><input></form>
    <section class="comments">{f"<article><p>{OTHER}</p></article>" * 9}</section><!-- <p>{OTHER}</p> -->
    <script>let a = "</p><p>{OTHER}";</script><style>p {{ margin: 0 }}</style><p hidden>{OTHER}</p>
    <div style="DISPLAY: none">{OTHER}</div><div role="complementary">{OTHER}</div><footer>{OTHER}</footer>
"""
TAG_SOUP = "<p></p><td><li><tr><h1></h1><b></b><br><article><nav></nav>"
TAG_SOUP += "<a href=x></a><div></div><script><svg/><!--x-->a ,&#;<"

LAYOUTS = {
    "clutter around and within": f"{BOILERPLATE}<article><h1>Title</h1><p>{ONE}</p>{BOILERPLATE[BOILERPLATE.index('<nav') :]}"
    f"<p>{TWO}</p><div>{LINKS}</div><p>{THREE}</p><p>{FOUR}</p></article>{BOILERPLATE}",
    "no telling names": f"<div><div>{LINKS}<p>About us</p></div><div><h2>Title</h2><p>{ONE}<p>{TWO}<p>{THREE}"
    f"<p>{FOUR}</div><div>All rights reserved, always.</div></div>",
    "split among siblings": f"<div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div><div>{LINKS}</div><div><p>{THREE}</div>"
    f"<p>{FOUR}</p></div>",
    "split among wrapped siblings": f"<h1>Title</h1><div><div><p>{ONE}<p>{TWO}<p>{THREE}</div></div><div>{LINKS}</div>"
    f"<div><div><div><p>{FOUR}</div></div></div>",
    "sections and lists": f"<article><header><h1>Title</h1><p>By someone</p></header><section><ul><li>{ONE}<li>{TWO}"
    f"</ul></section><section><blockquote>{THREE}</blockquote></section>{FOUR}</article>",
    "wrapped in a form": f"<form><div class='page-with-sidebar'><main class='has-comments'><h1>Title</h1><p>{ONE}"
    f"<p>{TWO}<p>{THREE}<p>{FOUR}</main><div class='sidebar'><p>{OTHER}</div></div></form>",
    "unmarked notices beside the article": f"<p>We use cookies, as everyone does.</p><div><article><h1>Title</h1>"
    f"<div><p>{ONE}<p>{TWO}<p>{THREE}</div><p>{FOUR}</article></div><p>Write to us, please.</p>",
    "wrapper named after its sidebar": f"<div class='content-sidebar-wrap'><article><h2>Title</h2><p>{ONE}<p>{TWO}"
    f"<p>{THREE}<p>{FOUR}</article><div id='sidebar'><p>{OTHER}</div></div>",
    "table and line breaks": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{ONE}<br><br>{TWO}<br/> <br/>{THREE}<p>{FOUR}"
    "<tr><td>Contact us</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body class='no-sidebar'>{LAYOUTS[layout]}</body>"
    assert main_text(page).split("\n") == ["Title", ONE, TWO, THREE, FOUR]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;amp;b&nbsp;&#233;&#x1F642;\n\t&lt;i&gt; un<b>broken</b><br><a href=x>link</a> </p><p></p><p>1 < 2"
    assert main_text(page) == "a&amp;b é🙂 <i> unbroken link\n1 < 2"


def test_page_without_article_returns_empty_text():
    assert main_text(BOILERPLATE + f"<div>{LINKS}</div>") == ""


def test_handles_deeply_nested_and_long_pages():
    assert main_text("<div><span>" * 20_000 + ONE + "</b></i>" * 20_000) == ONE
    assert main_text(f"<p><b>{ONE}" * 10_000) == "\n".join([ONE] * 10_000)


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<!--", "</", "<?", '<a b="c', "<script><"]
)
def test_parsing_stops_at_repeated_unclosed_markup(unclosed):
    assert (
        main_text(
            f"<p title='a>b'>{ONE}&#{'9' * 5_000};&#{'0' * 5_000}65;"
            + unclosed * 200_000
        )
        == ONE + "\ufffdA"
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(re.findall(r"<[^<>]*>|.", TAG_SOUP))))
def test_arbitrary_markup_produces_trimmed_lines(parts):
    text = main_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "🙂 plain"),
        (2, "u", "🙂 plain"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["pages"])
    ).selectExpr("*", "1 AS text", "2 AS n_chars")
    assert_same_rows(
        extract_articles(pages),
        [(page_id, url, text or "", len(text or "")) for page_id, url, text in rows],
    )
    assert extract_articles(pages.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, small_tables):
    expected = []
    for page in read_table_rows(small_tables, "pages"):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_articles(spark, small_tables), expected)
