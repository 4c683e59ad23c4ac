"""Test single-page text extraction and host-level consensus. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chequered.llm import queries
from chequered.llm.html_extraction import extract_main_text
from chequered.llm.html_outline import Outline
from chequered.sources.tables import load_table
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    prose,
    collect_sorted,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST = prose(1, 30)
SECOND = prose(2, 30)
CHATTER = prose(3, 400)
BOILERPLATE_HTML = (
    f"<header><h1>Site</h1></header><nav>{CHATTER}</nav><div class='cookieNotice'>{CHATTER}</div>"
    f"<aside><p>{CHATTER}</aside><div id=comments><article class=comment><p>{CHATTER}</article></div>"
    f"<form><label>{CHATTER}</label></form><footer>{CHATTER}</footer>"
)


def extract_single_page_text(page):
    outline = Outline(page)
    return outline.text_under(outline.best_path())


@pytest.mark.parametrize(
    "article",
    [
        f"<article><h1>Title</h1><p><b>{FIRST}<br><p>{SECOND}</p></article>",
        f"<div class='x has-sidebar'><h1>Title</h1><div class=y><p>{FIRST}</p><p>{SECOND}</p></div></div>",
        f"<article><header><h1>Title</h1><p>By me</header><div>{FIRST}</div><div>{SECOND}</div></article>",
        f"<main><h2>Title</h2><p>{FIRST}<p class=ad>Buy<p>{SECOND}<div class=share-bar>Share</div></main>",
        f"<table><tr><td><a>Home</a><td><h1>Title</h1>{FIRST}<ul><li>{SECOND}</ul></table>",
        f"<div><h1>Title</h1><p>{FIRST}<script>'</p>'</script><ul><a>a</a><a>b</a><a>c</a></ul>{SECOND}</div>",
        f"<div><h1>Title</h1><p>{FIRST}<!-- <p>no --><i hidden>no</i><p style='display: none'>no<p>{SECOND}</div>",
    ],
)
def test_extracts_article_without_boilerplate(article):
    assert (
        extract_single_page_text(
            f"<title>Tab</title><body>{BOILERPLATE_HTML}{article}{BOILERPLATE_HTML}"
        )
        == f"Title\n{FIRST}\n{SECOND}"
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p>  a&nbsp;&amp;lt;\n\t<a href=x>b</a><i>c</i> &#x1F600; 1 < 2 </p><p> </p><p>a</p><p>a &copy"
    assert extract_single_page_text(page) == "a &lt; bc 😀 1 < 2\na\na ©"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div> </div> <li> <a <![ ]> <!-- <? &# x = ' <script> <br/>".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    extract_single_page_text("".join(fragments))


def test_host_consensus_overrides_misleading_page(table, either_size):
    def make_page(page_id, article, comments):
        return f"<body><div class='s-{page_id}'><p>{article}</p></div><div class=t><p>{comments}</p></div>"

    misleading_page = make_page(9, "Short news.", CHATTER)
    rows = [
        (
            page_id,
            f"https://news.example/{page_id}",
            make_page(page_id, prose(page_id), "ok"),
        )
        for page_id in range(5)
    ]
    rows += [
        (5, "http://user@NEWS.example:80/5", misleading_page),
        (6, "https://other.example/", misleading_page),
    ]
    rows += [(7, "https://news.example/7", "<article>Another template.</article>")]
    pages = {
        row.page_id: (row.text, row.by_consensus)
        for row in extract_main_text(table(PAGE_SCHEMA, *rows)).collect()
    }
    assert [pages[page_id] for page_id in (0, 5)] == [
        (prose(0), True),
        ("Short news.", True),
    ]
    assert [pages[page_id] for page_id in (6, 7)] == [
        (CHATTER, False),
        ("Another template.", False),
    ]


def test_preserves_edge_case_pages(table):
    cases = [
        (1, "http://a/", None, ""),
        (2, "http://a/", "", ""),
        (3, None, "plain", "plain"),
        (3, None, "plain", "plain"),
        (None, "not a url", "<nav><a>Home</a></nav><footer>Legal</footer>", ""),
        (4, "", "<p>" + VERY_LONG_TEXT.replace("\n", "<p>"), VERY_LONG_TEXT),
        (5, "http://a/", "<div>" * 20_000 + "deep", "deep"),
        (6, "http://a/", "<div class=ad>Buy now</div><article></article>", ""),
    ]
    pages_df = with_conflicting_columns(
        table(PAGE_SCHEMA + ", text string", *(case[:3] + ("stale",) for case in cases))
    )
    expected = [(page_id, url, text, "mine") for page_id, url, _, text in cases]
    assert collect_sorted(
        extract_main_text(pages_df).select("page_id", "url", "text", "lookup_key")
    ) == collect_sorted(expected)
    assert extract_main_text(table(PAGE_SCHEMA)).collect() == []


def test_extracts_page_wrapped_in_form():
    assert (
        extract_single_page_text(
            f"<form><nav>Home</nav><div><h1>Title</h1><p>{FIRST}</div></form>"
        )
        == f"Title\n{FIRST}"
    )


def test_query_returns_article_element_text(spark, small_dir):
    expected = []
    for page_id, url, page in load_table(spark, small_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    extracted_df = queries.main_texts(spark, small_dir)
    assert collect_sorted(
        extracted_df.select("page_id", "url", "text", "n_chars")
    ) == collect_sorted(expected)


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="row"><div class="col-md-8">{story}</div><div class="col-md-4">{beside}</div></div>',
        '<div id="left">{beside}</div><div id="content">{story}</div>',
        '<div id="left">{beside}</div><div id="entry-{number}">{story}</div>',
        '<div class="c1 x{number:05}">{story}</div><div class="c2 x{number:05}">{beside}</div>',
        "<table><tr><td>{beside}<td>{story}</table>",
        '<div><a href="/a">Sport</a> | <a href="/b">Weather</a> | <a href="/c">Culture</a></div><div>{story}</div>',
    ],
)
def test_excludes_sidebar_without_identifying_markup(table, layout):
    articles = [(f"Title {i}", prose(("story", i), 120)) for i in range(6)]
    pages = [
        layout.format(
            number=i,
            story=f"<h1>{title}</h1><p>{body}</p>",
            beside=f"<p>{prose(i, 15)}</p>",
        )
        for i, (title, body) in enumerate(articles)
    ]
    rows = [
        (f"https://example.org/{i}", f"<body>{page}</body>")
        for i, page in enumerate(pages)
    ]
    extracted = (
        extract_main_text(table("url string, html string", *rows))
        .orderBy("url")
        .collect()
    )
    assert [(row.text, row.by_consensus) for row in extracted] == [
        ("\n".join(article), True) for article in articles
    ]
