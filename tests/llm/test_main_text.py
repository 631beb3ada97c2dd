"""Tests for main text extraction on synthetic HTML pages."""

import html
import random
import re

import pytest

from staylens.llm import queries
from staylens.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_main_blocks,
)
from staylens.llm.page_tree import parse_page
from tests.llm.support import LONG_TEXT, generate_random_text, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

ONE, TWO, THREE, NOISE, RANT = (
    generate_random_text(random.Random(n_words), n_words)
    for n_words in (40, 55, 30, 14, 400)
)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
BODY = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = ["Title", ONE, "Short.", TWO, THREE]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Title</h1>{BODY}</article>"
    f"<aside>{RANT}</aside></main><footer>{NOISE}</footer>",
    "named boxes": f'<div id="cookieNotice">{NOISE}</div><div class="page has-sidebar"><div class="post"><h1>Title</h1>'
    f'{BODY}</div><div class="sidebar">{RANT}</div><div id="comments"><p>{RANT}</p><p>{RANT}</p></div></div>',
    "nameless boxes": f"<div><ul>{LINKS}</ul></div><div>{NOISE}</div><div><h1>Title</h1>{BODY}</div>"
    f'<div>{NOISE} <a href="/">Terms</a></div>',
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<tr><td>{NOISE}</table>",
    "title apart from the body": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><div>{BODY}</div></div>",
    "title in the article's header": f"<article><header><h1>Title</h1></header><div>{BODY}</div>"
    f"<footer>{NOISE}</footer></article>",
    "title in a post's header": f'<div class="header"><h1>Site</h1></div><div class="post"><div class="post-header">'
    f"<h1>Title</h1>{NOISE}</div><div>{BODY}</div></div>",
    "sections": f"<nav>{LINKS}</nav><div><h1>Title</h1><section><p>{ONE}</p></section><section><p>Short.</p></section>"
    f"<section><p>{TWO}</p><p>{THREE}</p></section></div>",
    "body split by an advert": f'<h1>Title</h1><div><div class="text"><p>{ONE}</p><p>Short.</p></div>'
    f'<div class="ad-slot">{NOISE}</div><div class="text"><p>{TWO}</p><p>{THREE}</p></div></div>',
    "furniture inside": f'<article><h1>Title</h1><p>{ONE}</p><div class="ad">{NOISE}</div><p>Short.</p><form>{NOISE}'
    f"<input></form><p>{TWO}</p><p hidden>{NOISE}</p><p>{THREE}</p><ul>{LINKS}</ul></article>",
    "page inside a form": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "boxes for paragraphs": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div>",
    "bare body": f"<title>{NOISE}</title><style>p {{}}</style><h1>Title</h1>{BODY}<script>a = '</p>{NOISE}'</script>",
    "unclosed tags": f"<nav><ul><li><a>Home</nav><article><h1>Title</h2><p><b>{ONE}<br><p>Short.<p>{TWO}</i></div>"
    f"<!-- {NOISE} --><![if !IE]><p>{THREE}",
    "comments as articles": f"<main><article><h1>Title</h1>{BODY}</article><section><h2>Readers say</h2>"
    f"<article><p>{RANT}</p></article><article><p>{RANT}</p></article></section></main>",
    "a long nameless box": f"<div><p>{RANT}</p><p>{RANT}</p></div><article><h1>Title</h1>{BODY}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_blocks(LAYOUTS[layout]) == ARTICLE


def test_decodes_entities_and_does_not_split_on_inline_tags():
    page = "<p> Fish &amp;amp;\n\t<b>ch</b>ips&#33; &lt;p&gt;<br>See <a href=x>this</a>.</p><ul><li>a<li>b</ul>c<hr>d"
    assert extract_main_blocks(page) == [
        "Fish &amp; chips! <p> See this.",
        "a",
        "b",
        "c",
        "d",
    ]


def test_links_lower_text_density():
    body, plain, _, linked, _ = parse_page(
        f"<div><b>{ONE}</b></div><div><a>{ONE}</a></div>"
    )
    assert (
        composite_density(plain, body)
        > composite_density(body, body)
        > composite_density(linked, body)
        == 0
    )


@pytest.mark.parametrize(
    "page",
    ["", "<", f"<ul>{LINKS}</ul>", f"<footer>{ONE}</footer>", "<script>x"],
    ids=len,
)
def test_page_without_article_yields_no_text(page):
    assert extract_main_blocks(page) == ([page] if page == "<" else [])


def test_handles_deeply_nested_long_and_malformed_pages():
    assert extract_main_blocks("<div>" * 20_000 + LONG_TEXT) == [LONG_TEXT]
    assert extract_main_blocks("<p><b>word" * 20_000) == ["word"] * 20_000
    tags = (
        re.findall("<[^>]*>", "".join(LAYOUTS.values()))
        + ["<![", "<!", "&#99999999999;", "<a ", "word"] * 99
    )
    rng = random.Random(1)
    for _ in range(3000):
        assert all(extract_main_blocks("".join(rng.choices(tags, k=30))))


def test_each_edge_case_row_yields_one_output_row(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>é</p>"),
        *[(3, "u", LAYOUTS["semantic"])] * 2,
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    actual = collect_sorted_rows(
        extract_main_text(pages.selectExpr("*", "'other' AS text"))
    )
    assert actual == [
        (None, "u", "é"),
        (1, None, ""),
        (2, "u", ""),
        *[(3, "u", " ".join(ARTICLE))] * 2,
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_sample_main_text_matches_article_element(spark, sample_folder):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted_rows(queries.read_table(spark, sample_folder, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.page_main_text(spark, sample_folder)) == expected
