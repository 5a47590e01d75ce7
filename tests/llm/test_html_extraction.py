"""Tests for HTML main-text extraction. All pages here, including their ads and reader comments, are synthetic."""

import html
import itertools
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolag.llm.html_extraction import (
    ExtractionCosts,
    extract_main_text,
    fit_costs,
    extract_page_text,
)
from aerolag.llm.min_cut import min_cut_source_side
from aerolag.llm.queries import extract_pages
from aerolag.runtime import create_local_dataframe
from tests.llm.corpora import generate_text

ONE = generate_text(1, 40)
TWO = generate_text(2, 25)
NOISE = generate_text(3, 70)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n{ONE}\nShort.\n{TWO}"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Some section</a>" * 5 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{NOISE}</aside><footer>{NOISE}</footer>",
    "class names": f"<div id='cookieBanner'>{NOISE}</div><div class='with-sidebar'><div class='post-body'>{ARTICLE_HTML}</div>"
    f"<div class='sidebar'><p>{NOISE}</p></div></div>".replace(NOISE, NOISE[:90]),
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>"
    + f"<div><b>Name</b><p>{NOISE}</p></div>" * 4
    + "</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now<tr><td>All rights reserved</table>",
    "comments inside": f"<article>{ARTICLE_HTML}<section id='comments'>"
    + f"<article><p>{NOISE}</p></article>" * 5,
    "advert inside": "<article>"
    + ARTICLE_HTML.replace("<p>Short", f"<div class='ad'>{NOISE}</div><p>Short")
    + "</article>",
    "header inside": "<article>"
    + ARTICLE_HTML.replace("<h1>", "<header><h1>").replace(
        "</h1>", "</h1><p>A byline</header>"
    ),
    "form around": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form><form><label>{NOISE[:99]}</label></form>",
    "sections": f"<div><h1>Title</h1><div class='t'><p>{ONE}<p>Short.</div><div class='t'><p>{TWO}</div></div>{NAV_LINKS_HTML}",
    "hidden": f"<title>x</title><script>a='</p>'</script><style>p{{}}</style><!-- <p>x -->{ARTICLE_HTML}<p hidden>{NOISE}",
    "site name": f"<div><h1>Site</h1>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>",
    "tagged article": f"<article class='post tag-social'>{ARTICLE_HTML}</article><div id='comments'>{NOISE * 3}</div>",
    "divisions only": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>All rights reserved</div>",
    "open link": f"<nav><a href='/'>Home</nav><article><![if x]>{ARTICLE_HTML}</b></span></article>",
}


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
@settings(deadline=None, database=None, derandomize=True)
def test_min_cut_cost_matches_brute_force(terminals, edges):
    def cut_cost(source_side) -> int:
        terminal_cost = sum(
            abs(capacity)
            for node, capacity in enumerate(terminals)
            if (capacity > 0) != (node in source_side)
        )
        return terminal_cost + sum(
            capacity
            for u, v, capacity in edges
            if (u in source_side) != (v in source_side)
        )

    subsets = (
        subset for size in range(8) for subset in itertools.combinations(range(7), size)
    )
    assert cut_cost(min_cut_source_side(terminals, edges)) == min(
        map(cut_cost, subsets)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_fitted_costs_generalize_to_unseen_layouts(spark):
    pages = list(LAYOUTS.values())
    training_rows = [(page, ARTICLE_TEXT) for page in [*pages[:7], "", None]]
    costs = fit_costs(
        create_local_dataframe(spark, training_rows, "html string, text string")
    )
    assert costs != ExtractionCosts() and {
        extract_page_text(page, costs) for page in pages[7:]
    } == {ARTICLE_TEXT}


def test_pairwise_costs_keep_link_that_classifier_alone_drops():
    page = f"<article><p>{ONE}<p><a href='/s'>The source</a><p>{TWO}</article>"
    assert extract_page_text(page) == f"{ONE}\nThe source\n{TWO}"
    assert (
        extract_page_text(page, ExtractionCosts(adjacent=0, siblings=0, cousins=0))
        == f"{ONE}\n{TWO}"
    )


def test_decodes_html_entities_and_joins_words_across_inline_tags():
    assert (
        extract_page_text(
            "<p> a&amp;b\n &lt;i&gt;&nbsp;<b>un</b>usual &#233;<br>next</p>"
        )
        == "a&b <i> unusual é\nnext"
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <b> </b> <svg> <![ <!-- < & &#x0; <h1> x".split()
        )
    )
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_handles_malformed_html(parts):
    assert all(
        line == line.strip() for line in extract_page_text("".join(parts)).split("\n")
    )


def test_handles_edge_case_long_and_duplicate_pages(spark):
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}",
        ARTICLE_HTML,
        ARTICLE_HTML,
        "<div>" * 5_000 + "deep",
        "<article>" + f"<p>{TWO}" * 5_000,
    ]
    df = create_local_dataframe(
        spark,
        [(None, page, "old") for page in pages],
        "page_id long, html string, text string",
    )
    expected = [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "deep",
        "\n".join([TWO] * 5_000),
    ]
    assert extract_main_text(df).collect() == [(None, text) for text in expected]
    assert extract_main_text(df.filter("page_id > 0")).isEmpty()


def test_extract_pages_returns_article_element_text(spark, medium_dir):
    expected = {}
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in extract_pages(spark, medium_dir).collect()
    } == expected
