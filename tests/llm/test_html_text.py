"""Tests for main text extraction across page layouts. All pages are synthetic."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderstrata.llm import queries
from orderstrata.llm.html_text import (
    Weights,
    max_sum_subarray,
    fit_weights,
    extract_main_text,
)
from tests.llm.builders import collect_by_id, make_random_text, read_column_by_key

TITLE = make_random_text(0, 6)
FIRST = make_random_text(1, 60)
SECOND = make_random_text(2, 40)
CHATTER = make_random_text(3, 14)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"{TITLE}\n{FIRST}\n{SECOND}\nEnd."
NAV_LINKS_HTML = "<ul>" + '<li><a href="/x">Some other page</a>' * 8 + "</ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{make_random_text(4, 300)}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><footer>{CHATTER}</footer>""",
    "classes": f"""<div class="cookie-notice"><p>{CHATTER}</p></div><div id=menu>{NAV_LINKS_HTML}</div>
        <div class="page has-sidebar"><div class="post-body">{ARTICLE_HTML}</div>
        <div class='sidebar'><p>{CHATTER}</p></div></div>""",
    "no hints": f"""<div class="a1"><div>{NAV_LINKS_HTML}</div></div><div><p>{CHATTER}</p></div>
        <div class="b2"><div>{ARTICLE_HTML}</div></div><div><div><a href="/u">Kim</a><p>{CHATTER}</p>
        </div></div><div>{NAV_LINKS_HTML}</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr>
        <tr><td colspan=2>All rights reserved</td></tr></table>""",
    "embedded furniture": f"""<article><header><h1>{TITLE}</h1><a href="/u">By Kim</a></header>
        <div class="share">{NAV_LINKS_HTML}</div><p>{FIRST}<div class="ad">{CHATTER}</div><p>{SECOND}</p>
        <form><label>Mail</label><input><button>Go</button></form><p hidden>Secret</p><p>End.""",
    "one big form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "next to the article": f"""<main><div><p>{CHATTER}</p></div><article>{ARTICLE_HTML}</article>
        <div><p>{CHATTER}</p></div></main>""",
}


@pytest.fixture(scope="module")
def weights(spark, corpus):
    return fit_weights(queries.read_table(spark, corpus, "pages"))


@given(st.lists(st.integers(-5, 5)))
def test_max_sum_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[max_sum_subarray(scores)]) == max([0, *sums])


def test_max_sum_subarray_prefers_first_and_shortest_on_ties():
    assert max_sum_subarray([0, 1, -1, 3, 0, -9, 3]) == slice(3, 4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert (
        extract_main_text(f"<html><body>{LAYOUTS[layout]}</body></html>", weights)
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<nav>Home</nav><article> </article><footer>Bye</footer>", ""),
        ("just text, 1 < 2", "just text, 1 < 2"),
        ("<P>a&amp;amp;b &lt;p&gt; &#233;&#x41;&nbsp;\n\t z", "a&amp;b <p> éA z"),
        (
            "<p>un<b>bro</b>ken <a title='>'>link</a><br>next line",
            "unbroken link\nnext line",
        ),
        (
            "<title>No</title><p>one<!-- <p>no --><script>'</p>'</script> two<style>p{}",
            "one two",
        ),
        ("</div></p><p>stray tags</b></p><p class='open", "stray tags"),
        (f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;", "� A"),
    ],
    ids=range(8),
)
def test_handles_markup_edge_cases(weights, page, text):
    assert extract_main_text(page, weights) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/\"'=&; ", "p", "h1", "article", "nav", "script", "<!--"])
    )
)
def test_malformed_markup_does_not_raise(fragments):
    text = extract_main_text("".join(fragments), Weights())
    assert text == text.strip()


@pytest.mark.parametrize(
    "unit", ["<div>", "</div>", "<a b='", "<!--", "<script ", "<", "<p>a "]
)
def test_large_adversarial_pages_parse_in_linear_time(unit):
    assert extract_main_text(f"<p>{FIRST}</p>{unit * 50_000}", Weights()).startswith(
        FIRST
    )


def test_weights_are_learned_from_labelled_pages(spark):
    def make_page(seed):
        boilerplate = f"<div><ul><li>{make_random_text(seed, 40)}</ul></div>"
        article = f"<div>{ARTICLE_HTML}</div>"
        return (
            seed,
            boilerplate + article + boilerplate,
            len(boilerplate),
            len(boilerplate + article),
        )

    schema = "page_id long, html string, content_start int, content_end int"
    edge_case_rows = [(None, None, 0, 5), (99, "<p>unlabelled", None, None)]
    fitted_weights = fit_weights(
        spark.createDataFrame([*map(make_page, range(40)), *edge_case_rows], schema)
    )
    held_out_page = make_page(100)[1]
    assert (
        extract_main_text(held_out_page, Weights())
        != EXPECTED_TEXT
        == extract_main_text(held_out_page, fitted_weights)
    )
    assert all(
        (weight > 0) == (kind == "word")
        for (kind, _, _), weight in fitted_weights.items()
    )


def extract_article_text(page: str) -> str:
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_accuracy_on_held_out_pages_without_semantic_markup(weights, data_root):
    pages = list(read_column_by_key(data_root / "sf0.1", "pages", "html").values())[
        -300:
    ]
    stripped_pages = (
        re.sub(r'\b(article|nav|footer|div class="ad")>', "div>", page)
        for page in pages
    )
    is_correct = [
        extract_main_text(stripped, weights) == extract_article_text(page)
        for stripped, page in zip(stripped_pages, pages, strict=True)
    ]
    assert sum(is_correct) >= 0.95 * len(pages)


def test_page_texts_query_returns_article_text(spark, corpus):
    urls, pages = (
        read_column_by_key(corpus, "pages", column) for column in ("url", "html")
    )
    texts = {page_id: extract_article_text(page) for page_id, page in pages.items()}
    actual = collect_by_id(queries.page_texts(spark, corpus), "page_id")
    assert actual == {
        page_id: (page_id, urls[page_id], text, len(text))
        for page_id, text in texts.items()
    }
