"""Main text of odd and malformed pages."""

from __future__ import annotations

import time

import pytest

from deckhand.llm.pages import extract_text, main_text


def text_of(html: str) -> str:
    return main_text(html, None, lambda keys: [False] * len(keys))


PROSE = "<p>Long text of the article, which is most of the page.</p><p>And one more part.</p>"


@pytest.mark.parametrize(("html", "want"), [
    # The whole article stands in an element with a telling name.
    (f'<div class="menu">Home</div><div class="post has-comments"><h1>Title</h1>{PROSE}</div>',
     "Title\nLong text of the article, which is most of the page.\nAnd one more part."),
    (f'<div class="comments">{PROSE}</div><p>x</p>', "Long text of the article, which is most of the page.\nAnd one more part.\nx"),
    ('<article><div class="header"><h1>Title</h1>By me</div><p>One</p><div class="share-price">Up 3</div>'
     '<div class="share-buttons">Share</div></article>', "Title\nBy me\nOne\nUp 3"),
    ('<div class="widget"><h1>Title</h1></div><p>Some text that is longer</p>', "Title\nSome text that is longer"),
    # Readers' comments are often articles in the article.
    ("<article><h1>Title</h1><p>One</p><section><article><p>I liked it</p></article></section></article>", "Title\nOne"),
    ("<main><article><p>One</p></article><article><p>Two</p></article></main>", "One\nTwo"),
    # Broken quotes and tags.
    ("<p title='it's>One</p><p class=\"a>b\">Two</p>", "One\nTwo"),
    ("<p title=\"never closed>One</p><p>Two</p>", "One\nTwo"),
    ("a < b <p>c", "a < b\nc"), ("one <b", "one <b"), ("x</i></div>y", "x\ny"), ("", ""),
])
def test_text_of_marked_up_pages(html, want):
    assert text_of(html) == want


@pytest.mark.parametrize("unit", ["<b title='", "<div></i>", "<b '>'", "<i><h1>", "<p><i>", "<", "<!--", "</", "<a b='>'",
                                  "<div class='ad'>x", "<title>", "&amp", "<td>", "<li><span>"])
def test_time_grows_with_the_length_of_malformed_pages(unit):
    began = time.process_time()
    text_of(unit * (300_000 // len(unit)))
    assert time.process_time() - began < 5


def test_menus_of_small_hosts_and_of_sections_are_template(spark):
    def page(i: int, menu: str) -> str:
        return f"<div><p>{menu}</p></div><p>page {i} says its own</p>"

    rows = [(i, "http://small.example/", page(i, "small menu")) for i in range(6)]
    rows += [(i, f"http://large.example/{'news' if i < 120 else 'shop'}/{i}", page(i, "news" if i < 120 else "shop"))
             for i in range(100, 400)]
    # Few pages in common, on a large host and on a small one, are no template.
    rows += [(i, f"http://other.example/{i}", page(i, "said twice" if i % 9 == 0 else f"text {i}")) for i in range(500, 518)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    for i, _, html in rows:
        own = f"page {i} says its own"
        assert found[i] == (own if i < 500 else f"{'said twice' if i % 9 == 0 else f'text {i}'}\n{own}"), html
