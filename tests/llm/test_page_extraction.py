"""Main text of made-up pages whose names and repetitions could be taken for furniture."""

from __future__ import annotations

import pytest

from equiframe.llm.html_extraction import extract_main_text, page_blocks


@pytest.mark.parametrize("page", [
    '<body class="home has-sidebar"><p>Story</p><div class="sidebar">Links</div></body>',
    '<body class="sidebar"><article class="post share-enabled"><p>Story</p></article></body>',
    '<div class="content with-sidebar"><p>Story</p></div><div class="cookie-notice">Accept</div>',
    '<div class="widget"><article id="share"><p>Story</p></article></div>'])
def test_names_hide_furniture_but_no_main_text(page):
    assert [block["text"] for block in page_blocks(page)] == ["Story"]


def test_copies_keep_their_article_and_large_hosts_lose_their_menus(spark):
    rows = [(i, "http://mirror.example/x", "<div><p>One story</p></div>") for i in range(12)]
    rows += [(100 + i, "http://large.example/x", f"<div>{'<p>Standing line</p>' if i < 60 else ''}<p>Day {i}</p></div>") for i in range(150)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "One story" for i in range(12)} | {100 + i: f"Day {i}" for i in range(150)}


# Made-up pages with the markup that real sites use around and inside their articles.
PAGES = {
    "named link before the story": ('<article><a class="share">Share</a><p>Story</p></article>', ["Story"]),
    "advert within a line": ('<p>Before <span class="ad">x <span>y</span> z</span> after</p>', ["Before after"]),
    "share link never closed": ('<div><p>One <a class="share">Share</p><p>Two</p></div>', ["One", "Two"]),
    "page in a form": ('<form id="page"><div><p>A long story with many words</p></div><div class="search"><p>Find</p></div></form>', ["A long story with many words"]),
    "form below the story": ('<p>A long story with many words</p><form><p>Name</p></form>', ["A long story with many words"]),
    "reader comments": ('<article><p>The story itself</p></article><div id="comments"><article class="comment-body"><p>I like it</p></article></div>', ["The story itself"]),
    "comments without an article around the story": ('<div><p>The story itself</p></div><div id="comments"><article><p>Nice</p></article></div>', ["The story itself"]),
    "related posts inside": ('<article><p>The story itself</p><div class="related-posts"><article><p>Other</p></article></div></article>', ["The story itself"]),
    "compound names": ("".join(f'<div class="{name}"><p>no</p></div>' for name in (
        "ad-container", "related-articles", "newsletter-signup", "widget-area", "main-navigation")) + '<div class="content with-sidebar"><p>Yes</p></div>', ["Yes"]),
    "misleading name around the article": ('<div class="widget"><article><p>The story itself</p></article></div><p>(c)</p>', ["The story itself"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_articles_are_kept_and_furniture_goes(name):
    html, want = PAGES[name]
    assert [block["text"] for block in page_blocks(f"<html><body>{html}</body></html>")] == want


def test_headings_and_cells_may_recur_in_articles(spark):
    page = "<article><h2>Background</h2><p>Story {n} of its own</p><table><tr><td>Yes</td><td>{n}</td></tr></table><p>Follow us everywhere</p></article>"
    rows = [(n, f"https://news.example/{n}", page.format(n=n)) for n in range(60)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {n: f"Background\n\nStory {n} of its own\n\nYes\n\n{n}" for n in range(60)}
