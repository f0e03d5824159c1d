"""Main text of made-up pages in several layouts, of broken pages and of held-out labelled ones."""

import time

import pytest

from icuspark.llm import main_text
from icuspark.llm.labelled_pages import made_up_pages

# All pages below are made up for these tests.
NEWS = """<!doctype html><html><head><title>River news</title><style>p{color:red}</style></head><body>
<div id="cookie-banner">We use cookies to improve this site. <button>Accept all</button></div>
<header class="site-header"><a href="/">River Herald</a><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav></header>
<article class="story"><h1>Bridge opens &amp; traffic moves</h1>
<p>The new bridge over the river opened on Monday,
   after three years of work.<br>Thousands came.</p>
<div class="ad">Buy one lamp, get one free.</div>
<p>Traffic in the old town fell by a third, the council said.</p></article>
<section class="comments"><h3>Reader comments</h3><div class="comment"><b>Anna</b><p>I love this bridge, it was about time.</p></div>
<div class="comment"><b>Joe</b><p>Too expensive, if you ask me. Who pays for it?</p></div></section>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Mayor resigns</a><li><a href="/2">Storm ahead</a></ul></aside>
<footer>&copy; 2024 River Herald. All rights reserved.</footer><script>var a = "</p><p>not text";</script></body></html>"""
NEWS_TEXT = """Bridge opens & traffic moves

The new bridge over the river opened on Monday, after three years of work. Thousands came.

Traffic in the old town fell by a third, the council said."""
BLOG = """<html><body><div class="wrapper"><div class="menu"><a href=/>Home</a> | <a href=/about>About</a></div>
<form action="/s" class="search-form"><label>Search this blog</label><input name=q></form>
<div class="post-content"><h2>Baking bread</h2><p>Flour, water and salt are all it takes.</p><ul><li>Mix the dough.</li><li>Let it rest.</li></ul>
<p>Bake it for forty minutes&#33;</p></div>
<div class="share-buttons"><a href="#">Share</a><a href="#">Pin</a></div>
<ol class="comment-list"><li><p>Mine came out flat, what did I do wrong?</p></li></ol>
<div class="site-footer">Written with care. <a href="/terms">Terms</a></div></div></body></html>"""
BLOG_TEXT = "Baking bread\n\nFlour, water and salt are all it takes.\n\nMix the dough.\n\nLet it rest.\n\nBake it for forty minutes!"


@pytest.fixture(scope="module")
def field():
    return main_text.fit(made_up_pages())


def test_articles_of_pages(spark, field):
    menu_only = '<body><nav><a href="/">Home</a></nav><footer>&copy; nobody</footer></body>'
    rows = [(1, NEWS, NEWS_TEXT), (2, BLOG, BLOG_TEXT), (2, BLOG, BLOG_TEXT), (3, None, ""), (4, "", ""), (5, menu_only, ""),
            (6, NEWS[:NEWS.index("after three")], NEWS_TEXT[:NEWS_TEXT.index(" after three")]),
            (7, "<article>" + "<p>One more sentence is here.</p>" * 20_000 + "</article>", "\n\n".join(["One more sentence is here."] * 20_000))]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    extract = main_text.extractor(spark, field)
    for page_id, got, expected in pages.select("page_id", extract("html"), "text").collect():
        assert got == expected, page_id
    assert pages.limit(0).select(extract("html")).count() == 0


def test_held_out_pages(field):
    right = total = 0
    for page in made_up_pages(300, seed=7):
        blocks = main_text.leaf_blocks(page)
        right += sum(kept == b.label for kept, b in zip(field.decode(blocks), blocks))
        total += len(blocks)
    assert right / total > 0.97


def test_broken_markup_takes_one_pass(field):
    start = time.monotonic()
    for part in ("<", "<!--", "<a ", "<div>", "</p", "<p x='", "<script><", "&", '<p class="'):
        main_text.main_text(part * 50_000, field)
    assert time.monotonic() - start < 20
