"""Main texts of pages whose content is known."""

from __future__ import annotations

import re
import time
from html import unescape

from activitylake.llm import main_text
from tests.conftest import tables

PAGE = """<!doctype html><html><head><title>Title</title><style>p{{}}</style><script>var t = "</p><p>no";</script></head><body>
<header class="top"><p>Site name</p></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site and you agree to them.</p></div>
{0}<aside><p>Other things to read on a long list of pages.</p></aside>
<footer>&copy; Site <p>All rights</p></footer></body></html>"""
ARTICLE = """<h1>A <b>head</b>line &amp; more</h1><p>First,  <i>sec</i>ond
 third.<br>Fourth<p>One.<p>Two.<form><p>Your mail</p><input name=x></form><ul><li>item <a href='#'>link</a></ul><p title="a > b">a &lt; b</p>"""
TEXT = "A headline & more First, second third. Fourth One. Two. item link a < b"


def test_pages_of_the_table(spark):
    folder = tables("sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = main_text.page_texts(spark, folder).collect()
    assert len(rows) == len(html)
    for r in rows:
        inside = html[r.page_id].split("<article>")[1].split("</article>")[0]
        expected = " ".join(unescape(re.sub(r"</?(?:p|h1|br)>", " ", inside).replace("<b>", "")).split())
        assert r.text == expected and r.n_chars == len(expected)


def test_boilerplate_of_many_kinds():
    weights: dict[str, float] = {}
    for wrapped in (f"<article>{ARTICLE}</article>", f'<div class="post">{ARTICLE}</div>', f"<main><section>{ARTICLE}</section></main>"):
        comments = '<div id="comments"><p>A reader says many words here, more than the text itself has, and goes on and on.</p></div>'
        assert main_text.main_text(PAGE.format(wrapped + comments), weights) == TEXT


def test_long_boilerplate_within_an_article():
    # A made-up reader comment and link list, both longer than the text around them.
    for between in ('<div class="comments"><p>' + "A reader writes much. " * 50 + "</p></div>", "<aside><ul>" + "<li><a href=x>Other</a>" * 300 + "</ul></aside>"):
        for name in ("article", "main", "div", "section"):
            page = PAGE.format(f"<{name}><p>The first part.</p>{between}<p>The second part.</p></{name}>")
            assert main_text.main_text(page, {}) == "The first part. The second part."


def test_content_within_elements_that_look_like_boilerplate():
    head, body = PAGE.split("<body>")
    body = body.replace("</body></html>", "")
    for wrapper in ('<form id="aspnetForm">{}</form>', '<div class="layout with-sidebar">{}</div>', '<form><div class="has-menu">{}</div></form>'):
        for inner in ("<article>{}</article>", "<main>{}</main>", '<div class="post">{}</div>'):
            html = head.format() + "<body>" + wrapper.format(body.format(inner.format(ARTICLE.replace("<form>", "<aside>").replace("</form>", "</aside>"))))
            for weights in ({}, {">form": -1.0, ">div.layout.sidebar.with": -1.0}):
                assert main_text.main_text(html, weights) == TEXT, (wrapper, inner)


def test_parts_of_an_article_with_telling_names_stay():
    parts = ['<h2 id="related-work">Related work</h2>', '<h2 id="sharing-data">Sharing data</h2>', '<p id="menu-of-the-day">Soup.</p>']
    parts += ['<section class="social-history"><p>Long ago.</p></section>', '<div class="alert alert-info">Mind the step.</div>']
    gone = '<div class="related-posts">Other posts</div><ul id="share_buttons"><li>Share</ul><div class="cookie-notice box">Cookies!</div>'
    for name in ("article", 'div class="post"'):
        page = PAGE.format(f"<{name}><p>First part.</p>{''.join(parts)}{gone}<p>Last part.</p></{name.split()[0]}>")
        assert main_text.main_text(page, {}) == "First part. Related work Sharing data Soup. Long ago. Mind the step. Last part."


def test_tags_that_are_never_closed_take_no_longer():
    for tags in ("<font>some words<br>", "<div>some words</b>", "<li><font>some words", "<table><div>some words"):
        start = time.process_time()
        assert main_text.main_text(tags * 50_000, {}).count("some words") == 50_000
        main_text.count_page(tags * 50_000)
        assert time.process_time() - start < 20, tags


def test_text_after_comments_is_not_joined_to_the_article():
    # A made-up reader comment, longer than the text before it.
    comments = '<div id="comments"><p>' + "A reader writes much. " * 50 + "</p></div>"
    page = PAGE.format(f'<div class="post">{ARTICLE}</div>{comments}<div class="last">Made with care.</div>')
    assert main_text.main_text(page, {}) == TEXT


def test_articles_within_comments_are_no_content():
    # Made-up reader comments, each in an article element of its own.
    comments = '<section id="comments">' + "<article><p>A reader says many more words than the text has.</p></article>" * 9 + "</section>"
    for inner in ("<article>{}</article>", '<div class="post">{}</div>'):
        assert main_text.main_text(PAGE.format(inner.format(ARTICLE) + comments), {}) == TEXT


def test_labelled_pages_with_more_boilerplate_than_content(spark):
    # Made-up pages: the comments and the menu hold most of the words.
    rest = '<div class="talk"><p>' + "A reader says this. " * 60 + "</p></div>"
    page = "<html><body><div class=page><ul class=top>" + "<li><a href=x>Other page</a>" * 40 + "</ul>{}" + rest + "</div></body></html>"
    text = " ".join(f"Sentence {i} of the text." for i in range(20))
    pages = [(i, page.format(f"<article><h1>Title {i}</h1><p>{text}</p></article>")) for i in range(5)]
    frame = spark.createDataFrame(pages, "page_id long, html string")
    weights = main_text.learned_weights(frame, "page_id", "html")
    assert [main_text.main_text(html, weights) for _, html in pages] == [f"Title {i} {text}" for i in range(5)]


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "plain words"), (4, "<p>never <b>closed"), (5, "a < b <"), (6, '<p title="x>y'), (None, PAGE.format("")), (4, "<p>never <b>closed")]
    frame = spark.createDataFrame([(i, h, "x") for i, h in pages], "page_id long, html string, text string")
    weights = main_text.learned_weights(frame, "page_id", "html")
    got = frame.select("page_id", main_text.extracted(frame.html, weights).alias("t")).collect()
    assert [r.t for r in got] == ["", "", "plain words", "never closed", "a < b <", "y", "", "never closed"]
    assert main_text.main_text("<div>" * 3000 + "deep " * 50_000, weights) == ("deep " * 50_000).strip()
