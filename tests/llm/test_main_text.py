"""Main text of web pages. The pages are made up for the tests."""

from __future__ import annotations

import pytest

from pantry.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>Shop</title><style>p { color: red }</style><script>if (a < b) { show("<p>no</p>") }</script></head>
<body><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li><li>News</li></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<div id="content"><h2>Bread &amp; butter</h2><p>First   paragraph with <b>bold</b>
words &lt;here&gt;.</p><div class="ad">Buy now!</div><p>Second paragraph, which is also quite long, ends here.</p></div>
<div class="comments"><p>First comment by a reader, which is long enough to look like text.</p></div>
<aside>Other stories</aside><form><input name="q">Search</form><footer>Imprint</footer></body></html>"""
TEXT = "Bread & butter First paragraph with bold words <here>. Second paragraph, which is also quite long, ends here."


def test_only_the_article_is_left():
    assert main_text.main_text(PAGE) == TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        ("plain text only", "plain text only"),
        ("<p>one<p>two &nbsp; three", "one two three"),
        ("<p>kept</p><!-- <p>gone</p> -->", "kept"),
        ("<p>kept</p><a href='x", "kept"),
    ],
)
def test_odd_pages(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize(
    "around",
    [
        '<div class="content-sidebar-wrap"><main>{}</main><div class="related"><article>Another story</article></div></div>',
        '<div class="site-content no-sidebar"><article>{}</article></div>',
        '<main class="no-sidebar">{}</main>',
        '<form action="/"><div id="page">{}</div></form>',
        '<form><div class="has-banner"><nav>Home</nav>{}<div class="ad">Buy now!</div></div></form>',
        '<div>{}</div><div class="comments"><p>' + "A reader has much to say about this. " * 5 + "</p></div>",
    ],
)
def test_wrappers_of_the_article_stay(around):
    inside = '<h1>Bread</h1><p>A paragraph that is long enough to be text.</p><div class="share"><div>Share</div> this</div><p>It ends here, after a few more words.</p>'
    page = f"<body><nav>Home</nav>{around.format(inside)}<footer>Imprint</footer></body>"
    assert main_text.main_text(page) == "Bread A paragraph that is long enough to be text. It ends here, after a few more words."


LONG = "A paragraph of the article that goes on for quite some time. " * 4
AD = '<div class="ad"><div>Buy now!</div></div>'


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<div><p>{LONG}</p>{AD}<p>Notes</p>{AD}<p>The end.</p></div>", f"{LONG}Notes The end."),
        (f"<div><div>{LONG}</div>{AD}<div>The end.</div></div>", f"{LONG}The end."),
        (f"<div><p>{LONG}</p></div><nav>Home</nav><h2>Part two</h2><nav>Home</nav><div><p>{LONG}</p></div>", f"{LONG}Part two {LONG}".strip()),
        (f"<article><p>{LONG}</p></article><p>Site news</p><article>Correction.</article>", f"{LONG}Correction."),
        (f"<div><p>{LONG}</p><p>The end.</p></div>{AD}<div>All rights reserved</div>", f"{LONG}The end."),
    ],
)
def test_short_blocks_of_the_article_stay(page, text):
    assert main_text.main_text(f"<body>{page}</body>") == text


STORY = "".join(f"<p>{LONG}</p><p>A short one.</p>" for _ in range(3))
NAMELESS = (
    "<body><div><ul><li>Home</li><li>News</li><li>Sport</li></ul></div><div>Buy a new bicycle today!</div>"
    f"<div><h1>Bread</h1>{STORY}</div><div>(c) 2020 Example Press, all rights reserved</div></body>"
)


def test_the_article_is_found_without_names():
    assert main_text.main_text(NAMELESS) == "Bread " + " ".join([f"{LONG}A short one."] * 3)


def test_dense_lines_lie_between_surge_and_dive():
    lines = main_text.page_lines(NAMELESS)
    assert [line.text for line in lines if line.text][:4] == ["Home", "News", "Sport", "Buy a new bicycle today!"]
    assert [line.text for line in main_text.dense_lines(lines)] == ["Bread", *[LONG.strip(), "A short one."] * 3]
    # Names decide nothing about lines that are as dense as the article.
    even = [main_text._Line(text) for text in ("one", "two", "", "", "", "six")]
    assert [line.text for line in main_text.dense_lines(even)] == ["one", "two", "six"]


def test_broken_markup_takes_no_longer():
    for part in ("<", "<a ", "<!--", "<div class='ad'>", "<script>", "<p \"'"):
        main_text.main_text(part * 50_000)
    main_text.main_text("<div class='ad'>" * 50_000 + "<article>text" + "</div>" * 50_000)


def test_rows_and_columns_stay(spark):
    pages = spark.createDataFrame([(1, PAGE, "old", 0), (1, PAGE, "old", 0), (2, None, None, None)], "page_id int, html string, text string, url int")
    got = main_text.extract_main_text(pages)
    assert got.columns == pages.columns
    assert sorted(r["text"] for r in got.collect()) == ["", TEXT, TEXT]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
