import time

import pytest

from tracelens.llm import page_text

#: A made-up page with everything around its article that goes.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li>Menu</li></ul></nav><!-- <p>no</p> --><div class="cookie-notice">Cookies</div>
<article><h1>Head &amp; <b>line</b></h1><p>One<br>two   three<p>Four &eacute;<script>var a="</p>";</script>
<div class="ad">Buy</div><form>Mail</form><div id="comments"><p>First!</p></div></article><footer>End</footer>"""


def test_article_without_its_surroundings():
    assert page_text.main_text(PAGE, set()) == "Head & line\nOne two three\nFour é"
    assert page_text.main_text("", set()) == ""
    assert page_text.main_text("a < b <p>c", set()) == "a < b\nc"


ARTICLE = "<h1>Head</h1><p>The story is told here at some length.</p>"
TOLD = "Head\nThe story is told here at some length."


@pytest.mark.parametrize("page", [
    f'<div class="layout has-sidebar"><article>{ARTICLE}</article><div class="sidebar">Links</div></div>',
    f'<div class="post with-comments">{ARTICLE}</div>',
    f'<section class="related-work">{ARTICLE}</section>',
    f'<section class="share-price">{ARTICLE}</section>',
    f'<section id="menu-of-the-day">{ARTICLE}</section>',
    f'<form action="/"><article>{ARTICLE}</article><button>Send</button></form>',
    f'<div class="banner">{ARTICLE}</div>',
    f'<article>{ARTICLE}</article><article class="comment"><p>First! {"And so on. " * 30}</p></article>',
    f'<article>{ARTICLE}</article><section class="comments"><article>First! {"And so on. " * 30}</article></section>',
    f'<main>{ARTICLE}</main><div class="related"><article>Another story</article></div>',
    f'</i></div><aside>Links</aside>{ARTICLE}',
])
def test_the_article_stays_and_comments_go(page):
    assert page_text.main_text(f"<html><body>{page}</body></html>", set()) == TOLD


@pytest.mark.parametrize("part", ["<div ", "<div>", "</p>", "<div>a", "<!x", "<a b='", '<a b="', "<div><p>x</div></b>", "<li>a<ul>"])
def test_time_grows_with_the_page(part):
    """A megabyte of broken or deeply nested markup takes seconds."""
    start = time.monotonic()
    page_text.main_text(part * (1_000_000 // len(part)), {1})
    assert time.monotonic() - start < 60


def test_containers_that_recur_on_a_host_go(spark):
    def page(i):
        return f"<body><div>Follow us on every channel</div><div><p>Story {i} is told here at some length.</p></div></body>"

    rows = [(i, f"http://a.example/{i}", page(i), 1) for i in range(12)]
    rows += [(20, "http://b.example/", page(20), 1), (21, None, None, 1), (22, "not a url", page(22), 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert got[3] == "Story 3 is told here at some length."
    assert got[20].startswith("Follow us") and got[21] == "" and len(got) == 15
    assert page_text.extract(pages.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div><p>The same story on every page.</p></div></body>"
    pages = spark.createDataFrame([(i, "http://a.example/", page) for i in range(12)], "page_id long, url string, html string")
    assert {r.text for r in page_text.extract(pages).collect()} == {"The same story on every page."}


def test_copies_of_a_page_with_several_containers_keep_their_text(spark):
    parts = ["The first part of the story.", "The second part of it.", "And how it came to an end."]
    page = "<body><article>" + "".join(f"<section><p>{part}</p></section>" for part in parts) + "</article></body>"
    pages = spark.createDataFrame([(i, "http://a.example/", page) for i in range(12)], "page_id long, url string, html string")
    assert {r.text for r in page_text.extract(pages).collect()} == {"\n".join(parts)}


def test_lists_that_recur_by_chance_on_a_large_host_stay(spark):
    def page(i):
        own = "<ul><li>Salt</li><li>Flour</li></ul>" if i % 20 == 0 else ""
        return f"<body><div>Follow us</div><article><p>Recipe {i} is told here at some length.</p>{own}</article><div>Bye</div></body>"

    pages = spark.createDataFrame([(i, "http://a.example/", page(i)) for i in range(240)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert got[20] == "Recipe 20 is told here at some length.\nSalt\nFlour"
