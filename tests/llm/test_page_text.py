import html
import re

import pytest

from regiflow.llm import page_text, queries


def article(page):
    """The article of a stored page, whose markup is known: its headings and paragraphs."""
    inner = re.search(r"<article>(.*?)(</article>|<footer>|$)", page or "<article>", re.S)[1]
    blocks = (" ".join(html.unescape(re.sub(r"<[^>]+>", "", b.replace("<br>", " "))).split()) for b in re.split(r"</?p>|</?h1>", inner))
    return "\n".join(b for b in blocks if b)


def test_stored_pages(spark, odd):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    found = queries.page_texts(spark, odd).collect()
    assert len(found) == len(pages)
    for r in found:
        assert r.text == article(pages[r.page_id]) and r.n_chars == len(r.text)


# Made-up pages without telling element or class names: only comparing pages of the host shows the template.
PAGE = "<body><div><div>Welcome to our site</div><div>Today {0}</div></div><div><div>Story {0}</div><div>More on {0} &amp; others<br>here</div></div><div>All rights reserved</div>"


@pytest.mark.parametrize("broadcast_bytes", [32_000_000, 0])
def test_template_is_learned_from_other_pages(spark, broadcast_bytes):
    rows = [(i, f"http://a.test/{i}", PAGE.format(f"topic {i}")) for i in range(9)]
    rows += [(20, "http://single.test/", PAGE.format("x")), (21, None, "<p>a<p>b <i>c</i>"), (22, "http://a.test/z", None), (0, "http://a.test/0", PAGE.format("topic 0"))]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), broadcast_bytes).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert text[3] == "Today topic 3\nStory topic 3\nMore on topic 3 & others here"
    assert text[20].startswith("Welcome to our site") and text[20].endswith("All rights reserved")
    assert text[21] == "a\nb c" and text[22] == ""


def test_copies_prove_no_template(spark):
    rows = [(i, "http://one.test/", PAGE.format("x")) for i in range(3)]
    rows += [(10 + i, f"http://b.test/{i}", PAGE.format("copy" if i < 7 else f"topic {i}")) for i in range(10)]
    text = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert text[0] == text[2] == page_text.main_text(PAGE.format("x"), None, None)
    assert text[10] == text[16] == "Today copy\nStory copy\nMore on copy & others here"


# Made-up error and shop pages that are shorter than the stories and lack their blocks.
ERROR = "<body><p>Not found {0}</p><p>" + "Nothing is here. " * 35 + "</p>"
SHOP = "<body><ul><li>Buy {0}</li></ul><ol><li>Shop rules</li></ol><p>" + "Ware {0}, " * 60 + "</p>"


@pytest.mark.parametrize("broadcast_bytes", [32_000_000, 0])
def test_each_frequent_layout_has_a_template(spark, broadcast_bytes):
    story = PAGE + "<div>" + "Long story {0}. " * 50 + "</div>"
    pages = [story.format(i) for i in range(100, 106)] + [ERROR.format(1)] + [SHOP.format(i) for i in range(100, 104)]
    rows = [(i, f"http://a.test/{i}", p) for i, p in enumerate(pages)]
    text = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), broadcast_bytes).collect()}
    for i in range(6):
        assert text[i].startswith(f"Today {100 + i}\nStory {100 + i}\nMore on") and "rights" not in text[i] and "Long story" in text[i]
    assert text[6].startswith("Not found 1\nNothing is here.")
    for i in range(7, 11):
        assert text[i].startswith(f"Buy {93 + i}\nWare {93 + i},")


def test_markup_alone():
    page = """<header><h1>Site</h1></header><div class="cookie-notice">OK?</div><main><header><h2>Title</h2></header><p>One <b>two</b>
    three<script>var a = "<p>no</p>";</script><p>4 &lt; 5</main><section id=comments><p>First!</section><form>Name</form><footer>(c)"""
    assert page_text.main_text(page, None, None) == "Title\nOne two three\n4 < 5"
    assert page_text.main_text("<div>" * 5000 + "deep" + "</div>" * 5000, None, None) == "deep"
    assert page_text.main_text("plain < text & more", None, None) == "plain < text & more"


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><p>Story</p></div>',
    '<main class="no-sidebar"><p>Story</p></main>',
    '<article class="post comments-open"><p>Story</p></article>',
    '<article class="social"><p>Story</p></article>',
    '<div class="banner"><div id="menu"><main><p>Story</p></main></div></div>',
    '<form id="page"><div><article><p>Story</p></article></div></form>',
    '<article><p>Story</p><div id="comments"><article class="comment"><p>First!</p></article></div></article>',
    '<div class="sidebar wide"><p>Links</p></div><p>Story</p><div class="ad-banner-2"><p>Buy</p></div>',
])
def test_class_names_never_hide_the_content(page):
    assert page_text.main_text(page, None, None) == "Story"


@pytest.mark.parametrize("page, text", [
    ("<p>a</p><svg/><p>b</p>", "a\nb"),
    ("<p>a</p><svg viewBox='0 0 1 1' /><p>b</p><svg><text>no</text></svg>", "a\nb"),
    ("<p>a</p><object><p>b</p>", "a\nb"),
    ("<p>a</p><script>b<p>c</p>", "a"),
    ('<p class="a"">a</p><p title="x>y">b</p>', "a\nb"),
    ("<p it's>a</p><p title = 'x>y' it's>b</p>", "a\nb"),
])
def test_faulty_markup(page, text):
    assert page_text.main_text(page, None, None) == text


def test_alignment_keeps_order():
    a, b = page_text.parse("<ul><li>x<li>same<li>y</ul>"), page_text.parse("<ul><li>same<li>z</ul>")
    size, pairs = page_text.align(a, b)
    assert ("same", "same") in {(x.text, y.text) for x, y in pairs}
    assert size == 2 + 2 + 2 + 1  # Roots, lists and "same" are alike in their text too; "z" meets another text.


def test_long_pages_align_between_the_blocks_that_they_share():
    def page(name):  # 10,000 rows that differ, around two that are equal and one that is equal in part
        rows = [f"<tr><td>{name}{i}</td></tr>" for i in range(10_000)]
        return f"<div>menu</div>{''.join(rows[:4000])}<p>ask us</p>{''.join(rows[4000 if name == 'a' else 4500:])}<div class=box><p>more</p><p>{name}</p></div><p>bottom</p>"

    a, b = page_text.parse(page("a")), page_text.parse(page("b"))
    page_text.nodes(a)
    pairs = sorted(page_text.align(a, b)[1], key=lambda pair: pair[0].at)
    assert [x.text for x, y in pairs if x.text and x.text == y.text] == ["menu", "ask us", "more", "bottom"]
    assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs) > 19_000


def test_no_pages(spark):
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0
