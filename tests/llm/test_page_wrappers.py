"""Wrapper inference and extraction on small made-up web pages."""

import random

from vitrine.llm import page_wrappers
from vitrine.llm.page_wrappers import merge, page_wrapper, pattern, read_page

MENU = '<nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>'


def _wrapper(*pages):
    wrapper = page_wrapper(read_page(pages[0]))
    for page in pages[1:]:
        wrapper = merge(wrapper, page_wrapper(read_page(page)))
    return pattern(wrapper)


def _texts(spark, pages):
    rows = [(i, url, html, "x") for i, (url, html) in enumerate(pages)]
    found = page_wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    rows = sorted(found.collect())
    assert [(r.page_id, r.url) for r in rows] == [(i, url) for i, (url, _) in enumerate(pages)]
    assert all(r.n_chars == len(r.text) for r in rows)
    return [r.text for r in rows]


def test_mismatches_become_optional_or_repeated():
    assert _wrapper("<h1>a</h1><p>b</p>", "<h1>c</h1><p>d</p>") == "page[h1[#text] p[#text]]"
    assert _wrapper("<h1>a</h1><p>b</p>", "<h1>a</h1><hr><ul><li>x</ul><p>d</p>") == "page[h1[#text] ul[li[#text]]? p[#text]]"
    assert _wrapper("<p>a<p>b<p>c", "<p>a") == "page[(p[#text])+]"
    assert _wrapper("<h2>a</h2><p>b</p><h2>c</h2><p>d</p><footer>e</footer>") == "page[(h2[#text] p[#text])+ footer[#text]]"


def test_article_is_read_without_what_surrounds_it(spark):
    article = ('<article class="post has-comments"><header><h1>Title &amp; more</h1></header><p>One\n <b>bo</b>ld <a href="x>y">link</a>'
               '<br>next</p><div class="ad">Buy</div><ul><li>x &lt; 3<li>y</ul>%s<p>End&nbsp;&#33;'
               '<section id="comments"><article class="comment"><p>First!</p></article></section></article>')
    page = (f"<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class='with-sidebar'>{MENU}"
            f"<script>x = '</p><article>no</article>';</script><!-- <p>no</p> --><div class='cookie-notice'>Accept</div>"
            f"<div class='main-with-sidebar'>{article}</div><aside>Side</aside><footer>&copy; us</footer></body></html>")
    host = "https://user@News.example.org:80/a?b"
    expected = "Title & more\nOne bold link next\nx < 3\ny\n{}End !"
    got = _texts(spark, [(host, page % ""), (host, page % "<h2>Sub</h2>"), ("http://news.example.org", page % ""),
                         (host, None), (host, ""), (None, "<p>plain"), (host, (page % "").partition("<li>y")[0])])
    assert got[:6] == [expected.format(""), expected.format("Sub\n"), expected.format(""), "", "", "plain"]
    assert got[6] == "Title & more\nOne bold link next\nx < 3"


def test_pages_without_article_leave_out_what_all_pages_share(spark):
    page = ("<div><a href=a>Home</a> <a href=b>Shop</a></div><div><h1>{0}</h1><p>{0} text</p><p>more {0}</p></div>"
            "<div>All rights reserved</div>")
    assert _texts(spark, [("http://a.example", page.format(w)) for w in ("one", "two", "three", "four")]) == [
        f"{w}\n{w} text\nmore {w}" for w in ("one", "two", "three", "four")]
    same = "<p>only text</p>"
    assert _texts(spark, [("http://b.example", same)] * 4) == ["only text"] * 4


def test_no_text_of_an_article_is_lost(spark):
    rng = random.Random(3)
    pages, expected = [], []
    for n in range(60):
        blocks = [(rng.choice(["p", "h2", "ul><li", "blockquote", "div", "table><tr><td", "pre", "x-card"]), f"w{n}_{i} é")
                  for i in range(rng.choice([0, 1, 5, 80]))]
        body = "".join(f"<{tag}>{text}</{tag.split('>')[0]}>" for tag, text in blocks)
        pages.append(("http://c.example/" + str(n), f"{MENU}<article>{body}</article><footer>{n}</footer>"))
        expected.append("\n".join(text for _, text in blocks))
    assert _texts(spark, pages) == expected


def test_broken_and_deep_markup_ends():
    for html in ("<a" * 50_000, "<p>" * 50_000, "<div>" * 50_000 + "x", '<p title="' * 5000, "<script>" * 5000, "</div>" * 9, "<"):
        read_page(html)
    assert pattern(read_page("a < b <3")) == "page[#text]"
