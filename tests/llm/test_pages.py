"""Article extraction and URL rules on made-up pages and addresses."""

from __future__ import annotations

import pytest

from carelake.llm.main_text import main_text, with_main_text
from carelake.llm.url_rules import SITE_RULES, UrlRule, host_word_rule, judge_urls


@pytest.mark.parametrize("page, article", [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>a<p>b &lt;i&gt;", "a b <i>"),
    ("<body><header><nav><a href=x>Home</a></nav></header><article><h1>Ti<b>tle</b></h1><p>Long enough text.<p>Short."
     "</article><div class=ad>Buy</div><footer>(c)</footer>", "Title Long enough text. Short."),
    ("<body><div id='cookie-notice'>We use cookies</div><div><h2>A</h2><p>Some text&nbsp;that  goes on, and on.</p></div>"
     "<div class='comments'><p>Great article, thanks a lot for it!</p></div><form>Search</form>"
     "<script>var t='</p><p>no';</script>", "A Some text that goes on, and on."),
    ("<body><div><a href=x>Home</a> <a href=y>News</a></div><section><p>First part of it.</p><p>It goes on here.</p></section>"
     "<section><p>Second part of it.</p><p>It ends here, at last.</p></section>",
     "First part of it. It goes on here. Second part of it. It ends here, at last."),
    ("<body><div class='content-sidebar-wrap'><main class='no-sidebar'><article class='post category-reviews'>"
     "<p>A long review of a book.</p><div class='share'>Share</div></article></main></div>", "A long review of a book."),
    ("<body><article><p>A long paper on one thing and another.</p><section id='related-work'><p>Earlier papers.</p></section>"
     "<div class='social-history'><p>The town's clubs.</p></div><div class='related-stories'><a href=x>More</a></div>"
     "<div class='comment-list'>Nice!</div></article>",
     "A long paper on one thing and another. Earlier papers. The town's clubs."),
    ("<p>" + "İ" * 40 + "</p><script>x</script><p>Son paragraf.</p>", "İ" * 40 + " Son paragraf."),
    ("<body><div class='ad'>Much longer than the article is this.</div><article><p>Short.</article>", "Short."),
])
def test_main_text(page, article):
    assert main_text(page) == article


def test_with_main_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, "<p>hi", "y"), (None, "<p>" * 3000 + "deep", None)],
                                  "page_id long, html string, text string")
    assert [r.text for r in with_main_text(pages).collect()] == ["", "hi", "deep"]
    assert with_main_text(pages.limit(0)).count() == 0


def test_rules(spark):
    urls = ["http://a.net/x", "https://WWW.Example.net/en/1", "http://example.net/de/", "http://notexample.com/de/1",
            "http://m.example.com/de/?q", "http://x.org/fr", "http://free-bets.org/en/", "http://a.net", "nonsense", None,
            "http://alphabets.org/", "http://x.org/any/7"]
    rules = SITE_RULES + (host_word_rule("bets"), UrlRule("digit", "block", "/[0-9]$", (), listed=False))
    pages = spark.createDataFrame([(u,) for u in urls * 2], "url string")
    found = {r.url: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {urls[0]: ("net/", "block"), urls[1]: ("example.net/en/", "allow"), urls[2]: ("net/", "block"),
                     urls[3]: (None, "block"), urls[4]: ("example.com/de/", "block"), urls[6]: (None, "block"),
                     urls[11]: (None, "block")}
    assert judge_urls(pages.limit(0), rules).count() == 0
