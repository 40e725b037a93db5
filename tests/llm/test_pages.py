"""Main text of pages: templates with everything around the article, broken markup, odd rows. All pages are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsift.llm.pages import extract_main_text, main_text, page_texts
from tests.conftest import data_dir

LONG = "The ferry crosses the bay twice a day, and in summer the children wave from the upper deck."
AROUND = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
<body class="page"><header><h2>Site name no</h2></header><nav><ul><li><a href="/">Home no</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, no no no no no no no no no no no no no no no no no.</p></div>
<div id="sidebar"><p>Popular no, %s</p></div>
%s
<section id="comments"><h3>2 comments no</h3><p>%s</p></section><form><label>Mail no</label><input name="x"></form>
<footer>&copy; no <a href="/imprint">Imprint no</a></footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", 'div class="content"', "td", 'div id="post-12"'])
def test_article_without_its_surroundings(tag):
    body = (f"<{tag}><h1>A day &amp; a\n ferry</h1><p>{LONG} <b>Bold</b><br>and <i>more</i></p><!-- no -->"
            f"<p>Short.</p><div class='ad'>Buy no</div><p>{LONG}</p></{tag.split()[0]}>")
    assert main_text(AROUND % (LONG, body, LONG)) == (
        f"A day & a ferry\n{LONG} Bold and more\nShort.\n{LONG}")


@pytest.mark.parametrize("before, after", [
    ('<div class="content-sidebar-wrap"><main>', "</main></div>"), ('<div class="has-sidebar">', "</div>"),
    ('<form id="aspnetForm" action="/">', "</form>"), ('<form><div class="widget"><main>', "</main></div></form>"),
    ('<form><article>', "</article></form>"), ('<div id="social"><article>', "</article></div>"),
])
def test_article_inside_a_wrapper_with_a_telling_name(before, after):
    inside = f'<h1>Ferry</h1><p>{LONG}</p><div class="sidebar"><p>{LONG} no</p></div><p>{LONG}</p>'
    page = f"<body><nav><a>Home no</a></nav>{before}{inside}{after}<footer>no</footer></body>"
    assert main_text(page) == f"Ferry\n{LONG}\n{LONG}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_long_blocks_inside_an_article_do_not_cut_it(tag):
    advert = '<div class="ad">' + "<p>Buy no</p>" * 5 + "</div>"
    page = f"<{tag}><h1>Ferry</h1>{advert}<p>{LONG}</p><p>{LONG}</p><p>{LONG}</p>{advert}<p>The end.</p></{tag}>"
    assert main_text(page) == f"Ferry\n{LONG}\n{LONG}\n{LONG}\nThe end."


@pytest.mark.parametrize("page", [
    '<table><tr><td class="sidebar"><table><tr><td>no</td><td>no no</td></tr></table>no</td><td>%s</td></tr></table>',
    '<ul><li class="related"><ul><li>no</li><li>no no</li></ul>no</li></ul><div>%s</div>',
    '<ul><li class="related">no<li class="ad">no</ul><p class="ad">no<div>%s</div>',
    '<svg class="i"/><article><p>%s</p></article>',
    '<main><article><p>%s</p></article><h2>More no</h2><article><h3>no</h3><p>A teaser, no.</p></article></main>',
])
def test_nothing_leaks_from_nested_elements_or_further_articles(page):
    assert main_text(page % LONG) == LONG


def test_short_broken_and_missing_pages():
    assert main_text(None) == main_text("") == main_text("<nav><a>Home</a></nav>") == ""
    assert main_text("<article><h1>Hi</h1><p>Yes.</p></article><footer>no</footer>") == "Hi\nYes."
    assert main_text("<article><p><b>One &lt;b&gt; <br><p>Two<p>Three</article><div>no</div>") == "One <b>\nTwo\nThree"
    assert main_text("<article><p><a href='/x'>Only a link</a></p></article>") == "Only a link"
    assert main_text('<p title="a > b">One</p><script>no') == "One"
    assert main_text("plain words only") == "plain words only"
    assert main_text("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"


def test_pages_table(spark):
    root = data_dir("odd")
    got = page_texts(spark, root)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    rows = got.collect()
    assert len(rows) == spark.read.parquet(f"{root}/pages.parquet").count()
    assert all(r.text is not None and r.n_chars == len(r.text) for r in rows)
    assert "".join(r.text for r in rows).count("track(") == 0
    assert spark.createDataFrame([], "h string").select(extract_main_text(F.col("h"))).collect() == []
