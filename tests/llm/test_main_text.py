import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventsmith.llm import main_text as mt

# A made-up page with all kinds of text around the article.
PAGE = """<html><head><title>T</title></head><body><header><a href=x>Home</a></header>
<div id="nav-menu"><ul><li><a href=a>One</a></li></ul></div><!-- <p>hidden</p> --><div class="wrap"><div class="STORY">
<h1>Title &lt;here&gt;</h1><p>First paragraph with <b>bold</b> words &amp; more,
which   goes on.<br>And on.<p>Unclosed <i>second<ul><li>point one<li>point two</ul><div class="ad">Buy now</div>
<section class="comments"><p>I disagree.</p></section></div><aside>Side notes</aside></div><form>Name <input></form>
<div class="cookie-notice">We use cookies</div><script>var x = "<p>no</p>";</script><footer>Foot</footer></body></html>"""
TEXT = "Title <here>\nFirst paragraph with bold words & more, which goes on. And on.\nUnclosed second\npoint one\npoint two"


@pytest.fixture(scope="module")
def trees(spark, data_root):
    return mt.learn_main_text(spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")))


def test_articles_of_unseen_pages(spark, data_root, trees):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.1", "pages.parquet")).where("page_id >= 300")
    for r in pages.select("html", mt.main_text(pages.html, trees).alias("text")).collect():
        article = re.search("<article>(.*)</article>", r.html, re.DOTALL)[1]
        assert r.text.split() == mt.PageTree(article).main_text(np.ones(10_000)[: len(mt.PageTree(article).nodes)]).split()
        assert len(r.text.split("\n")) > 1


def test_text_around_the_article_goes(spark, trees):
    pages = spark.createDataFrame([(PAGE,), (PAGE.replace("STORY", "x7"),), (None,), ("",), ("<p></b>",), ("<",)], "html string")
    assert [r[0] for r in pages.select(mt.main_text(pages.html, trees)).collect()] == [TEXT, TEXT, "", "", "", "<"]


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap"><main class="content">{}</main></div>',
        '<main class="has-sidebar">{}</main>',
        '<form id="page">{}</form>',
        '<div class="layout no-menu"><div class="header-wide">{}</div></div>',
    ],
)
def test_marks_around_the_article_name_its_layout(spark, trees, wrapper):
    # A page made up for the test, with more words from readers than from the author.
    article = "<article><header><h1>Headline</h1></header>" + "<p>Some words of the article, which goes on.</p>" * 6 + "</article>"
    around = '<aside class="sidebar">More</aside><div class="comments"><div class="text">' + "<p>I do not agree.</p>" * 40 + "</div></div>"
    page = f"<html><body><nav><a href=x>Home</a></nav>{wrapper.format(article + around)}<div class=ad>Buy</div></body></html>"
    text = spark.createDataFrame([(page,)], "html string").select(mt.main_text(F.col("html"), trees)).first()[0]
    assert text.split("\n") == ["Headline", *["Some words of the article, which goes on."] * 6]


def test_deep_pages_take_time_in_proportion():
    def seconds(depth):
        page = "<div><p>a" * depth
        start = time.process_time()
        assert len(mt.PageTree(page).nodes) == 3 * depth + 1
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 40 * seconds(4_000) + 0.5


def test_sample_holds_marked_pages_once(spark):
    plain = [(f"<p>page {i}</p>",) for i in range(300)]
    marked = [("<article><h1>A</h1><p>words</p></article><nav>menu</nav>",)] * 300
    assert mt.learn_main_text(spark.createDataFrame(plain + marked, "html string"), sample_pages=2) is not None


def test_formulas_stay_in_their_paragraph():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>E=m</annotation></semantics></math>"
    page = mt.PageTree(f"<p>So {formula} holds.</p><p>{formula}</p>")
    assert page.main_text(np.ones(len(page.nodes))) == "So E=m holds.\nE=m"


def test_kept_nodes_hold_together():
    page = mt.PageTree("<div><p>a</p><p>b</p></div><div><p>c</p></div>")
    score = {"a": 3.0, "b": -1.0, "c": 1.0}
    scores = np.array([score.get(n.text, -1.5 if n.tag == "div" else 0.0) for n in page.nodes])
    assert page.main_text(scores) == "a"


def test_no_pages(spark):
    none = spark.createDataFrame([], "html string")
    assert mt.learn_main_text(none) is None
    assert none.select(mt.main_text(none.html, None)).count() == 0
