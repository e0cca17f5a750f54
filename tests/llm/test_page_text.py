"""Main text of web pages, on pages made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from tidepool.llm import page_text
from tidepool.llm.page_blocks import blocks_of

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body>
<div class="cookie-notice"><p>We use cookies. Please agree.</p></div><header><a href="/">Site</a></header>
<nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav><script>var t = "</p><p>No</p>";</script>
{open}<h1>The   big&nbsp;day</h1><p>It was <b>hot</b> &amp; dry,<br>they said.<p>Nobody&#39;s here.
<div class="ad">Buy this now.</div><ul><li>First thing.</li><li>Second thing.</li></ul><!-- <p>No</p> -->{close}
<aside><p>Other stories that you may like.</p></aside><section id="comments"><p>I liked this a lot. Thank you.</p></section>
<form><label>Mail</label><button>Send</button></form><footer>&copy; Site. All rights reserved.</footer></body></html>"""
TEXT = "The big day\nIt was hot & dry, they said.\nNobody's here.\nFirst thing.\nSecond thing."


@pytest.mark.parametrize("tag", ["article", "main", 'div class="content"', 'section id="post"'])
def test_only_the_article_stays(spark, tag):
    page = PAGE.format(open=f"<{tag}>", close=f"</{tag.split()[0]}>")
    assert page_text.extract_text(spark.createDataFrame([(1, page)], "page_id int, html string")).first()["text"] == TEXT


def test_held_out_pages():
    chain = page_text.trained_chain()
    pairs = [(a, b) for blocks, main in page_text.labelled_pages(1000, 200)
             for a, b in zip(page_text.main_blocks(chain, blocks), main, strict=True)]
    assert sum(a == b for a, b in pairs) > 0.98 * len(pairs)


def test_best_labels_equal_all_labels_tried():
    chain = page_text.trained_chain()
    for blocks, _ in page_text.labelled_pages(5, 30):
        blocks = blocks[:9]

        def score(labels):
            inner = sum(chain.weights.get(s, 0) for b, y in zip(blocks, labels) if y for s in [*b.inside, *page_text.text_features(b)])
            return inner + sum(chain.moves[a][b] for a, b in zip(labels, labels[1:]))

        best = max(score([n >> k & 1 for k in range(len(blocks))]) for n in range(1 << len(blocks)))
        assert score(page_text.main_blocks(chain, blocks)) == pytest.approx(best)


def test_every_page_gives_a_row(spark):
    rows = [(1, None), (2, ""), (3, "a < b"), (3, "a < b"), (None, "<p>" + "word. " * 200000), (5, "<!-- open"), (6, "<nav>x</nav>")]
    pages = spark.createDataFrame(rows, "page_id int, html string").withColumns({"text": F.lit("x"), "n_chars": F.lit(1)})
    found = page_text.extract_text(pages)
    assert found.columns == ["page_id", "text"] and found.count() == 7
    assert {r["text"] for r in found.filter("page_id in (1, 2, 5)").collect()} == {""}
    assert page_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", ["<a b=" * 50000, "<ul><div>" * 20000, "<!--" * 50000, "</x>" * 50000, "<a ='" * 50000 + ">", "<li>" * 50000])
def test_broken_pages_take_linear_time(page):
    start = time.monotonic()
    blocks_of(page)
    assert time.monotonic() - start < 5
