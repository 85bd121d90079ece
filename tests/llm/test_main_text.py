"""Main text of hand-written pages, and of the corpus pages against their template."""

import html
import os
import re

import pytest

from wardtally.llm import main_text as M

PROSE = "The river rises in the hills and it flows for most of the year to the sea, which is why the town was built on it."
MORE = "It is said that the bridge was the first of its kind, and that people came from all over the country to see it."

# Made-up pages: (page, expected text).
PAGES = [
    (None, ""), ("", ""), ("  \n ", ""), ("<nav>Home</nav>", ""), ("<!-- only a comment", ""), ("<script>if (a < b) x()", ""),
    # A marked article keeps its short and unusual blocks, and loses what it encloses but does not own.
    (f"<html><head><title>T</title><style>p>b{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav><article><h1>Title</h1>"
     f"<p>Is.<p>{PROSE} <b>bo</b>ld<br>next&nbsp;line &amp; &lt;tag&gt; <span class='ad-slot'>Buy <span>now</span>!</span>end</p>"
     f"<aside><p>{MORE}</p></aside><ul><li><a href=a>Other story</a><li><a href=b>One more</a></ul><p>0cf1bbc67ab39b2d</p>"
     f"<form><label>Mail</label><input><button>Send</button></form><div class=comments><p>{MORE}</p></div></article>"
     f"<div id='cookie-notice'><p>{MORE}</p></div><footer>(c) me</footer></body></html>",
     f"Title\nIs.\n{PROSE} bold next line & <tag> end\n0cf1bbc67ab39b2d"),
    # Nothing is marked: density decides, short blocks follow their neighbours.
    (f"<div><a href=1>Home</a> <a href=2>News</a></div><div>Menu</div><div><a href=3>More and more</a></div><h2>Heading</h2><div>{PROSE}</div>"
     f"<div>Short.</div><div>{MORE}</div><div><a href=4>Terms of use</a></div><div>2024</div>", f"Heading\n{PROSE}\nShort.\n{MORE}"),
    # A page that lies in a form as a whole.
    (f"<body class='has-sidebar'><form id=f><div>{PROSE}</div></form>", PROSE),
    # No stop word is known.
    ("<div>" + "漢字かな交じり文。" * 10 + "</div><div><a href=1>次</a></div>", "漢字かな交じり文。" * 10),
    ("<article>" + "<p><b>word " * 30_000, "\n".join(["word"] * 30_000)),
    ("<div>" * 20_000 + PROSE + "</p>" * 20_000, PROSE),
]


@pytest.mark.parametrize("place", range(len(PAGES)))
def test_made_up_pages(place):
    page, expected = PAGES[place]
    assert M.main_text(page) == expected


def test_table_of_pages(spark):
    rows = [(i, page, "x", "y") for i, (page, _) in enumerate(PAGES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, id string")
    got = M.extract_text(pages)
    assert got.columns == ["page_id", "text"]
    assert sorted(map(tuple, got.collect())) == sorted([(i, expected) for i, (_, expected) in enumerate(PAGES)] * 2)
    assert M.extract_text(pages.limit(0)).count() == 0


def test_corpus_pages_keep_their_whole_article(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    texts = {r.page_id: r.text for r in M.extract_text(pages).collect()}
    for page in pages.collect():
        article = re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        lines = (html.unescape(re.sub("<[^>]*>", "", part)).split() for part in re.split(r"</?(?:p|h1|br)>", article))
        assert texts[page.page_id] == "\n".join(" ".join(words) for words in lines if words)
