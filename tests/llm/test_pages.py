"""Main text of made-up web pages in layouts the labelled table does not have."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import pages

LONG = "This sentence has enough words to look like running text on any page , " * 4
TEXT = " ".join(LONG.split())
PAGES = {
    "parts of an article": (
        f"<body><header><a href=/>Home</a></header><main><header><h1>A&nbsp;title</h1></header><p>Short.</p><p>{LONG}<ul><li>one<li>two &amp; three</ul>"
        f"<aside>{LONG}</aside><form>Name <input> <button>Send</button></form></main><section class='commentList'><p>{LONG}</p></section>",
        f"A title\nShort.\n{TEXT}\none\ntwo & three",
    ),
    "nothing named": (
        f"<div><a href=a>Home</a></div><div><a href=b>News</a></div><h2>A heading of words</h2><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p><div><a href=c>More</a></div>",
        f"A heading of words\n{TEXT}\n{TEXT}\n{TEXT}",
    ),
    "broken": (f"<article><p title='a > b'>x < y<script>var a = '</p>';</script> &lt;b&gt;<!-- <p>no</p> --><P>{LONG}<a href=", f"x < y <b>\n{TEXT}"),
    "only adverts": (f"<div class='top ad'>{LONG}</div><nav><p>{LONG}</p></nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_main_text_of_other_layouts(spark):
    table = spark.createDataFrame([(name, page) for name, (page, _) in PAGES.items()], "name string, html string")
    found = {r.name: r.text for r in table.select("name", pages.main_text("html").alias("text")).collect()}
    assert found == {name: text for name, (_, text) in PAGES.items()}
    assert table.where("false").select(pages.main_text(F.col("html"))).count() == 0


@pytest.mark.parametrize("piece", ['<a "', "<div>", "<select>", "<", "<!--", "</p>", "<p class='"])
def test_long_broken_pages_take_no_longer_than_others(piece):
    assert len(pages.text_blocks(piece * 200_000 + "end")) <= 1
