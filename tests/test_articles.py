"""Articles of made-up pages, and stored pages whose left-out parts are changed."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tally.functions.articles import read_article
from tally.plans.articles import pages_with_comments, pages_with_comments_job
from tests.helpers import data_dir


@pytest.mark.parametrize(
    "page, kinds, text",
    [
        ("<p>a</p>", None, None),
        (None, None, None),
        ("<article></article>", "", ""),
        ("x<ARTICLE class=notice>a &amp;lt; b&nbsp;\n c<br>d</ARTICLE>y<article>z</article>", "", "a &lt; b c\nd"),
        ("<article><p>a <b>b</b>c<i>d</i><u>e</u>f<p>g</article>", "", "a bcd\ne\nf\ng"),
        ("<article>a<p class='x notice'>b<p>c<li class=notice>d<li>e</article>", "n", "a\nc\ne"),
        ("<article>a<div class='noticeable comments-open'>b</div></article>", "", "a\nb"),
        ("<article>a<div class=\"comments\"><article>b<form>c</form></article>d</div>e</article>f", "cf", "a\ne"),
        # A form inside a form is none, so the first end tag ends the outer one and the second nothing.
        ("<article><form>a<form>b</form>c</form>d</article>", "f", "cd"),
        # A block that is open when its form ends stays a part of it.
        ("<article><form><div>a</form>b</div>c</article>", "f", "c"),
        ("<article>a<script>'<form>'</script><!-- <form> -->b<style>c</style></article>", "", "a\nb"),
        ("<title><article>t</title><article>a<span class=notice>b</span>c</article>", "n", "ac"),
        ("<article>a</p>b</div>c</b>d<span class='notice'/>e", "n", "a\nbcd"),
        ("<article>a<ul class=comments><li>b<ul><li>c</ul>d<li>e</ul>f<!-- g", "c", "a\nf"),
        ("<article><table class=notice><tr><td>a<td>b<tr><td>c</table>d<p", "n", "d"),
    ],
)
def test_articles(page, kinds, text):
    found = read_article(page)
    if text is None:
        assert found is None
    else:
        assert found == ("c" in kinds, "n" in kinds, "f" in kinds, text)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_words_of_left_out_parts_do_not_matter(spark, scale):
    """Stored pages hold a text exactly where it stands outside forms, comments and notices."""
    pages = spark.read.parquet(data_dir(scale) + "/article_pages.parquet")
    rows = {row.page_id: row for row in pages_with_comments_job(spark, data_dir(scale)).collect()}
    assert 0 < len(rows) <= pages.count()
    changed = pages.withColumn("html", F.regexp_replace("html", r"(?is)(<form\b[^>]*>[^<]*<p>)[^<]*", "$1changed"))
    changed = changed.withColumn("html", F.regexp_replace("html", r"(?is)(<footer>)[^<]*", "$1changed"))
    assert {row.page_id: row for row in pages_with_comments(changed).collect()} == rows
    for page in pages.where(F.col("page_id").isin(*rows)).collect():
        row = rows[page.page_id]
        assert row.has_comments or row.has_notices or row.has_forms
        assert not row.has_forms or re.search("<form", page.html, re.IGNORECASE)
        assert all(line and line == " ".join(line.split()) for line in row.main_text.split("\n") if row.main_text)


def test_long_pages_repeated_rows_and_empty_tables(spark):
    long_page = "<article><p class=notice>n" + "<p>word" * 50_000
    rows = [(1, long_page, "x"), (1, long_page, "x"), (None, "<article>a<form>", "y"), (2, None, None), (3, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    found = pages_with_comments(pages).collect()
    assert sorted(len(row.main_text.split("\n")) for row in found) == [1, 50_000, 50_000]
    assert pages_with_comments(pages.limit(0)).count() == 0
