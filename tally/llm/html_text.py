"""The main text of web pages, without what surrounds it.

A recurrent labeller, fitted on a bounded sample of pages whose own mark-up names
the article, decides for every block of every page whether it is main text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.block_labeller import BlockLabeller, train
from tally.llm.html_blocks import Block, blocks
from tally.llm.page_examples import EXAMPLES
from tally.sources.tables import read_table

SAMPLE_PAGES = 200
# Blocks of short pages that are held at once.
GROUP_BLOCKS = 50_000
# Longer pages are left out of the sample, which thus holds 20 MB at most.
SAMPLE_PAGE_CHARACTERS = 100_000


def fit_labeller(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> BlockLabeller:
    """Train on ``sample_pages`` different pages with an ``article`` or ``main`` element, chosen by hash, or on all if there are fewer.

    Where no page has one, the labeller learns from a few example pages instead.
    """
    short = pages.select(F.col(html_col).alias("html")).where(F.length("html") <= SAMPLE_PAGE_CHARACTERS)
    marked, page_hash = F.lower("html").rlike("<(article|main)[ >]"), F.xxhash64("html")
    lowest = short.where(marked).select(page_hash.alias("hash")).distinct().orderBy("hash").limit(sample_pages).collect()
    if not lowest:
        return train([blocks(page) for page in EXAMPLES])
    chosen = short.where(page_hash <= lowest[-1]["hash"]).where(marked).distinct()
    return train([blocks(page) for page in sorted(row.html for row in chosen.collect())])


def main_text(pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: its id and ``text``, the blocks labelled as main text joined by blanks.

    Pages that are null, empty or without main text give an empty text; repeated rows stay.
    Long pages are labelled whole, and alone. A labeller that has learnt nothing fails at
    the first page with text.
    """

    def texts_of(group: list[list[Block]]) -> list[str]:
        return [
            " ".join(block.text for block, main in zip(page, labels, strict=True) if main)
            for page, labels in zip(group, labeller.label(group), strict=True)
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, group, held = [], [], 0
            for page in batch.column(1):
                group.append(blocks(page.as_py()))
                held += len(group[-1])
                if held >= GROUP_BLOCKS:
                    texts += texts_of(group)
                    group, held = [], 0
            texts += texts_of(group)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, folder, "pages")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = main_text(keyed, fit_labeller(pages), id_col="page")
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
