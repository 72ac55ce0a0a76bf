"""News pages: articles that hold reader comments, notices or forms, with their own text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tally.functions.articles import read_article
from tally.sources.tables import read_table


def pages_with_comments(pages: DataFrame) -> DataFrame:
    """One row per page whose first article holds reader comments, notices or forms, and which of them.

    ``main_text`` is the text of the article without them, a line per block. Pages that are
    null or have no article give no row; repeated rows stay. Each page is read once, where it lies.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [read_article(page.as_py()) for page in batch.column(1)]
            chosen = [k for k, article in enumerate(read) if article and (article.has_comments or article.has_notices or article.has_forms)]
            flags = [pa.array([read[k][kind] for k in chosen], pa.bool_()) for kind in range(3)]
            texts = pa.array([read[k].text for k in chosen], pa.string())
            ids = batch.column(0).take(pa.array(chosen, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, *flags, texts], names=["page_id", "has_comments", "has_notices", "has_forms", "main_text"]
            )

    return pages.select("page_id", "html").mapInArrow(
        run, "page_id long, has_comments boolean, has_notices boolean, has_forms boolean, main_text string"
    )


def pages_with_comments_job(spark, folder: str) -> DataFrame:
    return pages_with_comments(read_table(spark, folder, "article_pages"))
