"""A register of individual fuel stations, from the result lists of the stored search pages.

The other station reports read only the number of results that a page prints.
The pages also list stations by name and address; which searches list a station
tells its state, city and brand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.html import cell_text, table_rows
from tally.operators.joins import lookup_join
from tally.plans.crawl import Crawl

RESULT_TABLE_CLASS = "res"
# A result line has these cells; lines with more or fewer are headings or notes.
RESULT_CELLS = ("station", "address", "product")
# The search field behind each list of places and brands.
SEARCH_FIELDS = {"states": "sEstado", "cities": "sMunicipio", "brands": "sBandeira"}


def listed_stations(station_pages: DataFrame) -> DataFrame:
    """``page_id``, ``station``, ``address`` and ``product`` of every result line that names a station.

    Pages are read where they are scanned; only these texts move on.
    """
    lines = station_pages.select("page_id", F.explode(table_rows("html", RESULT_TABLE_CLASS)).alias("cells"))
    texts = lines.where(F.size("cells") == len(RESULT_CELLS)).select(
        "page_id", *[cell_text(F.col("cells")[i]).alias(name) for i, name in enumerate(RESULT_CELLS)]
    )
    return texts.where("station <> ''")


def _searched(field: str) -> Column:
    """The value sent for a search field; null where the search left it open."""
    value = F.regexp_extract("form_body", f"(?:^|&){field}=([^&]*)", 1)
    return F.when(~value.isin("", "0"), value)


def station_register(c: Crawl) -> DataFrame:
    """One row per logical run, station and address, with its products and the searches that list it.

    Each search is read from its latest stored page, and ``pages`` counts those
    that list the station. Lists hold distinct values in ascending order.
    """
    searches = c.latest_requests.select(
        "root_crawl_id", "page_id", *[_searched(field).alias(name) for name, field in SEARCH_FIELDS.items()]
    )
    listed = lookup_join(listed_stations(c.station_pages), searches, "page_id", "inner")
    product = F.when(F.col("product") != "", F.col("product"))
    return listed.groupBy("root_crawl_id", "station", "address").agg(
        F.sort_array(F.collect_set(product)).alias("products"),
        *[F.sort_array(F.collect_set(name)).alias(name) for name in SEARCH_FIELDS],
        F.count_distinct("page_id").alias("pages"),
    )


def station_register_job(spark, folder: str) -> DataFrame:
    return station_register(Crawl.of_folder(spark, folder))
