"""Crawler bookkeeping over stored search pages.

A crawl run stores one row per HTTP response. A run that stopped can be
resumed by a later run; a fresh run and every run resuming it form one
*logical run*, named by the fresh (root) run's id. Reports read, per logical
run and request body, the latest stored page.

HTML is parsed once, right after the scan (:func:`page_facts`): every later
join, shuffle and aggregation moves only narrow columns (ids, times, the
parsed count and raw option strings), never the pages themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.forms import form_body
from tally.functions.html import (
    count_from_token,
    count_text,
    fourth_token,
    option_items,
    option_label,
    option_value,
)
from tally.operators.aggregates import dedup_last_wins, union_by_name
from tally.operators.graph import resolve_roots
from tally.operators.joins import lookup_join
from tally.sources.tables import TableFolder

LANDING = ""
# Stations on one result page.
PAGE_SIZE = 10
STORED_FIELDS = (
    "page_id",
    "fetched_at",
    "http_status",
    "matched",
    "token",
    "Postos",
    "estado_items",
    "bandeira_items",
    "municipio_items",
)


PAGE_FIELDS = ("page_id", "fetched_at", "http_status")


def _is_state_request(body: Column) -> Column:
    """A state search: ``sEstado`` set, city and brand left at their defaults."""
    return (
        body.rlike(r"(^|&)sEstado=([^0&]|0[^&])")
        & body.contains("&sMunicipio=0&")
        & body.contains("&sBandeira=0&")
    )


def crawl_root_resolution(crawl_runs: DataFrame) -> DataFrame:
    """Every run with the root of its resume chain and its depth; broken chains give nulls."""
    return resolve_roots(crawl_runs, "crawl_id", "resumed_from", "root_crawl_id", "depth")


def root_runs(crawl_runs: DataFrame) -> DataFrame:
    """Fresh runs with what they asked for: targets, relevant brands and start time."""
    return crawl_runs.where(F.col("resumed_from").isNull()).select(
        F.col("crawl_id").alias("root_crawl_id"), "targets", "relevant_brands", "started_at"
    )


def page_facts(station_pages: DataFrame) -> DataFrame:
    """Narrow facts of every stored page: ids, status, count and raw options.

    The count is read from the first text-only ``<b>`` with ``registros``;
    options are kept as raw strings for the controls a page is read for
    (states and brands on the landing page, cities on a state page).
    """
    body = F.col("form_body")
    landing = body == LANDING
    # The text with the count is found once, in a step of its own: several columns come from it.
    pages = station_pages.withColumn("_text", count_text("html"))
    text = F.col("_text")
    token = fourth_token(text)
    return pages.select(
        "page_id",
        "crawl_id",
        "fetched_at",
        "http_status",
        "form_body",
        text.isNotNull().alias("matched"),
        token.alias("token"),
        count_from_token(token).alias("Postos"),
        F.when(landing, option_items("html", "sEstado")).alias("estado_items"),
        F.when(landing, option_items("html", "sBandeira")).alias("bandeira_items"),
        F.when(_is_state_request(body), option_items("html", "sMunicipio")).alias("municipio_items"),
    )


def with_roots(facts: DataFrame, roots: DataFrame) -> DataFrame:
    """Attach the logical run of each page; pages of runs without a root are left out."""
    resolved = roots.where(F.col("root_crawl_id").isNotNull()).select("crawl_id", "root_crawl_id")
    return lookup_join(facts, resolved, "crawl_id", "inner")


def latest_pages(facts: DataFrame, roots: DataFrame) -> DataFrame:
    """Per (logical run, request body): the latest page (ties by greatest id) and fetch count."""
    rooted = with_roots(facts, roots)
    stored = F.struct(*STORED_FIELDS)
    order = F.struct("fetched_at", "page_id")
    grouped = rooted.groupBy("root_crawl_id", "form_body").agg(
        F.max_by(stored, order).alias("s"), F.count_distinct("page_id").alias("fetches")
    )
    return grouped.select("root_crawl_id", "form_body", "s.*", "fetches")


def latest_station_pages(station_pages: DataFrame, roots: DataFrame) -> DataFrame:
    """Which stored page each request of a logical run is read from, found without reading the pages."""
    narrow = station_pages.select("crawl_id", "form_body", *PAGE_FIELDS)
    grouped = with_roots(narrow, roots).groupBy("root_crawl_id", "form_body").agg(
        F.max_by(F.struct(*PAGE_FIELDS), F.struct("fetched_at", "page_id")).alias("s"),
        F.count_distinct("page_id").alias("fetches"),
    )
    return grouped.select("root_crawl_id", "form_body", "s.*", "fetches")


def page_counts(facts: DataFrame) -> DataFrame:
    """The result count printed on every distinct stored page."""
    return facts.select("page_id", "crawl_id", "form_body", "matched", "Postos").dropDuplicates(["page_id"])


def _options(latest: DataFrame, items: str, keys) -> DataFrame:
    exploded = latest.select(*keys, F.posexplode(items).alias("pos", "_item"))
    parsed = exploded.select(
        *keys, "pos", option_value("_item").alias("search_value"), option_label("_item").alias("label")
    )
    return parsed.where(F.col("search_value").isNotNull() & (F.col("search_value") != "0"))


def facet_catalog(latest: DataFrame) -> DataFrame:
    """States (``estado``) and brands (``bandeira``) offered on each run's landing page.

    Placeholder options (value ``0``) are dropped; a repeated label keeps its
    last value and first position.
    """
    landing = latest.where(F.col("form_body") == LANDING)
    frames = []
    for facet, items in (("estado", "estado_items"), ("bandeira", "bandeira_items")):
        opts = _options(landing.withColumn("facet", F.lit(facet)), items, ["root_crawl_id", "facet"])
        frames.append(opts)
    deduped = dedup_last_wins(union_by_name(frames), ["root_crawl_id", "facet", "label"], "search_value", "pos")
    return deduped.select("root_crawl_id", "facet", "label", "search_value", F.col("pos").cast("int"))


def state_requests(facets: DataFrame) -> DataFrame:
    """One state search per ``estado`` option, with its request body."""
    return facets.where(F.col("facet") == "estado").select(
        "root_crawl_id",
        F.col("label").alias("state"),
        F.col("search_value").alias("state_value"),
        F.col("pos").alias("state_pos"),
        form_body(sEstado=F.col("search_value")).alias("form_body"),
    )


def brand_requests(facets: DataFrame) -> DataFrame:
    """One brand search per ``bandeira`` option, with its request body."""
    return facets.where(F.col("facet") == "bandeira").select(
        "root_crawl_id",
        F.col("label").alias("brand"),
        F.col("search_value").alias("brand_value"),
        F.col("pos").alias("brand_pos"),
        form_body(sBandeira=F.col("search_value")).alias("form_body"),
    )


def city_catalog(latest: DataFrame, facets: DataFrame) -> DataFrame:
    """Each state of a logical run paired with the cities listed on its own result page."""
    states = state_requests(facets)
    pages = latest.select("root_crawl_id", "form_body", "municipio_items")
    joined = states.join(pages, ["root_crawl_id", "form_body"], "inner")
    keys = ["root_crawl_id", "state", "state_value", "state_pos"]
    opts = _options(joined, "municipio_items", keys).withColumnRenamed("label", "city")
    deduped = dedup_last_wins(opts, [*keys, "city"], "search_value", "pos")
    return deduped.select(
        *keys[:3],
        F.col("state_pos").cast("int"),
        "city",
        F.col("search_value").alias("city_value"),
        F.col("pos").cast("int").alias("city_pos"),
    )


def city_requests(cities: DataFrame) -> DataFrame:
    """One city search per city option, with its request body."""
    return cities.withColumn(
        "form_body", form_body(sEstado=F.col("state_value"), sMunicipio=F.col("city_value"))
    )


def listing_page_requests(c: "Crawl", page_size: int = PAGE_SIZE) -> DataFrame:
    """The further result pages of each city search that are still to be fetched.

    A search's stored page shows its first ``page_size`` stations and prints how many there
    are. Pages that the logical run has fetched successfully are left out.
    """
    roots = c.runs.where(wants(F.col("targets"), "top_cities")).select("root_crawl_id")
    cities = city_requests(c.cities).join(roots, "root_crawl_id", "left_semi").select("root_crawl_id", "form_body").distinct()
    of_city = (F.col("form_body") != LANDING) & ~F.col("form_body").contains("&sMunicipio=0&")
    first = c.latest_of(of_city).where("http_status = 200").select("root_crawl_id", "form_body", "Postos")
    pages = F.ceil(F.col("Postos") / page_size)
    further = cities.join(first, ["root_crawl_id", "form_body"]).where(pages > 1).select(
        "root_crawl_id", F.col("form_body").alias("city_form_body"), F.explode(F.sequence(F.lit(2).cast("long"), pages)).alias("page")
    )
    requests = further.select(
        "root_crawl_id",
        F.replace("city_form_body", F.lit("&p=1&"), F.concat(F.lit("&p="), F.col("page").cast("string"), F.lit("&"))).alias("form_body"),
        "city_form_body",
        "page",
    )
    fetched = c.station_pages.where((F.col("http_status") == 200) & of_city).select("crawl_id", "form_body")
    return requests.join(with_roots(fetched, c.roots), ["root_crawl_id", "form_body"], "left_anti")


def wants(targets: Column, *names: str) -> Column:
    """True when a run's target list holds any of the names."""
    cond = F.lit(False)
    for n in names:
        cond = cond | F.array_contains(targets, n)
    return cond


def crawl_request_frontier(latest: DataFrame, facets: DataFrame, cities: DataFrame, runs: DataFrame) -> DataFrame:
    """Every request a logical run has to make for its targets, level by level."""
    roots = runs.select("root_crawl_id", "targets")
    landing = roots.select("root_crawl_id", F.lit(LANDING).alias("form_body"), F.lit(0).alias("level"),
                           F.lit("landing").alias("kind"))
    states = state_requests(facets).join(roots, "root_crawl_id").where(wants(F.col("targets"), "states", "top_cities"))
    brands = brand_requests(facets).join(roots, "root_crawl_id").where(wants(F.col("targets"), "relevant_brands"))
    city_reqs = city_requests(cities).join(roots, "root_crawl_id").where(wants(F.col("targets"), "top_cities"))
    levels = union_by_name([
        landing,
        states.select("root_crawl_id", "form_body", F.lit(1).alias("level"), F.lit("state").alias("kind")),
        brands.select("root_crawl_id", "form_body", F.lit(1).alias("level"), F.lit("brand").alias("kind")),
        city_reqs.select("root_crawl_id", "form_body", F.lit(2).alias("level"), F.lit("city").alias("kind")),
    ])
    first = levels.groupBy("root_crawl_id", "form_body").agg(F.min(F.struct("level", "kind")).alias("f"))
    return first.select("root_crawl_id", "form_body", F.col("f.level").cast("int").alias("level"), "f.kind")


def missing_page_requests(frontier: DataFrame, latest: DataFrame) -> DataFrame:
    """Requests with no stored page at all in their logical run (error pages count as stored)."""
    stored = latest.select("root_crawl_id", "form_body")
    return frontier.join(stored, ["root_crawl_id", "form_body"], "left_anti")


def page_parse_failures(latest: DataFrame) -> DataFrame:
    """Successful result pages whose count cannot be read (reported as zero otherwise)."""
    ok = latest.where((F.col("http_status") == 200) & (F.col("form_body") != LANDING))
    reason = (
        F.when(~F.col("matched"), F.lit("no_match"))
        .when(F.col("token").isNull() | ~F.col("token").rlike(r"^[0-9]+$"), F.lit("not_a_number"))
    )
    return ok.select("root_crawl_id", "form_body", "page_id", reason.alias("reason"), "token").where(
        F.col("reason").isNotNull()
    )


def failed_fetches(facts: DataFrame, roots: DataFrame) -> DataFrame:
    """Per logical run: error pages, requests fetched again successfully, requests still failing."""
    rooted = with_roots(facts, roots)
    err = F.col("http_status") != 200
    per_request = rooted.groupBy("root_crawl_id", "form_body").agg(
        F.count_distinct(F.when(err, F.col("page_id"))).alias("errors"),
        F.min(F.when(err, F.col("fetched_at"))).alias("first_error"),
        F.max(F.when(~err, F.col("fetched_at"))).alias("last_ok"),
        F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("stored_status"),
    )
    return per_request.groupBy("root_crawl_id").agg(
        F.sum("errors").cast("long").alias("error_pages"),
        F.count_if(F.col("first_error").isNotNull() & (F.col("last_ok") > F.col("first_error"))).alias("refetched"),
        F.count_if(F.col("stored_status") != 200).alias("still_failed"),
    )


def crawl_run_summary(crawl_runs: DataFrame, station_pages: DataFrame, roots: DataFrame) -> DataFrame:
    """One line per logical run: runs, stops, time span, pages and requests."""
    runs = crawl_runs.join(roots.select("crawl_id", "root_crawl_id"), "crawl_id").where(
        F.col("root_crawl_id").isNotNull()
    )
    per_root = runs.groupBy("root_crawl_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("finished_at").isNull()).alias("stopped"),
        F.max_by("started_at", F.col("crawl_id") == F.col("root_crawl_id")).alias("started_at"),
        F.max("finished_at").alias("_max_finished"),
        F.max_by("finished_at", F.struct("started_at", "crawl_id")).alias("_last_finished"),
    )
    pages = with_roots(station_pages.select("page_id", "crawl_id", "form_body"), roots).groupBy("root_crawl_id").agg(
        F.count_distinct("page_id").alias("pages"), F.count_distinct("form_body").alias("requests")
    )
    out = per_root.join(pages, "root_crawl_id", "left")
    return out.select(
        "root_crawl_id",
        "runs",
        "stopped",
        "started_at",
        F.when(F.col("_last_finished").isNotNull(), F.col("_max_finished")).alias("finished_at"),
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
    )


class Crawl:
    """The shared steps of the station jobs, built lazily from the crawl tables."""

    @classmethod
    def of_folder(cls, spark, folder: str) -> "Crawl":
        t = TableFolder(spark, folder)
        return cls(t.crawl_runs, t.station_pages)

    def __init__(self, crawl_runs: DataFrame, station_pages: DataFrame | None = None):
        self.crawl_runs = crawl_runs
        self.station_pages = station_pages
        self._roots = None
        self._latest = None
        self._latest_is_stored = False
        self._facets = None
        self._cities = None

    @property
    def roots(self) -> DataFrame:
        if self._roots is None:
            self._roots = crawl_root_resolution(self.crawl_runs)
        return self._roots

    @property
    def runs(self) -> DataFrame:
        return root_runs(self.crawl_runs)

    @property
    def facts(self) -> DataFrame:
        return page_facts(self.station_pages)

    @property
    def latest(self) -> DataFrame:
        if self._latest is None:
            self._latest = latest_pages(self.facts, self.roots)
        return self._latest

    @property
    def latest_requests(self) -> DataFrame:
        """Which page each request is read from, without anything parsed from it."""
        return latest_station_pages(self.station_pages, self.roots)

    def latest_of(self, requests: Column) -> DataFrame:
        """Latest pages of some requests only, so that no other page is parsed for them."""
        if self._latest_is_stored:
            return self._latest
        return latest_pages(page_facts(self.station_pages.where(requests)), self.roots)

    @property
    def facets(self) -> DataFrame:
        if self._facets is None:
            self._facets = facet_catalog(self.latest_of(F.col("form_body") == LANDING))
        return self._facets

    @property
    def cities(self) -> DataFrame:
        if self._cities is None:
            self._cities = city_catalog(self.latest_of(_is_state_request(F.col("form_body"))), self.facets)
        return self._cities

    def share(self, latest: DataFrame) -> "Crawl":
        """Use an already materialised latest-page table for every later step."""
        self._latest = latest
        self._latest_is_stored = True
        self._facets = None
        self._cities = None
        return self


def crawl_root_resolution_job(spark, folder: str) -> DataFrame:
    return Crawl.of_folder(spark, folder).roots


def latest_station_pages_job(spark, folder: str) -> DataFrame:
    return Crawl.of_folder(spark, folder).latest_requests


def page_counts_job(spark, folder: str) -> DataFrame:
    return page_counts(Crawl.of_folder(spark, folder).facts)


def facet_catalog_job(spark, folder: str) -> DataFrame:
    return Crawl.of_folder(spark, folder).facets


def city_catalog_job(spark, folder: str) -> DataFrame:
    return Crawl.of_folder(spark, folder).cities


def crawl_request_frontier_job(spark, folder: str) -> DataFrame:
    c = Crawl.of_folder(spark, folder)
    return crawl_request_frontier(c.latest, c.facets, c.cities, c.runs)


def missing_page_requests_job(spark, folder: str) -> DataFrame:
    c = Crawl.of_folder(spark, folder)
    return missing_page_requests(crawl_request_frontier(c.latest, c.facets, c.cities, c.runs), c.latest)


def listing_page_requests_job(spark, folder: str) -> DataFrame:
    return listing_page_requests(Crawl.of_folder(spark, folder))


def page_parse_failures_job(spark, folder: str) -> DataFrame:
    return page_parse_failures(Crawl.of_folder(spark, folder).latest)


def failed_fetches_job(spark, folder: str) -> DataFrame:
    c = Crawl.of_folder(spark, folder)
    return failed_fetches(c.facts, c.roots)


def crawl_run_summary_job(spark, folder: str) -> DataFrame:
    c = Crawl.of_folder(spark, folder)
    return crawl_run_summary(c.crawl_runs, c.station_pages, c.roots)
