"""Crawl bookkeeping and station reports against a brute-force reading of invented pages."""

from __future__ import annotations

import pytest

from tally.plans import crawl
from tally.plans.crawl import Crawl
from tests import stations_fixture as fx


@pytest.fixture(scope="module")
def c(spark):
    runs, pages = fx.tables(spark)
    return Crawl(runs, pages)


def test_root_resolution(c):
    got = {r["crawl_id"]: (r["root_crawl_id"], r["depth"]) for r in c.roots.collect()}
    assert got == fx.roots()
    assert got[2] == (1, 1) and got[4] == (None, None) and got[5] == (None, None)


def test_long_resume_chain(spark):
    n = 40
    rows = [(i, None if i == 0 else i - 1) for i in range(n)] + [(100, 101), (101, 100)]
    runs = spark.createDataFrame(rows, "crawl_id long, resumed_from long")
    got = {r["crawl_id"]: (r["root_crawl_id"], r["depth"]) for r in crawl.crawl_root_resolution(runs).collect()}
    assert all(got[i] == (0, i) for i in range(n))
    assert got[100] == (None, None) and got[101] == (None, None)


def test_latest_pages(c):
    got = {(r["root_crawl_id"], r["form_body"]): (r["page_id"], r["fetches"])
           for r in crawl.latest_station_pages(c.station_pages, c.roots).collect()}
    want = fx.latest()
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][1] for k in want)
    assert got[(1, fx.body(sEstado="61"))] == (6, 2)
    assert got[(1, fx.body(sBandeira="5"))] == (14, 1)


def test_facet_catalog(c):
    got = {(r["root_crawl_id"], r["facet"], r["label"]): (r["search_value"], r["pos"]) for r in c.facets.collect()}
    assert got[(1, "estado", "AC")] == ("11", 1)
    assert (1, "estado", "MG") not in got
    assert got[(1, "bandeira", "ALFA & ÔMEGA")] == ("3", 3)
    assert got[(1, "bandeira", "REDE ALFA")] == ("5", 4)
    assert got[(3, "estado", "MG '")] == ("31", 3)
    lp = fx.latest()
    for (root, facet, label), (value, pos) in got.items():
        name = "sEstado" if facet == "estado" else "sBandeira"
        assert (label, value, pos) in fx.options(lp[(root, "")][3], name)


def test_city_catalog_keeps_same_named_cities_apart(c):
    rows = c.cities.where("root_crawl_id = 1").collect()
    assert {(r["state"], r["city"]) for r in rows} >= {("AC", "RIO A"), ("SP", "RIO A")}
    assert all(r["city_value"] != "0" for r in rows)


def test_missing_pages_and_failures(c):
    frontier = crawl.crawl_request_frontier(c.latest, c.facets, c.cities, c.runs)
    missing = {(r["root_crawl_id"], r["form_body"]) for r in crawl.missing_page_requests(frontier, c.latest).collect()}
    assert (1, fx.body(sEstado="61", sMunicipio="6103")) in missing
    assert (1, fx.body(sEstado="61")) not in missing
    failures = {r["form_body"]: (r["reason"], r["token"]) for r in crawl.page_parse_failures(c.latest).collect()}
    assert failures[fx.body(sBandeira="3")] == ("not_a_number", "1.234")
    assert failures[fx.body(sEstado="61", sMunicipio="6102")] == ("not_a_number", None)
    fails = {r["root_crawl_id"]: tuple(r)[1:] for r in crawl.failed_fetches(c.facts, c.roots).collect()}
    assert fails[1] == (2, 2, 0)
    assert fails[7] == (1, 0, 1)


def test_further_result_pages_are_listed_until_fetched(spark):
    runs, pages = fx.tables(spark)
    city = fx.body(sEstado="61", sMunicipio="6101")
    third = [(90, 2, fx.at(120), 200, city.replace("p=1", "p=3"), fx.page()), (91, 2, fx.at(121), 503, city.replace("p=1", "p=2"), "")]
    c = Crawl(runs, pages.unionByName(spark.createDataFrame(third, pages.schema)))
    # Two cities have 12 stations each; the others fit on one page or print no readable count.
    expected = {(1, fx.body(sEstado="61", sMunicipio=m, p="2"), fx.body(sEstado="61", sMunicipio=m), 2) for m in ("6101", "6104")}
    assert {tuple(r) for r in crawl.listing_page_requests(c).collect()} == expected
    found = {(r.city_form_body, r.page) for r in crawl.listing_page_requests(c, 5).collect()}
    cities = {fx.body(sEstado="61", sMunicipio=m) for m in ("6101", "6104")}
    assert found == {(body, page) for body in cities for page in (2, 3)} - {(city, 3)} | {(fx.body(sEstado="11", sMunicipio="1101"), 2)}
