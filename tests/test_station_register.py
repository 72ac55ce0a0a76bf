"""The station register on invented result lists, and on stored pages against an HTML parser."""

from __future__ import annotations

from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import parse_qs

from tally.plans.crawl import Crawl
from tally.plans.station_register import station_register, station_register_job
from tests import stations_fixture as fx
from tests.helpers import data_dir


def test_register_of_invented_pages(spark):
    """Stations, addresses and products below are made up."""
    first = fx.page(
        "<table class=res><tr><th>Posto</th></tr><tr><td>OLD</td><td>-</td><td>GNV</td></tr></table>",
    )
    state = fx.page(
        "<table><tr><td>NOT</td><td>A</td><td>RESULT</td></tr></table>",
        "<!-- <table class='res'><tr><td>HIDDEN</td><td>X</td><td>GNV</td></tr></table> -->",
        "<TABLE id=t class='wide res'><tr><td>Posto &Iacute;ris&nbsp; <b>1</b>\n</td><td> Rua A, 1</td><td>GNV</td></tr>",
        "<tr><td>Posto \u00cdris 1<td>Rua A, 1<td>DIESEL<tr><td></td><td>no name</td><td>GNV</td></tr>",
        "<tr><td>two</td><td>cells</td></tr></TABLE>",
        "<table class='results'><tr><td>OTHER</td><td>CLASS</td><td>GNV</td></tr></table>",
    )
    city = fx.page('<table class="res"><tr><td>Posto &#205;ris 1</td><td>Rua A, 1</td><td></td></tr></table>')
    brand = fx.page('<table class="res"><tr><td>Posto &#205;ris 1</td><td>Rua B, 2</td><td> </td></tr></table>')
    pages = [
        (1, 1, fx.at(1), 200, fx.body(sEstado="11"), first),
        (2, 2, fx.at(101), 200, fx.body(sEstado="11"), state),
        (2, 2, fx.at(101), 200, fx.body(sEstado="11"), state),
        (3, 2, fx.at(102), 200, fx.body(sEstado="11", sMunicipio="1101"), city),
        (4, 2, fx.at(103), 200, fx.body(sBandeira="7"), brand),
        (5, 4, fx.at(501), 200, fx.body(sEstado="11"), state),
    ]
    runs, stored = fx.tables(spark)
    found = station_register(Crawl(runs, spark.createDataFrame(pages, stored.schema))).collect()
    assert sorted(map(tuple, found)) == [
        (1, "Posto \u00cdris 1", "Rua A, 1", ["DIESEL", "GNV"], ["11"], ["1101"], [], 2),
        (1, "Posto \u00cdris 1", "Rua B, 2", [], [], [], ["7"], 1),
    ]


class ResultLines(HTMLParser):
    """Cells of each line of the result tables."""

    def __init__(self, page: str):
        super().__init__()
        self.lines: list[list[str]] = []
        self.inside = self.in_cell = False
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.inside = "res" in (dict(attrs).get("class") or "").split()
        elif tag == "tr" and self.inside:
            self.lines.append([])
        elif tag == "td" and self.inside:
            self.lines[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        if tag in ("td", "tr", "table"):
            self.in_cell = False
            self.inside = self.inside and tag != "table"

    def handle_data(self, data):
        if self.in_cell:
            self.lines[-1][-1] += data


def test_register_of_stored_pages(spark):
    for scale in ("sf0.001", "odd"):
        crawl = Crawl.of_folder(spark, data_dir(scale))
        root_of = {r.page_id: r.root_crawl_id for r in crawl.latest_requests.collect()}
        expected = defaultdict(lambda: ([set() for _ in range(4)], set()))
        for page in crawl.station_pages.select("page_id", "form_body", "html").collect():
            if page.page_id not in root_of:
                continue
            sent = parse_qs(page.form_body)
            for line in ResultLines(page.html).lines:
                station, address, product = (" ".join(cell.split()) for cell in line)
                if station:
                    lists, ids = expected[root_of[page.page_id], station, address]
                    values = [product, *(sent.get(f, ["0"])[0] for f in ("sEstado", "sMunicipio", "sBandeira"))]
                    for known, value in zip(lists, values, strict=True):
                        known.update({value} - {"", "0"})
                    ids.add(page.page_id)
        rows = [(*key, *map(sorted, lists), len(ids)) for key, (lists, ids) in expected.items()]
        assert rows and sorted(map(tuple, station_register_job(spark, data_dir(scale)).collect())) == sorted(rows)
