"""Station roll-ups and consistency checks against a brute-force reading of invented pages."""

from __future__ import annotations

import pytest

from tally.plans import crawl, population
from tally.plans.crawl import Crawl
from tests import stations_fixture as fx
from tests.helpers import data_dir, duck


@pytest.fixture(scope="module")
def c(spark):
    runs, pages = fx.tables(spark)
    return Crawl(runs, pages)


@pytest.fixture(scope="module")
def state_regions(spark):
    return spark.createDataFrame([("AC", "Norte"), ("SP", "Sudeste"), ("MG", "Sudeste")], "SG_UF string, REGIAO string")


def _counts():
    return {k: fx.count_of(v[3]) for k, v in fx.latest().items()}


def _city_rows(root):
    """(state, state_pos, city, city_value, city_pos, has_page, count) for every city of every state page."""
    lp, counts = fx.latest(), _counts()
    out = []
    for s_label, s_val, s_pos in fx.options(lp[(root, "")][3], "sEstado"):
        page = lp.get((root, fx.body(sEstado=s_val)))
        if page is None:
            continue
        for c_label, c_val, c_pos in fx.options(page[3], "sMunicipio"):
            key = (root, fx.body(sEstado=s_val, sMunicipio=c_val))
            out.append((s_label, s_pos, c_label, c_val, c_pos, key in lp, counts.get(key, 0)))
    return out


def _brands(root):
    lp, counts = fx.latest(), _counts()
    return [(label, pos, counts.get((root, fx.body(sBandeira=v)), 0))
            for label, v, pos in fx.options(lp[(root, "")][3], "sBandeira")]


def test_page_counts_read_every_distinct_page(c):
    got = {r["page_id"]: (r["Postos"], r["matched"]) for r in crawl.page_counts(c.facts).collect()}
    pages = {p[0]: p[5] for p in fx.PAGES}
    assert set(got) == set(pages)
    assert all(got[pid][0] == fx.count_of(html) for pid, html in pages.items())
    assert got[3] == (0, False) and got[12] == (0, True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_people_close_to_exact(spark, scale):
    from tally.sources.tables import TableFolder

    folder = data_dir(scale)
    t = TableFolder(spark, folder)
    got = {(r["ref_month"], r["SG_UF_CLEAN"]): r["approx_persons"]
           for r in population.approx_distinct_beneficiaries(t.beneficiaries, t.state_regions).collect()}
    exact = dict(
        ((m, s), n) for m, s, n in duck(folder).execute(
            """SELECT b.ref_month, r.SG_UF, count(DISTINCT b.ID_BENEFICIARIO)
               FROM beneficiaries b LEFT JOIN state_regions r ON upper(trim(b.SG_UF)) = r.SG_UF
               GROUP BY 1, 2"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= max(1.0, 0.03 * n) for k, n in exact.items())
