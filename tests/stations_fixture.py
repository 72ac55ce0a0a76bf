"""Invented crawler runs and stored pages, and a brute-force reading of them.

All page wording, ids and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import html as pyhtml
import re
from html.parser import HTMLParser

DEFAULTS = [("sCnpj", ""), ("sRazaoSocial", ""), ("sEstado", "0"), ("sMunicipio", "0"), ("sBandeira", "0"),
            ("sProduto", "0"), ("sTipodePosto", "0"), ("p", "1"), ("hPesquisar", "PESQUISAR")]


def body(**kw) -> str:
    return "&".join(f"{k}={kw.get(k, v)}" for k, v in DEFAULTS)


def select(name, options, quote='"'):
    opts = "".join(f"<option value={quote}{v}{quote}>{label}</option>" for v, label in options)
    return f'<select name="{name}" class="campo">{opts}</select>'


def page(*parts):
    return "<html><body><div><b>Sistema de Consulta</b></div>" + "".join(parts) + "</body></html>"


def count(n, word="registros"):
    return f"<p><b>A busca retornou {n} {word}</b></p>"


T0 = dt.datetime(2020, 11, 18, 21, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


RUNS = [
    # crawl_id, started_at, finished_at, targets, relevant_brands, resumed_from
    (1, at(0), None, ["states", "top_cities", "relevant_brands"], ["RAIZEN", "BRANCA", "raizen"], None),
    (2, at(100), at(200), ["states", "top_cities", "relevant_brands"], ["RAIZEN", "BRANCA", "raizen"], 1),
    (3, at(300), at(400), ["states"], [], None),
    (4, at(500), None, ["states"], [], 99),
    (5, at(600), None, ["states"], [], 6),
    (6, at(610), None, ["states"], [], 5),
    (7, at(700), at(710), ["relevant_brands", "unknown_report"], [], None),
]

LANDING_1 = page(
    select("sEstado", [("0", "Selecione"), ("11", "AC"), ("61", "SP")]),
    "<select name=sEstado2><option value=1>ZZ</option></select>",
    select("sEstado", [("31", "MG")]),
    "<select name='sMunicipio'><option value='0'>Selecione</option></select>",
    select("sBandeira", [("0", "Todas"), ("1", "RAIZEN"), ("2", "BRANCA"), ("3", "ALFA &amp; &Ocirc;MEGA"),
                         ("4", "REDE ALFA"), ("5", "REDE ALFA")], quote="'"),
)
LANDING_3 = page(
    "<select name=sEstado><option value=0>Selecione</option><option value=11>AC</option>"
    "<option value=62>SP</option><option value=31>MG &#39;</option></select>",
    select("sBandeira", [("0", "Todas"), ("1", "RAIZEN")]),
)
LANDING_7 = page(select("sBandeira", [("0", "Todas"), ("1", "RAIZEN"), ("2", "BRANCA")]))


def state_page(n, cities, word="registros"):
    return page(select("sMunicipio", [("0", "Todos"), *cities]), count(n, word))


PAGES = [
    # page_id, crawl_id, minute, status, form_body, html
    (1, 1, 1, 200, "", LANDING_1),
    (2, 1, 2, 200, body(sEstado="11"), state_page(10, [("1101", "RIO A"), ("1102", "RIO B")])),
    (3, 1, 3, 503, body(sEstado="61"), "<html><body><h1>Service Unavailable</h1></body></html>"),
    (4, 1, 4, 200, body(sEstado="11", sMunicipio="1101"),
     page("<!-- <b>A busca retornou 99 registros</b> -->", count(6))),
    (5, 1, 5, 200, body(sEstado="11", sMunicipio="1102"), page(count(4))),
    (6, 2, 101, 200, body(sEstado="61"),
     state_page(30, [("6101", "SANTOS"), ("6102", "CAMPINAS"), ("6103", "CIDADE X"), ("6104", "RIO A")])),
    (7, 2, 102, 200, body(sEstado="61", sMunicipio="6101"), page(count(12))),
    (8, 2, 103, 200, body(sEstado="61", sMunicipio="6102"), page("<b>Sem registros</b>", count(12))),
    (9, 2, 104, 200, body(sEstado="61", sMunicipio="6104"), page(count(12))),
    (10, 2, 105, 200, body(sBandeira="1"), page(count(5))),
    (11, 2, 106, 200, body(sBandeira="2"), page(count(7))),
    (12, 2, 107, 200, body(sBandeira="3"), page(count("1.234"))),
    (13, 2, 108, 200, body(sBandeira="4"), page(count(2))),
    (14, 2, 109, 200, body(sBandeira="5"), page(count(9))),
    (14, 2, 109, 200, body(sBandeira="5"), page(count(9))),
    (15, 2, 110, 503, body(sBandeira="1"), "<html>busy</html>"),
    (16, 2, 111, 200, body(sBandeira="1"), page(count(5))),
    (17, 3, 301, 200, "", LANDING_3),
    (18, 3, 302, 200, body(sEstado="11"), state_page(11, [("1101", "RIO A")])),
    (19, 3, 303, 200, body(sEstado="62"), state_page(29, [])),
    (20, 4, 501, 200, "", LANDING_3),
    (21, 5, 601, 200, "", LANDING_3),
    (22, 7, 701, 200, "", LANDING_7),
    (23, 7, 702, 503, body(sBandeira="1"), "<html>busy</html>"),
]


def tables(spark):
    runs = spark.createDataFrame(
        RUNS,
        "crawl_id long, started_at timestamp, finished_at timestamp, targets array<string>, "
        "relevant_brands array<string>, resumed_from long",
    )
    pages = spark.createDataFrame(
        [(pid, cid, at(m), st, fb, h) for pid, cid, m, st, fb, h in PAGES],
        "page_id long, crawl_id long, fetched_at timestamp, http_status int, form_body string, html string",
    )
    return runs, pages


# ---------------------------------------------------------------- brute force


def roots():
    parent = {r[0]: r[5] for r in RUNS}
    out = {}
    for run in parent:
        seen, cur, depth = set(), run, 0
        while cur in parent and parent[cur] is not None and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        ok = cur in parent and parent[cur] is None
        out[run] = (cur, depth) if ok else (None, None)
    return out


def latest():
    r = roots()
    best = {}
    for pid, cid, m, st, fb, h in PAGES:
        root = r[cid][0]
        if root is None:
            continue
        key = (root, fb)
        cand = (at(m), pid, st, h)
        if key not in best or cand[:2] > best[key][:2]:
            best[key] = cand
    return best


class _Options(HTMLParser):
    def __init__(self, name):
        super().__init__(convert_charrefs=True)
        self.name, self.state, self.options, self.cur = name, "before", [], None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if self.state == "before" and tag == "select" and a.get("name") == self.name:
            self.state = "in"
        elif self.state == "in" and tag == "option":
            self.cur = [a.get("value"), ""]
            self.options.append(self.cur)
        elif self.state == "in":
            self.cur = None

    def handle_endtag(self, tag):
        if self.state == "in" and tag == "select":
            self.state = "done"
        self.cur = None

    def handle_data(self, data):
        if self.cur is not None:
            self.cur[1] += data


def options(html, name):
    p = _Options(name)
    p.feed(html)
    seen = {}
    for pos, (value, label) in enumerate(p.options):
        if value is None or value == "0":
            continue
        if label in seen:
            seen[label] = (value, seen[label][1])
        else:
            seen[label] = (value, pos)
    return [(label, v, pos) for label, (v, pos) in seen.items()]


def count_of(html):
    texts = [t for t in re.findall(r"(?is)<b(?:\s[^>]*)?>([^<]*)</b\s*>", re.sub(r"(?s)<!--.*?-->", "", html))
             if "registros" in t]
    if not texts:
        return 0
    toks = pyhtml.unescape(texts[0]).split()
    tok = toks[3] if len(toks) > 3 else ""
    return int(tok) if tok.isascii() and tok.isdigit() else 0


def targets_of(root):
    return {r[0]: r for r in RUNS}[root]


def brute_reports():
    lp = latest()
    counts = {k: count_of(v[3]) for k, v in lp.items()}
    rootset = {v[0] for v in roots().values() if v[0] is not None}
    states, cities, brands = {}, {}, {}
    for root in sorted(rootset):
        run = targets_of(root)
        land = lp.get((root, ""))
        if land is None:
            continue
        est = options(land[3], "sEstado")
        ban = options(land[3], "sBandeira")
        tg = set(run[3])
        if tg & {"states", "top_cities"}:
            states[root] = [(label, pos, counts.get((root, body(sEstado=v)), 0)) for label, v, pos in est]
        if "top_cities" in tg:
            rows = []
            for s_label, s_val, s_pos in est:
                sp = lp.get((root, body(sEstado=s_val)))
                if sp is None:
                    continue
                for c_label, c_val, c_pos in options(sp[3], "sMunicipio"):
                    n = counts.get((root, body(sEstado=s_val, sMunicipio=c_val)), 0)
                    rows.append((n, s_pos, c_pos, c_label, s_label))
            rows.sort(key=lambda x: (-x[0], x[1], x[2]))
            cities[root] = [(i + 1, r[3], r[0]) for i, r in enumerate(rows[:100])]
        if "relevant_brands" in tg:
            keep = set(run[4])
            out = {"OUTRA": [-1, 0]}
            for label, v, pos in ban:
                n = counts.get((root, body(sBandeira=v)), 0)
                if label in keep:
                    out[label] = [pos, n]
                else:
                    out["OUTRA"][1] += n
            brands[root] = sorted((label, p, n) for label, (p, n) in out.items())
    return states, cities, brands
