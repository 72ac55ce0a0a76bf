"""Column expressions: dates, ages, flags, bands, HTML extraction, forms, name keys."""

from __future__ import annotations

import datetime as dt
import html as pyhtml

import pytest
from pyspark.sql import functions as F

from tally.functions.dates import age_by_days, age_calendar, lenient_date, month_end, strict_date
from tally.functions.forms import form_body
from tally.functions.html import count_from_token, count_text, fourth_token, option_items, option_label, option_value
from tally.functions.values import age_band, threshold_flags

AS_OF = dt.date(2021, 3, 15)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strict_and_lenient_dates(spark):
    cases = {
        "01/02/1990": (dt.date(1990, 2, 1), dt.date(1990, 2, 1)),
        "1/2/1990": (None, dt.date(1990, 2, 1)),
        "31/02/1990": (None, None),
        "00/05/1990": (None, None),
        "12/13/1990": (None, None),
        "29/02/2000": (dt.date(2000, 2, 29), dt.date(2000, 2, 29)),
        "29/02/1900": (None, None),
        "1990-02-01": (None, None),
        " 01/02/1990": (None, None),
        "01/02/1990 00:00:00": (None, None),
        "": (None, None),
        "NA": (None, None),
        None: (None, None),
    }
    rows = one_col(spark, list(cases)).select("v", strict_date("v").alias("s"), lenient_date("v").alias("l")).collect()
    got = {r["v"]: (r["s"], r["l"]) for r in rows}
    assert got == cases


def test_ages_agree_and_disagree_like_the_two_variants(spark):
    births = {
        "15/03/2003": (18, 18),
        "15/03/2002": (19, 19),
        "16/03/1975": (45, 45),
        "15/03/1975": (46, 46),
        "15/03/1960": (61, 60),
        "15/03/1940": (81, 80),
        "14/03/1940": (81, 81),
        "29/02/2000": (21, 21),
        "01/01/2022": (-1, -1),
    }
    df = one_col(spark, list(births)).select(
        "v",
        age_calendar(strict_date("v"), AS_OF).alias("cal"),
        age_by_days(strict_date("v"), AS_OF).alias("days"),
    )
    assert {r["v"]: (r["cal"], r["days"]) for r in df.collect()} == births


def test_calendar_age_of_leap_day_birth_before_birthday(spark):
    df = one_col(spark, ["29/02/2000"]).select(age_calendar(strict_date("v"), dt.date(2019, 2, 28)).alias("a"))
    assert df.first()["a"] == 18


def test_flags_and_bands(spark):
    ages = [-1, 18, 19, 45, 46, 60, 61, 80, 81, None]
    df = one_col(spark, ages, "int")
    flags = threshold_flags("v")
    rows = df.select("v", age_band("v").alias("band"), *[c.alias(k) for k, c in flags.items()]).collect()
    by_age = {r["v"]: r for r in rows}
    assert by_age[-1]["band"] == "18-" and by_age[18]["band"] == "18-"
    assert by_age[19]["band"] == "19-45" and by_age[46]["band"] == "46-60"
    assert by_age[61]["band"] == "61-80" and by_age[81]["band"] == "81+"
    assert by_age[None]["band"] is None
    assert [by_age[None][k] for k in flags] == [0, 0, 0, 0, 0]
    assert [by_age[60][k] for k in flags] == [0, 0, 1, 1, 0]
    assert [by_age[81][k] for k in flags] == [0, 0, 0, 0, 1]


def test_month_end(spark):
    df = one_col(spark, ["202002", "202102", "202012"]).select(month_end("v").alias("e"))
    assert [r["e"] for r in df.collect()] == [dt.date(2020, 2, 29), dt.date(2021, 2, 28), dt.date(2020, 12, 31)]


# Invented page fragments; the wording only follows the count rule.
COUNT_CASES = [
    ("<b>A busca retornou 297 registros</b>", True, 297),
    ('<b>Aviso</b><b class="x">A busca retornou 5 registros</b>', True, 5),
    ("<b>  A  busca retornou   7 registros</b>", True, 7),
    ("<B>A busca\n retornou\n 11 registros</B>", True, 11),
    ("<b>A busca retornou 1.234 registros</b>", True, 0),
    ("<b>A busca retornou -5 registros</b>", True, 0),
    ("<b>A busca retornou 1 registro</b>", False, 0),
    ("<b>A busca retornou 9 REGISTROS</b>", False, 0),
    ("<b>Sem registros</b><b>A busca retornou 8 registros</b>", True, 0),
    ("<b>A busca retornou <i>4</i> registros</b>", False, 0),
    ("<!-- <b>A busca retornou 3 registros</b> --><b>A busca retornou 12 registros</b>", True, 12),
    ("<b>A busca retornou&nbsp;6 registros</b>", True, 6),
    ("<p>Erro</p>", False, 0),
    ("<br><b>A&#32;busca retornou 13 registros</b>", True, 13),
]


def python_count(page: str):
    """Brute-force reading of the count rule with the standard library parser."""
    import re
    from html.parser import HTMLParser

    class Bolds(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=False)
            self.stack, self.found = [], []

        def handle_starttag(self, tag, attrs):
            if self.stack:
                self.stack[-1][1] = False
            self.stack.append([tag, True, ""])

        def handle_startendtag(self, tag, attrs):
            if self.stack:
                self.stack[-1][1] = False

        def handle_endtag(self, tag):
            while self.stack:
                t, text_only, text = self.stack.pop()
                if t == "b" and text_only:
                    self.found.append(text)
                if t == tag:
                    break

        def handle_data(self, data):
            if self.stack:
                self.stack[-1][2] += data

        def handle_entityref(self, name):
            self.handle_data(f"&{name};")

        def handle_charref(self, name):
            self.handle_data(f"&#{name};")

    p = Bolds()
    p.feed(re.sub(r"(?s)<!--.*?-->", "", page))
    texts = [t for t in p.found if "registros" in t]
    if not texts:
        return False, 0
    tokens = pyhtml.unescape(texts[0]).split()
    tok = tokens[3] if len(tokens) > 3 else ""
    return True, int(tok) if tok.isascii() and tok.isdigit() else 0


@pytest.mark.parametrize("page,matched,count", COUNT_CASES)
def test_count_rule(spark, page, matched, count):
    text = count_text("v")
    row = one_col(spark, [page]).select(text.isNotNull().alias("m"), count_from_token(fourth_token(text)).alias("n")).first()
    assert (row["m"], row["n"]) == (matched, count)
    assert python_count(page) == (matched, count)


def test_options_in_document_order(spark):
    page = (
        '<select name="sEstado"><option value="0">Todos</option><option value="1">A</option>\n'
        "<option selected value=2>B &amp; C</option><option value='3'>A</option></select>"
        '<select name="sEstadoX"><option value="9">Z</option></select>'
    )
    df = one_col(spark, [page]).select(F.posexplode(option_items("v", "sEstado")).alias("pos", "item"))
    rows = df.select("pos", option_value("item").alias("value"), option_label("item").alias("label")).collect()
    assert [(r["pos"], r["value"], r["label"]) for r in rows] == [
        (0, "0", "Todos"), (1, "1", "A"), (2, "2", "B & C"), (3, "3", "A"),
    ]
    assert one_col(spark, [page]).select(option_items("v", "sMunicipio").alias("x")).first()["x"] is None


def test_form_body_defaults_and_encoding(spark):
    row = one_col(spark, ["a b*~"]).select(
        form_body().alias("none"), form_body(sEstado=F.lit("SP")).alias("state"), form_body(sBandeira=F.col("v")).alias("enc")
    ).first()
    assert row["none"] == "sCnpj=&sRazaoSocial=&sEstado=0&sMunicipio=0&sBandeira=0&sProduto=0&sTipodePosto=0&p=1&hPesquisar=PESQUISAR"
    assert "&sEstado=SP&sMunicipio=0&" in row["state"]
    assert "&sBandeira=a+b%2A~&" in row["enc"]


def test_scale_settings_grow_with_input_and_stay_bounded():
    from tally.session import MAX_SHUFFLE_PARTITIONS, scale_settings

    small = scale_settings(45 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    tb = 1024 ** 4
    large = scale_settings(100 * tb, cores=8000)
    assert int(large["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    mid = scale_settings(10 * tb, cores=800)
    assert int(mid["spark.sql.shuffle.partitions"]) == 20480
    assert all(s["spark.sql.adaptive.enabled"] == "true" for s in (small, mid, large))


def test_apply_scale_settings_reads_the_folder_size(spark):
    import os

    from tally.session import apply_scale_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = apply_scale_settings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
        assert int(got["spark.sql.shuffle.partitions"]) >= 2
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == got["spark.sql.files.maxPartitionBytes"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_literal_lookups(spark):
    from tally.functions.values import lookup_or_null, lookup_or_self

    mapping = {"SP": "Sudeste", "RS": "Sul"}
    df = spark.createDataFrame([("SP",), ("sp",), ("XX",), (None,), ("RS",)], "uf string")
    rows = df.select(lookup_or_null("uf", mapping).alias("n"), lookup_or_self("uf", mapping).alias("s")).collect()
    assert [(r["n"], r["s"]) for r in rows] == [
        ("Sudeste", "Sudeste"), (None, "sp"), (None, "XX"), (None, None), ("Sul", "Sul"),
    ]
    assert df.select(lookup_or_null("uf", {}).alias("n")).where("n is not null").count() == 0
