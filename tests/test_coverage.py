"""Coverage reports on a small input that separates the two variants."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tally.plans import coverage as cov
from tests.helpers import scratch_dir

AS_OF = dt.date(2021, 3, 15)

REGIONS = {
    "Centro-Oeste": "DF GO MS MT",
    "Nordeste": "AL BA CE MA PB PE PI RN SE",
    "Norte": "AC AM AP PA RO RR TO",
    "Sudeste": "ES MG RJ SP",
    "Sul": "PR RS SC",
}

# Invented beneficiary rows: sex, birth date text, state.
EDGE_ROWS = [
    ("F", "15/03/2003", "SP"),
    ("F", "15/03/2002", "RJ"),
    ("F", "16/03/1975", "MG"),
    ("F", "15/03/1975", "ES"),
    ("M", "15/03/1960", "RS"),
    ("M", "15/03/1940", "SC"),
    ("M", "14/03/1940", "PR"),
    ("F", "29/02/2000", "BA"),
    ("M", "01/01/2022", "AM"),
    (None, "01/01/1990", "DF"),
    ("F", None, "GO"),
    ("M", "01/01/1990", "XX"),
    ("M", "01/01/1990", None),
]


@pytest.fixture(scope="module")
def state_regions(spark):
    rows = [(uf, region) for region, ufs in REGIONS.items() for uf in ufs.split()]
    return spark.createDataFrame(rows, "SG_UF string, REGIAO string")


def extract(spark, rows, files=None):
    files = files or ["ben202103_ativos_XX_l00000.csv"] * len(rows)
    data = [(f, i + 2, "ATIVO", *r) for i, (f, r) in enumerate(zip(files, rows))]
    return spark.createDataFrame(
        data, "source_file string, line_no long, TP_SITUACAO string, TP_SEXO string, DT_NASCIMENTO string, SG_UF string"
    )


def test_flag_variant(spark, state_regions):
    got = {tuple(r) for r in cov.coverage_by_flags(extract(spark, EDGE_ROWS), state_regions, AS_OF).collect()}
    assert got == {
        ("M", None, 0, 2, 2, 2, 0),
        (None, "Centro-Oeste", 0, 1, 1, 1, 0),
        ("F", "Centro-Oeste", 0, 0, 0, 0, 0),
        ("F", "Nordeste", 0, 1, 1, 1, 0),
        ("M", "Norte", 1, 1, 1, 1, 0),
        ("F", "Sudeste", 1, 3, 4, 4, 0),
        ("M", "Sul", 0, 0, 1, 2, 1),
    }


def test_band_variant_cumulative(spark, state_regions):
    got = {tuple(r) for r in cov.coverage_cumulative(extract(spark, EDGE_ROWS), state_regions, AS_OF).collect()}
    assert got == {
        ("F", "Nordeste", None, 1, 1, 1, None),
        ("F", "Sudeste", 1, 3, 4, 4, None),
        ("M", "Norte", 1, 1, 1, 1, None),
        ("M", "Sul", None, None, None, 1, 2),
        ("M", "XX", None, 1, 1, 1, None),
    }


def test_band_variant_equals_filtered_sums_joined(spark, state_regions):
    long = cov.coverage_by_band(extract(spark, EDGE_ROWS), state_regions, AS_OF)
    from tally.functions.values import band_sets
    from tally.operators.aggregates import outer_merge
    from pyspark.sql import functions as F

    parts = [
        long.where(F.col("FAIXA_ETARIA").isin(*labels)).groupBy("TP_SEXO", "REGIAO").agg(F.sum("QTD_PESSOAS").alias(name))
        for name, labels in band_sets().items()
    ]
    merged = outer_merge(parts, ["TP_SEXO", "REGIAO"]).select("TP_SEXO", "REGIAO", *band_sets())
    wide = cov.cumulative_from_bands(long)
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in wide.collect()}


def test_band_variant_fails_on_unreadable_date(spark, state_regions):
    rows = EDGE_ROWS + [("F", "31/02/2000", "SP")]
    with pytest.raises(Exception, match="unreadable birth date"):
        cov.coverage_by_band(extract(spark, rows), state_regions, AS_OF).collect()


def test_unpadded_date_parses_only_in_band_variant(spark, state_regions):
    rows = [("F", "1/2/2000", "SP")]
    flags = cov.coverage_by_flags(extract(spark, rows), state_regions, AS_OF).first()
    assert (flags["ATE_18"], flags["ATE_45"]) == (0, 0)
    band = cov.coverage_by_band(extract(spark, rows), state_regions, AS_OF).first()
    assert band["FAIXA_ETARIA"] == "19-45"


def test_skip_bad_dates_reports_left_out_rows(spark, state_regions):
    rows = EDGE_ROWS + [("F", "31/02/2000", "SP"), ("M", " 01/01/1990", "RJ"), ("M", "NA", "RJ")]
    report, skipped = cov.coverage_cumulative_skip_bad_dates(extract(spark, rows), state_regions, AS_OF)
    assert skipped.first()["skipped_rows"] == 2
    base = cov.coverage_cumulative(extract(spark, EDGE_ROWS), state_regions, AS_OF)
    assert {tuple(r) for r in report.collect()} == {tuple(r) for r in base.collect()}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=len(EDGE_ROWS), max_size=len(EDGE_ROWS)))
def test_partial_counts_fold_to_whole_for_any_file_split(spark, state_regions, assignment):
    rows = [r for r in EDGE_ROWS if r[0] and r[1] and r[2]]
    files = [f"ben202103_ativos_SP_l{a:05d}.csv" for a in assignment[: len(rows)]]
    df = extract(spark, rows, files)
    folded = cov.merge_partial_counts(df, state_regions, AS_OF)
    whole = cov.coverage_by_band(df, state_regions, AS_OF)
    assert sorted(map(tuple, folded.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_cumulative_columns_never_decrease(spark, state_regions):
    for r in cov.coverage_by_flags(extract(spark, EDGE_ROWS), state_regions, AS_OF).collect():
        assert r["ATE_18"] <= r["ATE_45"] <= r["ATE_60"] <= r["ATE_80"]


def test_written_flag_report_has_row_numbers_in_order(spark, state_regions):
    out = scratch_dir() + "/q1"
    cov.write_flag_report(cov.coverage_by_flags(extract(spark, EDGE_ROWS), state_regions, AS_OF), out)
    (part,) = [f for f in os.listdir(out) if f.endswith(".csv")]
    lines = open(os.path.join(out, part), encoding="utf-8").read().splitlines()
    assert lines[0] == ",TP_SEXO,REGIAO,ATE_18,ATE_45,ATE_60,ATE_80,MAIOR_80"
    assert lines[1].startswith("0,M,,0,2,2,2,0")
    regions = [line.split(",")[2] for line in lines[1:]]
    assert regions == sorted(regions)
    assert [int(line.split(",")[0]) for line in lines[1:]] == list(range(len(lines) - 1))


def test_band_by_month_ages_on_each_month_end(spark, state_regions):
    # Invented rows: (ref_month, sex, birth date text, state).
    rows = [
        ("202102", "F", "29/02/2000", "SP"),  # 28/02/2021 comes before the birthday: 20, band 19-45
        ("202103", "F", "29/02/2000", "SP"),  # 31/03/2021: 21
        ("202102", "M", "28/02/2003", "RS"),  # birthday on the month end: 18, band 18-
        ("202102", "M", "01/03/2003", "RS"),  # one day short of 18: 17, band 18-
        ("202102", "M", "1/3/1940", "XX"),    # unpadded date, unknown state kept as its region
        ("202102", "M", "31/02/1990", "SP"),  # not a calendar date: left out
        ("202102", "NA", "01/01/1990", "SP"),  # null token: dropped
    ]
    df = spark.createDataFrame(rows, "ref_month string, TP_SEXO string, DT_NASCIMENTO string, SG_UF string")
    got = {tuple(r[:4]): r["QTD_PESSOAS"] for r in cov.coverage_band_by_month(df, state_regions).collect()}
    assert got == {
        ("202102", "F", "19-45", "Sudeste"): 1,
        ("202103", "F", "19-45", "Sudeste"): 1,
        ("202102", "M", "18-", "Sul"): 2,
        ("202102", "M", "61-80", "XX"): 1,
    }
