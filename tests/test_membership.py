"""People over time and extract checks, against answers worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tally.plans import coverage, files, membership, quality
from tally.plans.ingest import standing_copies

SCHEMA = (
    "source_file string, line_no long, loaded_at timestamp, ref_month string, ID_BENEFICIARIO string, CD_OPERADORA long, "
    "TP_SITUACAO string, TP_SEXO string, DT_NASCIMENTO string, SG_UF string, CD_MUNICIPIO long, NM_PLANO string"
)


def extract(spark, rows):
    """``rows`` of person, month and any other columns; each is a line of its own unless it says otherwise."""
    columns = [part.split()[0] for part in SCHEMA.split(", ")]
    base = {"CD_OPERADORA": 1, "TP_SITUACAO": "ATIVO", "loaded_at": dt.datetime(2021, 5, 1), "SG_UF": "SP"}
    full = []
    for i, (person, month, other) in enumerate(rows):
        row = base | {"line_no": i, "source_file": f"ben_{month}_SP_x.csv", "ref_month": month, "ID_BENEFICIARIO": person} | other
        full.append(tuple(row.get(name) for name in columns))
    return spark.createDataFrame(full, SCHEMA)


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_spells_cross_the_year_and_end_at_a_gap(spark):
    rows = extract(spark, [
        ("a", "202011", {}), ("a", "202012", {}), ("a", "202012", {}), ("a", "202101", {}), ("a", "202103", {}),
        ("a", "202103", {"CD_OPERADORA": 2}), ("a", "202102", {"TP_SITUACAO": "INATIVO"}), ("b", "202103", {"TP_SITUACAO": "ativo"}),
    ])
    assert found(membership.membership_spells(rows)) == [
        ("a", 1, "202011", "202101", 3, False), ("a", 1, "202103", "202103", 1, True), ("a", 2, "202103", "202103", 1, True),
    ]
    assert found(membership.membership_spells(rows.limit(0))) == []


def test_a_line_loaded_again_counts_as_last_written(spark):
    line = {"source_file": "f", "line_no": 1}
    rows = extract(spark, [("a", "202101", line), ("a", "202101", line | {"TP_SITUACAO": "INATIVO", "loaded_at": dt.datetime(2021, 6, 1)})])
    assert found(membership.membership_spells(rows)) == []


def test_cohorts_keep_months_without_anyone_and_people_who_return(spark):
    rows = extract(spark, [
        ("a", "202101", {}), ("b", "202101", {}), ("a", "202103", {}), ("c", "202103", {}), ("c", "202103", {"CD_OPERADORA": 2}),
        ("a", "202102", {"TP_SITUACAO": "INATIVO"}),
    ])
    assert found(membership.joining_cohort_retention(rows)) == [
        ("202101", "202101", 2, 2, 1.0), ("202101", "202102", 2, 0, 0.0), ("202101", "202103", 2, 1, 0.5), ("202103", "202103", 1, 1, 1.0),
    ]


def test_person_master_settles_each_attribute_on_its_own(spark):
    regions = spark.createDataFrame([("SP", "Sudeste"), ("RJ", "Sudeste")], "SG_UF string, REGIAO string")
    cities = spark.createDataFrame([(10,), (20,)], "CD_MUNICIPIO long")
    rows = extract(spark, [
        ("a", "202101", {"TP_SEXO": "F", "DT_NASCIMENTO": "1/2/1990", "CD_MUNICIPIO": 20}),
        ("a", "202102", {"TP_SEXO": " m ", "DT_NASCIMENTO": "01/03/2021", "SG_UF": "sp", "CD_MUNICIPIO": 99}),
        ("a", "202102", {"TP_SEXO": "f", "DT_NASCIMENTO": "31/02/1990", "SG_UF": "RJ"}),
        ("b", "202101", {"TP_SEXO": "X", "SG_UF": "XX"}),
    ])
    assert found(membership.person_master(rows, regions, cities)) == [
        ("a", "F", dt.date(1990, 2, 1), "RJ", 20, "202101", "202102", 2, True),
        ("b", None, None, None, None, "202101", "202101", 1, False),
    ]


def test_only_files_loaded_again_are_searched_for_replaced_lines(spark):
    again = {"source_file": "again", "line_no": 1}
    rows = extract(spark, [
        ("a", "202101", {"source_file": "once"}), ("a", "202101", {"source_file": "once", "line_no": 0}),
        ("b", "202101", again), ("c", "202101", again | {"loaded_at": dt.datetime(2021, 6, 1)}), ("d", "202101", {"source_file": None}),
    ])
    standing = standing_copies(rows.select("source_file", "line_no", "loaded_at", "ID_BENEFICIARIO"))
    assert [row[3] for row in sorted(standing.collect(), key=lambda row: row[3])] == ["a", "a", "c", "d"]


def test_suspicious_extracts_at_and_beyond_the_factor(spark):
    regions = spark.createDataFrame([("SP", "Sudeste")], "SG_UF string, REGIAO string")
    months = {"202011": 2, "202012": 4, "202101": 9, "202103": 4, "202104": 2, "202105": 1}
    rows = extract(spark, [(str(i), month, {}) for month, n in months.items() for i in range(n)])
    got = found(files.suspicious_extracts(rows.union(rows), regions).where("TP_SITUACAO = 'ATIVO'").drop("TP_SITUACAO"))
    assert got == [("202101", "SP", "grown", 9, 4), ("202102", "SP", "missing", 0, 9)]
    inactive = files.suspicious_extracts(rows, regions).where("TP_SITUACAO = 'INATIVO'")
    assert {row["problem"] for row in inactive.collect()} == {"missing"} and inactive.count() == 7


def test_late_file_at_exactly_the_limit_is_in_time(spark):
    on_time, late = dt.datetime(2021, 3, 3), dt.datetime(2021, 3, 3, 0, 0, 1)
    rows = extract(spark, [("a", "202101", {"source_file": "x", "loaded_at": on_time}), ("a", "202101", {"source_file": "y", "loaded_at": late})])
    assert found(files.late_files(rows)) == [("y", "202101", late, 30, 1)]


def test_flags_by_state_keep_codes_as_written(spark):
    rows = extract(spark, [
        ("a", "202101", {"TP_SEXO": "F", "DT_NASCIMENTO": "15/03/2011"}), ("b", "202101", {"TP_SEXO": "F", "SG_UF": "sp"}),
        ("c", "202101", {"TP_SEXO": "F", "SG_UF": None, "DT_NASCIMENTO": "15/03/1931"}),
    ])
    assert found(coverage.coverage_flags_by_state(rows)) == [
        ("F", "SP", 1, 1, 1, 1, 0), ("F", "sp", 0, 0, 0, 0, 0), ("F", None, 0, 0, 0, 0, 1),
    ]


def test_profile_and_summary_scan_without_copying_rows(spark):
    rows = extract(spark, [("a", "202101", {"TP_SEXO": "F"}), ("b", "202102", {"TP_SEXO": "m"}), ("b", "202102", {})])
    regions = spark.createDataFrame([("SP", "Sudeste")], "SG_UF string, REGIAO string")
    profile, summary = quality.column_profile(rows), quality.quality_summary(rows, regions)
    for df in (profile, summary):
        assert "Expand" not in df._jdf.queryExecution().executedPlan().toString()
    assert found(profile.where(F.col("column_name").isin("TP_SEXO", "NM_PLANO"))) == [("NM_PLANO", 0, 0, None, None), ("TP_SEXO", 2, 2, "F", "m")]
    assert found(summary) == [(3, 2, 2, 3, 2, 3, 2, 0)]


def test_switches_look_both_ways_in_time_and_forgive_short_breaks(spark):
    rows = extract(spark, [
        # "a" overlaps two carriers by a month, "b" is without one for three months.
        ("a", "202101", {}), ("a", "202102", {}), ("a", "202102", {"CD_OPERADORA": 2}), ("a", "202103", {"CD_OPERADORA": 2}),
        ("b", "202012", {}), ("b", "202104", {"CD_OPERADORA": 2}), ("c", "202012", {}), ("c", "202105", {"CD_OPERADORA": 2}),
        # "d" comes back after three months, so nothing was left; "e" only goes to the one it stays with.
        ("d", "202012", {}), ("d", "202103", {}), ("d", "202101", {"CD_OPERADORA": 2}), ("e", "202101", {}), ("e", "202102", {}),
        ("e", "202101", {"CD_OPERADORA": 2}), ("z", "202106", {}),
    ])
    assert found(membership.carrier_switches(rows)) == [("a", 1, 2, "202102", "202102", 0), ("e", 2, 1, "202101", "202101", 0)]
    assert ("b", 1, 2, "202012", "202104", 4) in found(membership.carrier_switches(rows, 4))


def test_memberships_held_at_once(spark):
    rows = extract(spark, [
        ("a", "202101", {"NM_PLANO": "x"}), ("a", "202101", {"NM_PLANO": "X"}), ("a", "202101", {}), ("a", "202101", {}),
        ("b", "202101", {}), ("c", "202101", {"TP_SITUACAO": "INATIVO"}), ("b", "202102", {"NM_PLANO": "x", "CD_OPERADORA": 2}),
    ])
    assert found(membership.concurrent_coverage(rows)) == [("202101", 1, 1), ("202101", 3, 1), ("202102", 1, 1)]
