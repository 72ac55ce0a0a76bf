"""Figures that change as files arrive late or again. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tally.plans import revisions
from tests.helpers import data_dir, scratch_dir, spark_rows
from tests.test_membership import extract, found
from tally.sources.tables import TableFolder

REGIONS = [("SP", "Sudeste"), ("BA", "Nordeste")]


def on(month: int, day: int = 5) -> dict:
    return {"loaded_at": dt.datetime(2021, month, day)}


def test_revisions_follow_lines_that_change_and_return(spark):
    regions = spark.createDataFrame(REGIONS, "SG_UF string, REGIAO string")
    line, other = {"source_file": "f", "line_no": 1}, {"source_file": "f", "line_no": 2}
    rows = extract(spark, [
        ("a", "202101", line | on(2)), ("a", "202101", line | on(2)), ("a", "202101", line | on(3, 1) | {"SG_UF": "BA"}),
        ("a", "202101", line | on(3, 9)),  # back within the month: March never shows the other state
        ("a", "202101", line | on(5) | {"TP_SITUACAO": "INATIVO"}), ("a", "202101", line | on(7)),
        ("b", "202101", other | on(2) | {"SG_UF": " ba "}), ("b", "202101", other | on(4) | {"SG_UF": "??"}),
    ])
    assert found(revisions.coverage_revisions(rows, regions)) == sorted([
        ("202102", "202101", "Sudeste", 1, 0, 1), ("202105", "202101", "Sudeste", 0, 1, -1), ("202107", "202101", "Sudeste", 1, 0, 1),
        ("202102", "202101", "Nordeste", 1, 0, 1), ("202104", "202101", "Nordeste", 0, 1, -1), ("202104", "202101", None, 1, 0, 1),
    ], key=repr)
    assert found(revisions.coverage_revisions(rows.limit(0), regions)) == []


def test_deliveries_one_by_one_again_and_all_at_once_agree(spark):
    t = TableFolder(spark, data_dir("odd"))
    at_once, in_parts = scratch_dir() + "/counts", scratch_dir() + "/counts"
    revisions.take_in_deliveries(spark, t.beneficiaries, at_once)
    middle = F.lit(t.beneficiaries.select(F.percentile(F.unix_seconds("loaded_at"), 0.9)).first()[0])
    early, late = F.unix_seconds("loaded_at") < middle, F.unix_seconds("loaded_at") >= middle
    for part in (early, late, early, late):
        revisions.take_in_deliveries(spark, t.beneficiaries.where(part), in_parts)
    # A delivery that was written twice, as after a stop between writing and noting it.
    spark.read.parquet(in_parts).limit(50).write.mode("append").parquet(in_parts)
    first, second = (spark_rows(revisions.coverage_of_deliveries(spark.read.parquet(p), t.state_regions)) for p in (at_once, in_parts))
    assert first and first == second


def test_a_new_delivery_replaces_its_file_whole(spark):
    regions, counts = spark.createDataFrame(REGIONS, "SG_UF string, REGIAO string"), scratch_dir() + "/counts"
    file = {"source_file": "f", "TP_SEXO": "F", "DT_NASCIMENTO": "01/01/1990"}
    revisions.take_in_deliveries(spark, extract(spark, [("a", "202101", file | on(2)), ("b", "202101", file | on(2) | {"SG_UF": "BA"})]), counts)
    revisions.take_in_deliveries(spark, extract(spark, [("a", "202101", file | on(3))]), counts)
    revisions.take_in_deliveries(spark, extract(spark, [("b", "202101", file | on(1))]), counts)
    assert found(revisions.coverage_of_deliveries(spark.read.parquet(counts), regions)) == [("202101", "F", "Sudeste", 0, 1, 1, 1, 0, 1)]
