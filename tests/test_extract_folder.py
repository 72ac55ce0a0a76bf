"""Coverage from CSV files written by hand: column orders, quotes, missing columns and the quality record."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest
from tally.plans.extract_folder import coverage_from_extract_folder
from tests.helpers import scratch_dir

# Made-up people, for this test only.
FIRST = '"TP_SEXO";"DT_NASCIMENTO";"SG_UF";"NM_PLANO"\nF;15/03/2011;SP;"a ""b""; c"\nM;16/3/1931;SP;Saúde\n'
SECOND = '"SG_UF";"NM_PLANO";"DT_NASCIMENTO";"TP_SEXO"\nSP;;15/03/2011;F\nXX;x;soon;F\n'


def _written(folder):
    (path,) = glob.glob(os.path.join(folder, "*.csv"))
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def _extracts(*texts):
    folder = scratch_dir()
    for i, text in enumerate(texts):
        with open(f"{folder}/extract{i}.csv", "w", encoding="latin-1") as file:
            file.write(text)
    return folder


def test_both_variants_and_their_files(spark):
    regions = spark.createDataFrame([("SP", "Sudeste")], "SG_UF string, REGIAO string")
    out = scratch_dir() + "/reports"
    got = coverage_from_extract_folder(spark, _extracts(FIRST, SECOND), regions, dt.date(2021, 3, 15), out)
    assert {tuple(row) for row in got.collect()} == {
        ("flags", "F", "Sudeste", 2, 2, 2, 2, 0),
        ("flags", "M", "Sudeste", 0, 0, 0, 0, 0),
        ("flags", "F", None, 0, 0, 0, 0, 0),
        ("bands", "F", "Sudeste", 2, 2, 2, 2, None),
        ("bands", "M", "Sudeste", None, None, None, None, 1),
    }
    assert [row[:3] for row in _written(f"{out}/flags")] == [["", "TP_SEXO", "REGIAO"], ["0", "F", ""], ["1", "F", "Sudeste"], ["2", "M", "Sudeste"]]
    assert _written(f"{out}/nulls_per_column") == [["TP_SEXO", "DT_NASCIMENTO", "SG_UF", "NM_PLANO"], ["0", "0", "0", "1"]]
    header, values = _written(f"{out}/run")
    assert header[2:] == ["files", "lines", "unreadable_birth_dates"] and values[2:] == ["2", "4", "1"]


def test_a_file_without_a_needed_column_fails(spark):
    regions = spark.createDataFrame([("SP", "Sudeste")], "SG_UF string, REGIAO string")
    with pytest.raises(ValueError, match="missing column"):
        coverage_from_extract_folder(spark, _extracts(FIRST, '"TP_SEXO";"SG_UF"\nF;SP\n'), regions)
