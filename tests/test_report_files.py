"""Reports as the jobs write them: headers, order and values read back from the files."""

from __future__ import annotations

import csv
import glob
import os
import subprocess
import sys

from tally.functions.html import option_items
from tally.plans import coverage, crawl, files
from tests.helpers import data_dir, scratch_dir


def lines(folder: str) -> list[list[str]]:
    """All lines of the one data file of a folder."""
    (path,) = glob.glob(f"{folder}/*.csv")
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_flag_report_is_written_with_row_numbers(spark):
    out = scratch_dir() + "/report"
    report = coverage.coverage_by_flags_job(spark, data_dir("sf0.001"), out=out)
    header, *rows = lines(out)
    assert header == ["", *report.columns]
    assert [row[0] for row in rows] == [str(i) for i in range(report.count())]
    region, sex = header.index("REGIAO"), header.index("TP_SEXO")
    assert [(row[region], row[sex]) for row in rows] == sorted((row[region], row[sex]) for row in rows)


def test_cumulative_report_states_the_rows_left_out(spark):
    out = scratch_dir() + "/report"
    report = coverage.coverage_cumulative_skip_bad_dates_job(spark, data_dir("sf0.001"), out=out)
    assert len(lines(f"{out}/report")) == report.count() + 1
    header, (skipped,) = lines(f"{out}/skipped_rows")
    assert header == ["skipped_rows"] and int(skipped) > 0


def test_options_in_comments_are_not_read(spark):
    page = (
        '<!-- <select name="sEstado"><option value="9">OLD</option></select> -->'
        '<select name="sEstado"><option value="1">A</option><!-- <option value="2">B</option> --></select>'
    )
    (row,) = spark.createDataFrame([(page,)], "html string").select(option_items("html", "sEstado").alias("items")).collect()
    assert row["items"] == ['<option value="1">A']


def test_landing_pages_are_filtered_in_the_scan(spark):
    plan = crawl.facet_catalog_job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(form_body,)" in plan


def test_repeated_lines_tell_null_from_empty(spark):
    rows = [("f", 1, "t1", None), ("f", 1, "t2", ""), ("f", 2, "t1", None), ("f", 2, "t1", None), ("f", 3, "t1", "x")]
    found = files.duplicate_lines(spark.createDataFrame(rows, "source_file string, line_no long, loaded_at string, v string"))
    assert sorted(map(tuple, found.collect())) == [("f", 1, 2, 2, False), ("f", 2, 2, 1, True)]


def test_command_line_on_a_plain_installation():
    out, empty = scratch_dir() + "/report", scratch_dir()
    command = [sys.executable, "-m", "tally", "coverage_by_flags", data_dir("sf0.001"), "--out", out, "--as-of", "2030-01-01", "--master", "local[2]"]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(command, cwd=root, env=os.environ | {"SPARK_CONF_DIR": empty}, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert lines(out)[0][0] == ""
