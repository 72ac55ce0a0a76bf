"""Coverage reports straight from a folder of raw CSV extract files, with a quality record of the run."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.values import CUMULATIVE_COLUMNS, FLAG_COLUMNS
from tally.operators.lineage import materialize, work_path
from tally.plans.coverage import (
    coverage_by_flags,
    coverage_cumulative_skip_bad_dates,
    write_cumulative_report,
    write_flag_report,
)
from tally.sources.csv import csv_scan_directory, write_csv
from tally.sources.tables import TableFolder

COVERAGE_COLUMNS = ("TP_SEXO", "DT_NASCIMENTO", "SG_UF")


def coverage_from_extract_folder(
    spark: SparkSession, extracts: str, state_regions: DataFrame, as_of: dt.date | None = None, out: str | None = None
) -> DataFrame:
    """Both coverage variants over every line of the CSV files in ``extracts``.

    Ages are taken on ``as_of``, or today. A file without one of :data:`COVERAGE_COLUMNS` fails the run. The text is parsed
    once, into a narrow table that all figures are taken from. ``out`` (a new folder
    under the shared one if not given) gets the reports ``flags`` and ``bands``, and
    the quality record: ``lines_per_file``, ``nulls_per_column`` and ``run``.
    """
    started = time.monotonic()
    out = out or work_path(spark, "coverage-from-extracts")
    parsed = csv_scan_directory(spark, extracts, COVERAGE_COLUMNS, keep_others=True)
    missing = F.struct(*[F.col(name).isNull().alias(name) for name in parsed.columns])
    narrow = parsed.select(*COVERAGE_COLUMNS, F.input_file_name().alias("file"), missing.alias("missing"))
    path = work_path(spark, "extract-lines")
    narrow.write.parquet(path)
    lines = spark.read.schema(narrow.schema).parquet(path)

    flags = materialize(coverage_by_flags(lines, state_regions, as_of))
    bands, skipped = coverage_cumulative_skip_bad_dates(lines, state_regions, as_of)
    bands = materialize(bands)
    write_flag_report(flags, f"{out}/flags")
    write_cumulative_report(bands, f"{out}/bands")

    nulls = [F.count_if(F.col("missing")[name]).alias(name) for name in parsed.columns]
    per_file = materialize(lines.groupBy("file").agg(F.count("*").alias("lines"), *nulls))
    write_csv(per_file.select("file", "lines").orderBy("file"), f"{out}/lines_per_file")
    totals = per_file.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in parsed.columns])
    write_csv(totals, f"{out}/nulls_per_column", single_file=True)
    run = per_file.agg(F.count("*").alias("files"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")).select(
        F.lit(dt.date.today()).alias("run_date"),
        F.lit(round(time.monotonic() - started, 1)).alias("seconds"),
        "files",
        "lines",
        skipped.scalar().alias("unreadable_birth_dates"),
    )
    write_csv(run, f"{out}/run", single_file=True)

    named = bands.select("TP_SEXO", "REGIAO", *[F.col(a).alias(b) for a, b in zip(CUMULATIVE_COLUMNS, FLAG_COLUMNS, strict=True)])
    both = flags.withColumn("variant", F.lit("flags")).unionByName(named.withColumn("variant", F.lit("bands")))
    return both.select("variant", "TP_SEXO", "REGIAO", *FLAG_COLUMNS)


def coverage_from_extract_folder_job(
    spark: SparkSession, folder: str, extracts: str | None = None, as_of: dt.date | None = None, out: str | None = None
) -> DataFrame:
    """The reports over the CSV files in ``extracts`` (``extracts`` in ``folder`` if not given), with the regions of ``folder``."""
    return coverage_from_extract_folder(spark, extracts or f"{folder}/extracts", TableFolder(spark, folder).state_regions, as_of, out)
