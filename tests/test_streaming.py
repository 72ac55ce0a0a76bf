"""Streams fed chunk by chunk, stopped and restarted, end equal to the batch reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tally.plans import coverage
from tally.streaming.extracts import coverage_flags_stream, extract_stream
from tally.streaming.snapshots import latest_snapshot, snapshot_writer
from tests.helpers import scratch_dir, spark_rows

REGIONS = [("SP", "Sudeste"), ("RJ", "Sudeste"), ("RS", "Sul"), ("AC", "Norte"), ("MG", "Sudeste")]

# Invented extract rows: sex, birth date text, state, load minute.
ROWS = [
    ("F", "15/03/2003", "SP", 0), ("M", "15/03/1940", "RS", 0), ("F", None, "RJ", 0),
    ("M", "01/01/1990", "XX", 1), (None, "01/01/1990", "AC", 1), ("F", "29/02/2000", "SP", 1),
    ("F", "29/02/2000", "SP", 2), ("M", "1/1/1990", "RS", 2), ("F", "15/03/2003", " sp", 2),
]


def _run(start, landing, chunks, out, ckpt):
    for part in chunks:
        part.write.mode("append").parquet(landing)
        query = start(landing, out, ckpt)
        query.awaitTermination()
        assert query.exception() is None


def test_coverage_stream_restarts_to_the_batch_report(spark):
    regions = spark.createDataFrame(REGIONS, "SG_UF string, REGIAO string")
    t0 = dt.datetime(2021, 3, 1)
    rows = spark.createDataFrame(
        [(s, d, uf, t0 + dt.timedelta(minutes=m)) for s, d, uf, m in ROWS],
        "TP_SEXO string, DT_NASCIMENTO string, SG_UF string, loaded_at timestamp",
    )
    base = scratch_dir()
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"

    def start(landing, out, ckpt):
        return coverage_flags_stream(extract_stream(spark, landing, rows.schema), regions, out, ckpt)

    minute = F.minute("loaded_at")
    _run(start, landing, [rows.where(minute == m) for m in range(3)], out, ckpt)
    want = spark_rows(coverage.coverage_by_flags(rows, regions, coverage.DEFAULT_AS_OF))
    assert spark_rows(latest_snapshot(spark, out)) == want
    # A restart with nothing new neither loses nor repeats rows.
    start(landing, out, ckpt).awaitTermination()
    assert spark_rows(latest_snapshot(spark, out)) == want


def test_a_running_stream_keeps_its_last_snapshots_only(spark):
    out = scratch_dir() + "/out"
    spark.range(1).withColumn("batch", F.lit(0).cast("long")).write.partitionBy("batch").parquet(out)  # by an earlier run
    write = snapshot_writer(out, lambda state: state, keep=2)
    for batch in range(1, 6):
        write(spark.range(batch), batch)
    assert sorted(name for name in os.listdir(out) if name.startswith("batch=")) == ["batch=0", "batch=4", "batch=5"]
    assert latest_snapshot(spark, out).count() == 5
