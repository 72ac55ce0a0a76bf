"""Alerts for running crawls that have stored no page for some time.

Pages and runs are signs of life. Each run keeps its last sign and a timer; stored
pages of any run move the present on and let the timers of silent runs go off, so an
alert does not wait for the run itself. Every micro-batch writes its alerts to a
partition of its own, and one that is replayed after a failure writes the same again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DEFAULT_WAIT = dt.timedelta(minutes=10)
ALERTS = "crawl_id long, last_sign_at long, stalled_at long, pages long"
# Times are microseconds. ``latest`` holds the pages stored at the last sign, so that repeated rows are not counted again.
STATE = "start long, last long, pages long, latest array<long>, alerted boolean"


def _signs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per stored page and run. Only pages carry the time that moves the present on."""
    started = runs.select(
        "crawl_id", F.lit(None).cast("timestamp").alias("present"), F.unix_micros("started_at").alias("at"), F.lit(None).cast("long").alias("page_id")
    )
    stored = pages.select("crawl_id", F.col("fetched_at").alias("present"), F.unix_micros("fetched_at").alias("at"), "page_id")
    # Rows as late as the present itself would count as too late without a delay.
    return stored.unionByName(started).withWatermark("present", "1 millisecond")


def _find_stalls(wait: int) -> Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def run(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, last, pages, latest, alerted = state.get if state.exists else (None, None, 0, [], False)
        present = (state.getCurrentWatermarkMs() + 1) * 1000
        stored: dict[int, set[int]] = {}
        if not state.hasTimedOut:
            for batch in batches:
                for at, page in zip(batch["at"], batch["page_id"], strict=True):
                    if pd.isna(page):
                        start = int(at)
                    elif last is None or at >= last:  # pages come in order: earlier ones are repeated rows
                        stored.setdefault(int(at), set()).add(int(page))
        present = max(present, *stored, 0)
        if start is not None and start <= present and (last is None or start > last):
            stored.setdefault(start, set())

        alerts = []
        for at in sorted(stored):
            if last is not None and at > last + wait and not alerted:
                alerts.append((key[0], last, last + wait, pages))
            if at != last:
                last, latest, alerted = at, [], False
            pages += len(stored[at].difference(latest))
            latest = sorted(stored[at].union(latest))
        if last is not None and last + wait <= present and not alerted:
            alerts.append((key[0], last, last + wait, pages))
            alerted = True

        state.update((start, last, pages, latest, alerted))
        ahead = [start] if start is not None and start > present else []
        if last is not None and not alerted:
            ahead.append(last)
        if ahead:
            # Goes off as soon as a page is stored at or after the end of the wait.
            due = -(-(min(ahead) + wait) // 1000) - 2
            state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs(), 1))
        yield pd.DataFrame(alerts, columns=["crawl_id", "last_sign_at", "stalled_at", "pages"])

    return run


def stalled_crawls_stream(
    pages: DataFrame,
    runs: DataFrame,
    read_crawl_runs: Callable[[SparkSession], DataFrame],
    output_path: str,
    checkpoint_path: str,
    wait: dt.timedelta = DEFAULT_WAIT,
    available_now: bool = True,
):
    """Start raising an alert for every run without a sign of life for ``wait``.

    ``pages`` and ``runs`` are streams; pages arrive in the order of ``fetched_at``, and
    a run's row with or before its first page. ``read_crawl_runs(session)`` reads the run
    table again for every micro-batch, as runs that have finished by then raise no alert.
    Pages of unknown runs only tell the time. Repeated rows change nothing.
    """
    found = _signs(pages, runs).groupBy("crawl_id").applyInPandasWithState(
        _find_stalls(wait // dt.timedelta(microseconds=1)), ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )

    def write(alerts: DataFrame, batch_id: int) -> None:
        known = read_crawl_runs(alerts.sparkSession).groupBy("crawl_id").agg(F.min("finished_at").alias("finished_at"))
        timed = alerts.withColumns({name: F.timestamp_micros(name) for name in ("last_sign_at", "stalled_at")})
        running = timed.join(known, "crawl_id").where(F.col("finished_at").isNull() | (F.col("finished_at") > F.col("stalled_at")))
        (
            running.select(*timed.columns, F.lit(batch_id).cast("long").alias("batch"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(output_path)
        )

    writer = found.writeStream.queryName("stalled_crawls").option("checkpointLocation", checkpoint_path).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def raised_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """All alerts so far."""
    schema = "crawl_id long, last_sign_at timestamp, stalled_at timestamp, pages long, batch long"
    return spark.read.schema(schema).parquet(output_path).drop("batch")
