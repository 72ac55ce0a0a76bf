"""Stalled crawls are reported once each, whatever the cuts between micro-batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tally.streaming.stalls import raised_alerts, stalled_crawls_stream
from tally.streaming.stations import page_stream
from tests.helpers import scratch_dir

START = dt.datetime(2020, 11, 18, 22)
WAIT = 10


def _at(minute):
    return None if minute is None else START + dt.timedelta(minutes=minute)


def _invented(seed):
    """Runs (id, start, end) and pages (id, run, minute), repeated rows and pages of an unknown run included."""
    draw = random.Random(seed)
    # The last runs store no page, start after some of their pages, and start at the very end.
    runs = [(k, draw.randrange(0, 60), draw.choice([None, None, draw.randrange(60, 200)])) for k in range(8)]
    runs += [(8, 20, None), (9, 90, None), (10, 195, None)]
    pages = [(100 + k, draw.randrange(0, 8), draw.randrange(60, 190)) for k in range(60)]
    pages += [(200 + k, 9, minute) for k, minute in enumerate((70, 75, 101, 111, 122))] + [(300, 77, 200)]
    return runs, sorted([*pages, *pages[:5]], key=lambda page: page[2])


def _expected(runs, pages):
    now = max((minute for *_, minute in pages), default=-1)
    for run, start, finish in runs:
        signs = {start, *(minute for _, owner, minute in pages if owner == run)}
        for last in signs:
            end = last + WAIT
            if end <= now and not any(last < sign <= end for sign in signs) and (finish is None or finish > end):
                yield run, _at(last), _at(end), len({page for page, owner, minute in pages if owner == run and minute <= last})


@pytest.mark.parametrize("seed,cuts", [(1, (100, 101, 130)), (2, (69, 110, 189)), (3, ())])
def test_alerts_equal_brute_force(spark, seed, cuts):
    runs, pages = _invented(seed)
    base = scratch_dir()
    table = spark.createDataFrame([(k, _at(a), _at(b)) for k, a, b in runs], "crawl_id long, started_at timestamp, finished_at timestamp")
    table.union(table.limit(2)).write.parquet(f"{base}/runs")
    schema = "page_id long, crawl_id long, fetched_at timestamp"

    def catch_up():
        query = stalled_crawls_stream(
            page_stream(spark, f"{base}/pages", schema), page_stream(spark, f"{base}/runs", table.schema),
            lambda session: session.read.parquet(f"{base}/runs"), f"{base}/alerts", f"{base}/checkpoint",
        )
        query.awaitTermination()
        assert query.exception() is None
        return sorted(tuple(row) for row in raised_alerts(spark, f"{base}/alerts").collect())

    bounds = [-1, *cuts, 1000]
    for low, high in zip(bounds, bounds[1:]):
        part = [(page, run, _at(minute)) for page, run, minute in pages if low < minute <= high]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{base}/pages")
        # Each alert is there as soon as any run's page shows that the wait is over.
        assert catch_up() == sorted(_expected(runs, [page for page in pages if page[2] <= high]))
    assert catch_up() == sorted(_expected(runs, pages))
