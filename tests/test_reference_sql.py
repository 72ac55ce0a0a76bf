"""Every job with reference SQL returns the same rows as that SQL over the same tables."""

from __future__ import annotations

import pytest

from tally.jobs import JOBS
from tally.plans import sql as reference
from tests.helpers import data_dir, diff, duck, spark_rows, sql_rows

# Jobs whose rules make them fail on tables holding an unreadable birth date.
FAILING_ON_DIRTY_DATES = {"coverage_by_band", "coverage_cumulative"}
STREAMS = {"coverage_flags_stream", "file_arrival_stream", "stalled_crawls"}


def _cases():
    for scale in ("sf0.01", "odd"):
        for name in reference.names():
            if name in JOBS:
                yield scale, name


@pytest.mark.parametrize("scale,name", list(_cases()))
def test_job_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    con = duck(folder)
    if name in FAILING_ON_DIRTY_DATES:
        with pytest.raises(Exception, match="unreadable birth date"):
            JOBS[name](spark, folder).collect()
        with pytest.raises(Exception, match="unreadable birth date"):
            con.execute(reference.load(name)).fetchall()
        return
    got, want = spark_rows(JOBS[name](spark, folder)), sql_rows(con, reference.load(name))
    assert got == want, diff(got, want)


def test_every_reference_sql_has_a_query():
    names = set(reference.names())
    assert names - set(JOBS) <= STREAMS
