"""Per-state station counts kept current while crawler pages are stored.

The stream parses each page as it lands and keeps, per (run, request body),
only the latest page's narrow facts. Each micro-batch resolves runs to their
logical run against the current ``crawl_runs`` table (which may have gained
rows), keeps the latest page per logical run and request, and recomputes the
state report with the batch functions. A later fetch of a request therefore
replaces its count, and pages of a resumed run join their root's report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.crawl import STORED_FIELDS, Crawl, crawl_root_resolution, page_facts
from tally.plans.stations import stations_by_state
from tally.streaming.snapshots import start_stream


def page_stream(spark: SparkSession, landing_path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored pages as Parquet files land in ``landing_path``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def latest_page_partials(pages: DataFrame) -> DataFrame:
    """Streaming state: the latest page facts per (run, request body)."""
    facts = page_facts(pages)
    stored = F.struct(*STORED_FIELDS)
    return facts.groupBy("crawl_id", "form_body").agg(
        F.max_by(stored, F.struct("fetched_at", "page_id")).alias("s")
    )


def states_from_partials(partials: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """The per-state report from the per-run latest pages and the current run table."""
    roots = crawl_root_resolution(crawl_runs).where(F.col("root_crawl_id").isNotNull())
    rooted = partials.join(roots.select("crawl_id", "root_crawl_id"), "crawl_id", "inner")
    latest = rooted.groupBy("root_crawl_id", "form_body").agg(
        F.max_by(F.col("s"), F.struct("s.fetched_at", "s.page_id")).alias("s")
    ).select("root_crawl_id", "form_body", "s.*")
    return stations_by_state(Crawl(crawl_runs).share(latest))


def station_counts_stream(pages: DataFrame, read_crawl_runs: Callable[[SparkSession], DataFrame],
                          output_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the streaming per-state counts.

    ``read_crawl_runs(session)`` re-reads the run table in every micro-batch,
    through the micro-batch's own session, so runs added meanwhile count.
    """
    return start_stream(
        latest_page_partials(pages), output_path, checkpoint_path,
        lambda p: states_from_partials(p, read_crawl_runs(p.sparkSession)), available_now, "station_counts",
    )
