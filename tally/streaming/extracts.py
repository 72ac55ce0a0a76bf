"""Streams of extract rows: coverage and arrivals kept current as files land.

The stream keeps a small pre-aggregate as state (one row per sex and state
text, or per load day, month and file); each micro-batch turns that state
into the report with the same functions as the batch jobs. Nothing is
dropped for lateness: a file loaded months after its reference month is
simply added to its groups, and reloaded files count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.dates import age_by_days, strict_date, utc_date
from tally.functions.values import FLAG_COLUMNS, threshold_flags
from tally.plans.coverage import DEFAULT_AS_OF
from tally.plans.regions import with_region
from tally.streaming.snapshots import start_stream


def extract_stream(spark: SparkSession, landing_path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract rows as Parquet files land in ``landing_path``, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def coverage_flag_partials(rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Streaming state: flag sums per (sex as written, state text)."""
    age = age_by_days(strict_date("DT_NASCIMENTO"), as_of)
    return rows.groupBy("TP_SEXO", "SG_UF").agg(*[F.sum(v).alias(k) for k, v in threshold_flags(age).items()])


def coverage_report_from_partials(partials: DataFrame, state_regions: DataFrame) -> DataFrame:
    """The flag-variant report from the (sex, state text) partial sums."""
    regioned = with_region(partials, state_regions)
    return regioned.groupBy("TP_SEXO", "REGIAO").agg(*[F.sum(c).alias(c) for c in FLAG_COLUMNS])


def coverage_flags_stream(rows: DataFrame, state_regions: DataFrame, output_path: str, checkpoint_path: str,
                          as_of=DEFAULT_AS_OF, available_now: bool = True):
    """Start the streaming flag-variant coverage report; returns the ``StreamingQuery``."""
    return start_stream(
        coverage_flag_partials(rows, as_of), output_path, checkpoint_path,
        lambda p: coverage_report_from_partials(p, state_regions), available_now, "coverage_flags",
    )


def arrival_partials(rows: DataFrame) -> DataFrame:
    """Streaming state: rows per (UTC load day, reference month, file)."""
    return rows.groupBy(utc_date("loaded_at").alias("load_day"), "ref_month", "source_file").agg(
        F.count(F.lit(1)).alias("rows")
    )


def arrivals_from_partials(partials: DataFrame) -> DataFrame:
    """Rows and distinct files per (load day, reference month)."""
    return partials.groupBy("load_day", "ref_month").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("files")
    )


def file_arrival_stream(rows: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the streaming arrival counts; returns the ``StreamingQuery``."""
    return start_stream(arrival_partials(rows), output_path, checkpoint_path, arrivals_from_partials,
                        available_now, "file_arrivals")
