"""Coverage figures while extract files keep coming in late or are delivered again.

``coverage_revisions`` looks back: what was known at the end of each month. The stored
counts look ahead: every delivery of a file is counted once, when it arrives, and a
report adds up the latest delivery of each file without reading any lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.dates import month_of_number, utc_date
from tally.functions.values import normalized_code
from tally.operators.joins import lookup_join
from tally.operators.lineage import work_path
from tally.plans.coverage import FLAG_COLUMNS, FLAG_KEYS, month_flag_sums, resum
from tally.plans.ingest import latest_lines, path_exists
from tally.plans.membership import ACTIVE
from tally.plans.regions import with_region
from tally.sources.tables import TableFolder

OPEN_END = 1 << 30
DELIVERY = ("source_file", "loaded_at")


def coverage_revisions(beneficiaries: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Active people per month and region as known at each month's end, wherever that changed.

    A copy of a line stands from the month it was loaded in until that of the next copy.
    A person counts while any line stands, so these spans are merged, and only their
    ends are counted: the work does not grow with the number of months since.
    """
    loaded = utc_date("loaded_at")
    copies = beneficiaries.select(
        "source_file", "line_no", "loaded_at", "ref_month", "ID_BENEFICIARIO", "TP_SITUACAO", normalized_code("SG_UF").alias("_code"),
        (F.year(loaded) * 12 + F.month(loaded) - 1).alias("since"),
    ).dropDuplicates(["source_file", "line_no", "loaded_at"])
    until = F.lead("since", 1, OPEN_END).over(Window.partitionBy("source_file", "line_no").orderBy("loaded_at"))
    standing = copies.withColumn("until", until).where((F.col("TP_SITUACAO") == ACTIVE) & (F.col("since") < F.col("until")))
    regions = state_regions.select(F.col("SG_UF").alias("_code"), "REGIAO")
    group = ["ref_month", "REGIAO"]
    spans = lookup_join(standing, regions, "_code").select(*group, "ID_BENEFICIARIO", "since", "until").distinct()
    person = Window.partitionBy(*group, "ID_BENEFICIARIO").orderBy("since", "until")
    reached = F.max("until").over(person.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("reached", reached)
    # Where nothing before reaches a span, the person comes in; the last month reached before that is where it went.
    came = marked.where("reached IS NULL OR reached < since")
    went = came.where("reached IS NOT NULL").select(*group, F.col("reached").alias("month"), F.lit(-1).alias("step"))
    gone = spans.groupBy(*group, "ID_BENEFICIARIO").agg(F.max("until").alias("month")).where(F.col("month") < OPEN_END)
    steps = came.select(*group, F.col("since").alias("month"), F.lit(1).alias("step")).unionByName(went).unionByName(
        gone.select(*group, "month", F.lit(-1).alias("step"))
    )
    changes = steps.groupBy(*group, "month").agg(F.sum("step").alias("change")).where("change <> 0")
    persons = F.sum("change").over(Window.partitionBy(*group).orderBy("month"))
    return changes.withColumn("persons", persons).select(
        month_of_number("month").alias("vintage"), *group, "persons", (F.col("persons") - F.col("change")).alias("previous"), "change"
    )


def take_in_deliveries(spark: SparkSession, lines: DataFrame, counts_path: str) -> None:
    """Count the deliveries in ``lines`` that are newer than what is stored of their files.

    A delivery is all rows of one ``source_file`` and ``loaded_at``, and comes whole. Counts are
    only ever added; a delivery taken in again, after a stop for instance, is skipped or,
    if it was being written, adds equal rows, which the report counts once.
    """
    latest = lines.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    if path_exists(spark, counts_path):
        known = spark.read.parquet(counts_path).groupBy("source_file").agg(F.max("loaded_at").alias("known"))
        latest = latest.join(known, "source_file", "left").where("known IS NULL OR loaded_at > known").drop("known")
    new = latest_lines(lookup_join(lines, latest, list(DELIVERY), "left_semi"))
    month_flag_sums(new, [*DELIVERY, "ref_month", "TP_SEXO", "SG_UF"]).write.mode("append").parquet(counts_path)


def coverage_of_deliveries(counts: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Flag-variant counts per month from the stored counts of each file's latest delivery."""
    latest = counts.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    current = counts.join(latest, list(DELIVERY), "left_semi").distinct()
    return resum(with_region(current, state_regions), ["ref_month", *FLAG_KEYS], [*FLAG_COLUMNS, "TOTAL"])


def coverage_revisions_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return coverage_revisions(t.beneficiaries, t.state_regions)


def incremental_coverage_job(spark, folder: str, counts: str | None = None) -> DataFrame:
    """Take in what is new in the extract table and report from the stored counts.

    ``counts`` is the folder that keeps them from run to run; without it they are new.
    """
    t, counts = TableFolder(spark, folder), counts or work_path(spark, "delivery-counts")
    take_in_deliveries(spark, t.beneficiaries, counts)
    return coverage_of_deliveries(spark.read.parquet(counts), t.state_regions)
