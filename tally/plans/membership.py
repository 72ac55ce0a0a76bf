"""People followed over the monthly extracts: spells, cohorts and one settled record each.

A person's lines are reduced to one small set per key in a single aggregation, and
everything about their order in time is then array work on that set. Its size is
bounded by the number of months, whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.dates import lenient_date, month_end, month_number, month_of_number
from tally.functions.values import normalized_sex, trimmed
from tally.operators.joins import lookup_join
from tally.plans.ingest import latest_lines, standing_copies
from tally.plans.regions import with_clean_state
from tally.sources.tables import TableFolder

ACTIVE = "ATIVO"
# Months that may lie between leaving one carrier and joining the next.
SWITCH_MONTHS = 3


def membership_spells(beneficiaries: DataFrame) -> DataFrame:
    """The unbroken runs of calendar months in which a person was active with a carrier.

    ``ongoing`` tells that the run reaches the latest month of the extracts.
    """
    lines = latest_lines(
        beneficiaries.select("source_file", "line_no", "loaded_at", "ref_month", "ID_BENEFICIARIO", "CD_OPERADORA", "TP_SITUACAO")
    )
    months = (
        lines.where(F.col("TP_SITUACAO") == ACTIVE)
        .groupBy("ID_BENEFICIARIO", "CD_OPERADORA")
        .agg(F.sort_array(F.collect_set(month_number("ref_month"))).alias("months"))
    )
    # In a run, month and position grow together, so their difference names the run.
    placed = months.select("ID_BENEFICIARIO", "CD_OPERADORA", F.posexplode("months").alias("place", "month"))
    spells = placed.groupBy("ID_BENEFICIARIO", "CD_OPERADORA", (F.col("month") - F.col("place")).alias("run")).agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.count("*").alias("months")
    )
    latest = beneficiaries.select(F.max(month_number("ref_month"))).scalar()
    return spells.select(
        "ID_BENEFICIARIO",
        "CD_OPERADORA",
        month_of_number("first").alias("first_month"),
        month_of_number("last").alias("last_month"),
        "months",
        (F.col("last") == latest).alias("ongoing"),
    )


def carrier_switches(beneficiaries: DataFrame, n: int = SWITCH_MONTHS) -> DataFrame:
    """People who left one carrier and joined another within ``n`` months, before or after.

    A break of up to ``n`` months with the same carrier is neither. Memberships in the
    first month of the extracts may be older, so nobody joins there. Each leaving is
    looked up in the months around it, so a person's spells are never compared all with all.
    """
    one_carrier = Window.partitionBy("ID_BENEFICIARIO", "CD_OPERADORA").orderBy("first")
    spells = (
        membership_spells(beneficiaries)
        .withColumns({"first": month_number("first_month"), "last": month_number("last_month")})
        .withColumns({"back": F.lead("first").over(one_carrier), "before": F.lag("last").over(one_carrier)})
    )
    earliest = beneficiaries.select(F.min(month_number("ref_month"))).scalar()
    away = F.coalesce(F.col("back") - F.col("last") > n, F.lit(True))
    left = spells.where(~F.col("ongoing") & away).select(
        "ID_BENEFICIARIO",
        F.col("CD_OPERADORA").alias("from_carrier"),
        F.col("last").alias("left"),
        F.explode(F.sequence(F.col("last") - n, F.col("last") + n)).alias("joined"),
    )
    new = F.coalesce(F.col("first") - F.col("before") > n, F.lit(True))
    joined = spells.where((F.col("first") > earliest) & new).select(
        "ID_BENEFICIARIO", F.col("CD_OPERADORA").alias("to_carrier"), F.col("first").alias("joined"), "last"
    )
    return left.join(joined, ["ID_BENEFICIARIO", "joined"]).where("from_carrier <> to_carrier AND last > left").select(
        "ID_BENEFICIARIO",
        "from_carrier",
        "to_carrier",
        month_of_number("left").alias("left_month"),
        month_of_number("joined").alias("joined_month"),
        (F.col("joined") - F.col("left")).alias("gap"),
    )


def concurrent_coverage(beneficiaries: DataFrame) -> DataFrame:
    """How many people hold exactly so many memberships (carrier and plan) in each month."""
    lines = latest_lines(
        beneficiaries.select(
            "source_file", "line_no", "loaded_at", "ref_month", "ID_BENEFICIARIO", "CD_OPERADORA", "NM_PLANO", "TP_SITUACAO"
        )
    )
    held = lines.where(F.col("TP_SITUACAO") == ACTIVE).select("ref_month", "ID_BENEFICIARIO", "CD_OPERADORA", "NM_PLANO").distinct()
    people = held.groupBy("ref_month", "ID_BENEFICIARIO").agg(F.count("*").alias("memberships"))
    return people.groupBy("ref_month", "memberships").agg(F.count("*").alias("persons"))


def joining_cohort_retention(beneficiaries: DataFrame) -> DataFrame:
    """How many people of each joining month are active in every later month of the extracts."""
    active = beneficiaries.where(F.col("TP_SITUACAO") == ACTIVE)
    people = active.groupBy("ID_BENEFICIARIO").agg(F.collect_set("ref_month").alias("months"))
    counts = (
        people.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("ref_month"))
        .groupBy("cohort_month", "ref_month")
        .agg(F.count("*").alias("active"))
    )
    joined = counts.where("cohort_month = ref_month").select("cohort_month", F.col("active").alias("joined"))
    every_month = beneficiaries.select(F.collect_set("ref_month")).scalar()
    grid = joined.withColumn("ref_month", F.explode(every_month)).where("ref_month >= cohort_month")
    filled = grid.join(counts, ["cohort_month", "ref_month"], "left").fillna(0, ["active"])
    return filled.select("cohort_month", "ref_month", "joined", "active", (F.col("active") / F.col("joined")).alias("share"))


def _settled(attribute: str) -> Column:
    """The value of the latest month that has one; of several in that month, the least."""
    usable = F.filter("lines", lambda line: line[attribute].isNotNull())
    ranked = F.transform(usable, lambda line: F.struct((-line["month"]).alias("age"), line[attribute].alias("value")))
    return F.array_min(ranked)["value"].alias(attribute)


def person_master(beneficiaries: DataFrame, state_regions: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One record per person, each attribute settled on its own from the usable values.

    Usable are a sex of F or M, a real birth date up to the end of the line's month,
    a known state and a known city; blanks around them and the case of codes don't matter.
    """
    lines = standing_copies(
        beneficiaries.select(
            "source_file", "line_no", "loaded_at", "ref_month", "ID_BENEFICIARIO",
            "TP_SITUACAO", "TP_SEXO", "DT_NASCIMENTO", "SG_UF", "CD_MUNICIPIO",
        )
    )
    cities = municipalities.select(F.col("CD_MUNICIPIO").alias("_city")).distinct()
    known = with_clean_state(lookup_join(lines, cities, lines["CD_MUNICIPIO"] == cities["_city"]), state_regions)
    known = known.withColumn("_born", lenient_date(trimmed("DT_NASCIMENTO")))
    line = F.struct(
        month_number("ref_month").alias("month"),
        F.coalesce(F.col("TP_SITUACAO") == ACTIVE, F.lit(False)).alias("active"),
        normalized_sex("TP_SEXO").alias("sex"),
        F.when(F.col("_born") <= month_end("ref_month"), F.col("_born")).alias("birth_date"),
        F.col("SG_UF_CLEAN").alias("SG_UF"),
        F.col("_city").alias("CD_MUNICIPIO"),
    )
    people = known.groupBy("ID_BENEFICIARIO").agg(F.collect_set(line).alias("lines"))
    latest = beneficiaries.select(F.max(month_number("ref_month"))).scalar()
    return people.withColumn("latest", latest).select(
        "ID_BENEFICIARIO",
        *[_settled(attribute) for attribute in ("sex", "birth_date", "SG_UF", "CD_MUNICIPIO")],
        month_of_number(F.array_min("lines.month")).alias("first_month"),
        month_of_number(F.array_max("lines.month")).alias("last_month"),
        F.size(F.array_distinct("lines.month")).cast("long").alias("months"),
        F.exists("lines", lambda line: line["active"] & (line["month"] == F.col("latest"))).alias("active"),
    )


def membership_spells_job(spark, folder: str) -> DataFrame:
    return membership_spells(TableFolder(spark, folder).beneficiaries)


def carrier_switches_job(spark, folder: str) -> DataFrame:
    return carrier_switches(TableFolder(spark, folder).beneficiaries)


def concurrent_coverage_job(spark, folder: str) -> DataFrame:
    return concurrent_coverage(TableFolder(spark, folder).beneficiaries)


def joining_cohort_retention_job(spark, folder: str) -> DataFrame:
    return joining_cohort_retention(TableFolder(spark, folder).beneficiaries)


def person_master_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return person_master(t.beneficiaries, t.state_regions, t.municipalities)
