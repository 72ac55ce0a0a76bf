"""Population views of the beneficiary extract: people, months, carriers, ages.

Distinct counts are written as two-level aggregations (first per key and
person, then per key), which shuffles by the person id and so spreads a hot
state over many tasks. Quantiles come from an exact age histogram: ages are
small integers, so the map side reduces the extract to a few thousand
(state, sex, age) counts before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.dates import age_calendar, month_number, month_of_number, shift_month, strict_date
from tally.functions.values import SEX_CODES, normalized_sex
from tally.operators.aggregates import top_k_per_group
from tally.operators.joins import lookup_join
from tally.plans.coverage import DEFAULT_AS_OF
from tally.plans.regions import with_clean_state, with_region
from tally.sources.tables import TableFolder

# Relative standard error target of the distinct-people sketches (log2 of slots).
HLL_LG_CONFIG_K = 14
# Months of a person that one 64-bit number holds, next to one of the span before.
SPAN_MONTHS = 60


def distinct_beneficiaries_by_state(beneficiaries: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Distinct people and rows per cleaned state and extract status.

    The state is cleaned on the scanned rows (a broadcast lookup, no
    shuffle), so people are deduplicated in a single aggregation.
    """
    rows = beneficiaries.select("SG_UF", "TP_SITUACAO", "ID_BENEFICIARIO")
    cleaned = with_clean_state(rows, state_regions)
    people = cleaned.groupBy("SG_UF_CLEAN", "TP_SITUACAO", "ID_BENEFICIARIO").agg(F.count(F.lit(1)).alias("rows"))
    return people.groupBy("SG_UF_CLEAN", "TP_SITUACAO").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("rows").alias("rows")
    )


def approx_distinct_beneficiaries(beneficiaries: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Estimated distinct people per month and cleaned state from mergeable HLL sketches.

    Sketches are built per raw state text, then unioned per cleaned state, so
    the extract is reduced to one small sketch per (month, state text) and task.
    """
    sketches = beneficiaries.groupBy("ref_month", "SG_UF").agg(
        F.hll_sketch_agg("ID_BENEFICIARIO", HLL_LG_CONFIG_K).alias("sketch")
    )
    cleaned = with_clean_state(sketches, state_regions)
    merged = cleaned.groupBy("ref_month", "SG_UF_CLEAN").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    return merged.select(
        "ref_month", "SG_UF_CLEAN", F.hll_sketch_estimate("sketch").cast("double").alias("approx_persons")
    )


def age_quantiles_by_region(beneficiaries: DataFrame, state_regions: DataFrame, as_of=None) -> DataFrame:
    """Median and 90th-percentile calendar age per macro-region and normalised sex.

    The quantiles are exact: the smallest age whose cumulative count reaches
    the fraction of the group's rows.
    """
    birth = strict_date("DT_NASCIMENTO")
    dated = beneficiaries.select("SG_UF", normalized_sex("TP_SEXO").alias("sex"), birth.alias("birth")).where(
        F.col("birth").isNotNull()
    )
    hist = dated.groupBy("SG_UF", "sex", age_calendar("birth", as_of).alias("age")).agg(
        F.count(F.lit(1)).alias("n")
    )
    hist = with_region(hist, state_regions).groupBy("REGIAO", "sex", "age").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("REGIAO", "sex")
    running = group.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        "REGIAO", "sex", "age", F.sum("n").over(group).alias("rows"), F.sum("n").over(running).alias("cum")
    )
    return ranked.groupBy("REGIAO", "sex").agg(
        F.max("rows").alias("rows"),
        F.min(F.when(F.col("cum") >= F.col("rows") * 0.5, F.col("age"))).cast("double").alias("p50"),
        F.min(F.when(F.col("cum") >= F.col("rows") * 0.9, F.col("age"))).cast("double").alias("p90"),
    )


def carrier_share_by_state(
    beneficiaries: DataFrame, carriers: DataFrame, state_regions: DataFrame, k: int = 10
) -> DataFrame:
    """Top carriers per known state by rows, with their share of the state's rows."""
    counts = beneficiaries.groupBy("SG_UF", "CD_OPERADORA").agg(F.count(F.lit(1)).alias("rows"))
    known = counts.join(state_regions.select("SG_UF"), "SG_UF", "left_semi")
    with_total = known.withColumn("_state_rows", F.sum("rows").over(Window.partitionBy("SG_UF")))
    top = top_k_per_group(with_total, ["SG_UF"], [F.desc("rows"), F.asc("CD_OPERADORA")], k)
    names = carriers.select("CD_OPERADORA", "NM_RAZAO_SOCIAL")
    return top.join(names, "CD_OPERADORA", "left").select(
        "SG_UF",
        F.col("rank").cast("int").alias("rank"),
        "CD_OPERADORA",
        "NM_RAZAO_SOCIAL",
        "rows",
        (F.col("rows") / F.col("_state_rows")).alias("share"),
    )


def monthly_region_trend(beneficiaries: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Active rows per month and macro-region, with the change from the month before.

    Each (month, region) count is emitted twice, as that month's rows and as
    the next month's previous rows, and one aggregation pairs them: the
    extract is scanned once, with no self-join.
    """
    active = F.when(F.col("TP_SITUACAO") == "ATIVO", 1).otherwise(0)
    per_state = beneficiaries.groupBy("ref_month", "SG_UF").agg(F.sum(active).alias("rows"))
    per_region = with_region(per_state, state_regions).groupBy("ref_month", "REGIAO").agg(
        F.sum("rows").alias("rows")
    )
    # One row per month and region after the aggregation, so a window over all rows stays small.
    per_region = per_region.withColumn("_first", F.min("ref_month").over(Window.partitionBy()))
    none = F.lit(None).cast("long")
    both = F.array(
        F.struct(F.col("ref_month").alias("month"), F.col("rows").cast("long").alias("now"), none.alias("before")),
        F.struct(
            shift_month("ref_month", 1).alias("month"), none.alias("now"),
            F.when(F.col("rows") > 0, F.col("rows")).cast("long").alias("before"),
        ),
    )
    marks = per_region.select("REGIAO", "_first", F.explode(both).alias("m")).select("REGIAO", "_first", "m.*")
    paired = marks.groupBy(F.col("month").alias("ref_month"), "REGIAO").agg(
        F.max("now").alias("rows"), F.max("before").alias("_prev"), F.min("_first").alias("_first")
    )
    current = paired.where(F.col("rows") > 0)
    prev = F.when(F.col("ref_month") == F.col("_first"), F.lit(None)).otherwise(F.coalesce("_prev", F.lit(0)))
    return current.select(
        "ref_month", "REGIAO", "rows", prev.cast("long").alias("prev_rows"),
        (F.col("rows") - prev).cast("long").alias("change"),
    )


def beneficiary_churn(beneficiaries: DataFrame) -> DataFrame:
    """Per month after the first: people staying, leaving and joining the active set.

    A person's months are bits of one number for each span of months, whose lowest bit
    repeats the last month of the span before. People with equal months are counted together.
    """
    active = beneficiaries.where(F.col("TP_SITUACAO") == "ATIVO").select("ID_BENEFICIARIO", month_number("ref_month").alias("month"))
    # The last month of a span is marked in two spans.
    spans = F.expr(f"explode(sequence(month DIV {SPAN_MONTHS}, (month + 1) DIV {SPAN_MONTHS}))").alias("span")
    bit = F.expr(f"shiftleft(1L, CAST(month - span * {SPAN_MONTHS} + 1 AS INT))")
    people = active.select("*", spans).groupBy("ID_BENEFICIARIO", "span").agg(F.bit_or(bit).alias("months"))
    alike = people.groupBy("span", "months").agg(F.count("*").alias("people"))
    place = F.explode(F.sequence(F.lit(1), F.lit(SPAN_MONTHS))).alias("place")
    marks = alike.select("*", place).select(
        month_of_number(F.expr(f"span * {SPAN_MONTHS} + place - 1")).alias("ref_month"), "people",
        F.expr("getbit(months, place) = 1").alias("now"), F.expr("getbit(months, place - 1) = 1").alias("before"),
    )
    counts = marks.groupBy("ref_month").agg(
        F.sum(F.when(F.expr("now AND before"), F.col("people"))).alias("staying"),
        F.sum(F.when(F.expr("before AND NOT now"), F.col("people"))).alias("leaving"),
        F.sum(F.when(F.expr("now AND NOT before"), F.col("people"))).alias("joining"),
    )
    months = beneficiaries.select("ref_month").distinct()
    # One row per distinct month, so a window over all rows stays small.
    months = months.withColumn("_first", F.min("ref_month").over(Window.partitionBy())).where(
        F.col("ref_month") != F.col("_first")
    )
    out = months.join(counts, "ref_month", "left")
    return out.select(
        "ref_month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("staying", "leaving", "joining")]
    )


def active_persons_by_carrier_month(beneficiaries: DataFrame, carriers: DataFrame) -> DataFrame:
    """Distinct active people and active rows per extract month and carrier, with its registered name.

    People are counted in two steps (per person, then per carrier), so a
    carrier holding a large share of all rows is spread over many tasks in
    the first step and reaches the second as one partial row per task.
    """
    active = beneficiaries.where(F.col("TP_SITUACAO") == "ATIVO")
    per_person = active.groupBy("ref_month", "CD_OPERADORA", "ID_BENEFICIARIO").agg(F.count(F.lit(1)).alias("_rows"))
    per_carrier = per_person.groupBy("ref_month", "CD_OPERADORA").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("_rows").alias("rows")
    )
    names = carriers.select("CD_OPERADORA", "NM_RAZAO_SOCIAL")
    named = lookup_join(per_carrier, names, "CD_OPERADORA", "left")
    return named.select("ref_month", "CD_OPERADORA", "NM_RAZAO_SOCIAL", "persons", "rows")


def age_pyramid(beneficiaries: DataFrame, state_regions: DataFrame, as_of=None) -> DataFrame:
    """Rows per macro-region, sex (F or M) and five-year age group (-5 below 0, 100 at 100+)."""
    birth = strict_date("DT_NASCIMENTO")
    rows = beneficiaries.select("SG_UF", "TP_SEXO", birth.alias("birth")).where(
        F.col("birth").isNotNull() & F.col("TP_SEXO").isin(*SEX_CODES)
    )
    age = age_calendar("birth", as_of)
    group = F.when(age < 0, -5).when(age >= 100, 100).otherwise(F.floor(age / 5) * 5).cast("int")
    partial = rows.groupBy("SG_UF", "TP_SEXO", group.alias("age_group")).agg(F.count(F.lit(1)).alias("rows"))
    return with_region(partial, state_regions).groupBy("REGIAO", "TP_SEXO", "age_group").agg(
        F.sum("rows").alias("rows")
    )


def distinct_beneficiaries_by_state_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return distinct_beneficiaries_by_state(t.beneficiaries, t.state_regions)


def approx_distinct_beneficiaries_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return approx_distinct_beneficiaries(t.beneficiaries, t.state_regions)


def age_quantiles_by_region_job(spark, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return age_quantiles_by_region(t.beneficiaries, t.state_regions, as_of)


def carrier_share_by_state_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return carrier_share_by_state(t.beneficiaries, t.carriers, t.state_regions)


def monthly_region_trend_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return monthly_region_trend(t.beneficiaries, t.state_regions)


def beneficiary_churn_job(spark, folder: str) -> DataFrame:
    return beneficiary_churn(TableFolder(spark, folder).beneficiaries)


def age_pyramid_job(spark, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return age_pyramid(t.beneficiaries, t.state_regions, as_of)


def active_persons_by_carrier_month_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return active_persons_by_carrier_month(t.beneficiaries, t.carriers)
