"""Data-quality jobs over the beneficiary extract.

Counts of bad values go into a single aggregation per job. Distinct values are
counted column by column, each from a scan of that column alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

from tally.functions.dates import (
    age_by_days,
    age_calendar,
    has_date_layout,
    lenient_date,
    month_end,
    strict_date,
    utc_text,
)
from tally.functions.values import (
    AGE_BOUNDS,
    NULL_TOKENS,
    SEX_CODES,
    file_state,
    normalized_code,
    trimmed,
)
from tally.operators.joins import lookup_join
from tally.plans.coverage import DEFAULT_AS_OF
from tally.sources.tables import TableFolder


def _unpivot(one_row: DataFrame, names, fields) -> DataFrame:
    """Turn ``<field>__<column>`` measures of a one-row frame into one row per column."""
    items = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{f}__{n}").alias(f) for f in fields]) for n in names
    ]
    return one_row.select(F.inline(F.array(*items)))


def null_counts_by_column(beneficiaries: DataFrame) -> DataFrame:
    """Per column: table rows, nulls, blank strings and null-token strings."""
    aggs = [F.count(F.lit(1)).alias("rows__all")]
    for field in beneficiaries.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"nulls__{field.name}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(c.rlike(r"(?U)^\s*$")).alias(f"blanks__{field.name}"))
            aggs.append(F.count_if(trimmed(c).isin(*NULL_TOKENS)).alias(f"null_tokens__{field.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"blanks__{field.name}"))
            aggs.append(F.lit(0).cast("long").alias(f"null_tokens__{field.name}"))
    one = beneficiaries.agg(*aggs)
    names = beneficiaries.columns
    one = one.select("*", *[F.col("rows__all").alias(f"rows__{n}") for n in names])
    return _unpivot(one, names, ["rows", "nulls", "blanks", "null_tokens"])


def _as_text(c, data_type):
    if isinstance(data_type, TimestampType):
        return utc_text(c)
    if isinstance(data_type, (StringType, DateType)):
        return c.cast("string")
    return c.cast("string")


def column_profile(beneficiaries: DataFrame) -> DataFrame:
    """Per column: non-null count, exact distinct count, least and greatest value as text.

    Each column is reduced to its distinct values on its own, so the columnar scan
    reads every column once, and only distinct values are compared or shuffled.
    """

    def profile(field) -> DataFrame:
        values = beneficiaries.select(F.col(field.name).alias("value")).groupBy("value").agg(F.count("value").alias("n"))
        return values.agg(
            F.lit(field.name).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("non_null"),
            F.count("value").alias("distinct_values"),
            _as_text(F.min("value"), field.dataType).alias("min_value"),
            _as_text(F.max("value"), field.dataType).alias("max_value"),
        )

    return reduce(DataFrame.unionByName, map(profile, beneficiaries.schema.fields))


def sex_value_audit(beneficiaries: DataFrame) -> DataFrame:
    """Every raw sex value with its rows, whether it is valid as written, and its normal form."""
    counts = beneficiaries.groupBy("TP_SEXO").agg(F.count(F.lit(1)).alias("rows"))
    norm = normalized_code("TP_SEXO")
    return counts.select(
        "TP_SEXO",
        "rows",
        F.coalesce(F.col("TP_SEXO").isin(*SEX_CODES), F.lit(False)).alias("valid"),
        F.when(norm.isin(*SEX_CODES), norm).alias("normalized"),
    )


def state_value_audit(beneficiaries: DataFrame, state_regions: DataFrame) -> DataFrame:
    """State codes that are not exactly a known code, per value and file state."""
    counts = beneficiaries.groupBy("SG_UF", file_state("source_file").alias("file_uf")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    exact = state_regions.select(F.col("SG_UF").alias("_exact"))
    fix = state_regions.select(F.col("SG_UF").alias("_fix"))
    off = counts.join(exact, counts["SG_UF"] == exact["_exact"], "left").where(F.col("_exact").isNull())
    off = off.join(fix, normalized_code(off["SG_UF"]) == fix["_fix"], "left")
    return off.select("SG_UF", "file_uf", "rows", F.col("_fix").isNotNull().alias("fixable"))


def birth_date_class(text: str = "DT_NASCIMENTO"):
    """How the coverage variants can read a birth-date text."""
    t = F.col(text)
    missing = t.isNull() | (t == "") | trimmed(t).isin(*NULL_TOKENS)
    return (
        F.when(missing, "missing")
        .when(strict_date(t).isNotNull(), "strict")
        .when(lenient_date(t).isNotNull(), "unpadded")
        .when(has_date_layout(t), "impossible")
        .otherwise("other")
    )


def birth_date_audit(beneficiaries: DataFrame) -> DataFrame:
    """Rows per birth-date class and whether the date lies after the extract month."""
    future = F.coalesce(lenient_date("DT_NASCIMENTO") > month_end("ref_month"), F.lit(False))
    return beneficiaries.groupBy(birth_date_class().alias("date_class"), future.alias("future")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def age_formula_disagreements(beneficiaries: DataFrame, as_of=None) -> DataFrame:
    """Rows whose day-count age differs from the calendar age, per pair of ages."""
    birth = strict_date("DT_NASCIMENTO")
    rows = beneficiaries.select(birth.alias("birth")).where(F.col("birth").isNotNull())
    pairs = rows.groupBy(
        age_by_days("birth", as_of).alias("age_by_days"), age_calendar("birth", as_of).alias("age_calendar")
    ).agg(F.count(F.lit(1)).alias("rows"))
    a, b = F.col("age_by_days"), F.col("age_calendar")
    crosses = F.lit(False)
    for bound in AGE_BOUNDS:
        crosses = crosses | ((a <= bound) != (b <= bound))
    return pairs.where(a != b).select("age_by_days", "age_calendar", "rows", crosses.alias("crosses_bound"))


def carrier_orphans(beneficiaries: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier codes used by rows but absent from the carrier register."""
    # Months as keys: a text minimum would sort every row.
    per_month = beneficiaries.groupBy("CD_OPERADORA", "source_file", "ref_month").agg(F.count(F.lit(1)).alias("rows"))
    per_file = per_month.groupBy("CD_OPERADORA", "source_file").agg(
        F.sum("rows").alias("rows"), F.min("ref_month").alias("lo"), F.max("ref_month").alias("hi")
    )
    per_code = per_file.groupBy("CD_OPERADORA").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.min("lo").alias("first_month"),
        F.max("hi").alias("last_month"),
    )
    return per_code.join(carriers.select("CD_OPERADORA"), "CD_OPERADORA", "left_anti")


def city_state_mismatch(beneficiaries: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Rows whose registered city lies in another state than the row's state code."""
    counts = beneficiaries.groupBy("CD_MUNICIPIO", "SG_UF").agg(F.count(F.lit(1)).alias("rows"))
    cities = municipalities.select("CD_MUNICIPIO", F.col("SG_UF").alias("city_uf"))
    joined = counts.join(cities, "CD_MUNICIPIO", "inner")
    norm = normalized_code("SG_UF")
    differs = F.col("SG_UF").isNull() | (norm == "") | (norm != F.col("city_uf"))
    return (
        joined.where(differs)
        .groupBy(F.col("SG_UF").alias("row_uf"), "city_uf")
        .agg(F.sum("rows").alias("rows"))
    )


def person_attribute_conflicts(beneficiaries: DataFrame) -> DataFrame:
    """People whose sex or readable birth date differs across their rows."""
    sex = normalized_code("TP_SEXO")
    per_person = beneficiaries.groupBy("ID_BENEFICIARIO").agg(
        # A person has few values: sets of them need no copy of the rows for each count.
        F.size(F.collect_set(F.when(sex != "", sex))).cast("long").alias("sexes"),
        F.size(F.collect_set(lenient_date("DT_NASCIMENTO"))).cast("long").alias("birth_dates"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_person.where((F.col("sexes") > 1) | (F.col("birth_dates") > 1))


def quality_summary(beneficiaries: DataFrame, state_regions: DataFrame) -> DataFrame:
    """One row of load-quality figures: rows, files, loads, lines, persons and bad values.

    Every distinct count is an aggregation of its own over the columns it needs,
    which spares the copies of all rows that several of them in one would take.
    """

    def distinct(*columns: str):
        return beneficiaries.select(*columns).dropna().distinct().select(F.count("*")).scalar()

    codes = state_regions.select(F.col("SG_UF").alias("_code"))
    rows = lookup_join(beneficiaries, codes, beneficiaries["SG_UF"] == codes["_code"], "left")
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(strict_date("DT_NASCIMENTO").isNull()).alias("no_date"),
        F.count_if(~F.coalesce(F.col("TP_SEXO").isin(*SEX_CODES), F.lit(False))).alias("bad_sex"),
        F.count_if(F.col("_code").isNull()).alias("unknown_state"),
    )
    return counts.select(
        "rows",
        distinct("source_file").alias("files"),
        distinct("source_file", "loaded_at").alias("loads"),
        distinct("source_file", "line_no").alias("lines"),
        distinct("ID_BENEFICIARIO").alias("persons"),
        "no_date",
        "bad_sex",
        "unknown_state",
    )


def null_counts_by_column_job(spark, folder: str) -> DataFrame:
    return null_counts_by_column(TableFolder(spark, folder).beneficiaries)


def column_profile_job(spark, folder: str) -> DataFrame:
    return column_profile(TableFolder(spark, folder).beneficiaries)


def sex_value_audit_job(spark, folder: str) -> DataFrame:
    return sex_value_audit(TableFolder(spark, folder).beneficiaries)


def state_value_audit_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return state_value_audit(t.beneficiaries, t.state_regions)


def birth_date_audit_job(spark, folder: str) -> DataFrame:
    return birth_date_audit(TableFolder(spark, folder).beneficiaries)


def age_formula_disagreements_job(spark, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return age_formula_disagreements(TableFolder(spark, folder).beneficiaries, as_of)


def carrier_orphans_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return carrier_orphans(t.beneficiaries, t.carriers)


def city_state_mismatch_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return city_state_mismatch(t.beneficiaries, t.municipalities)


def person_attribute_conflicts_job(spark, folder: str) -> DataFrame:
    return person_attribute_conflicts(TableFolder(spark, folder).beneficiaries)


def quality_summary_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return quality_summary(t.beneficiaries, t.state_regions)
