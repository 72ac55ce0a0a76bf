"""Coverage reports: health-plan beneficiaries per sex, region and age.

Two variants answer the same question with different cleaning rules:

* the **flag variant** keeps every row, reads birth dates as strict
  ``dd/MM/yyyy``, ages by days / 365.25, and sums five overlapping 0/1 flags
  (``ATE_18`` ... ``MAIOR_80``); unknown states give a null region;
* the **band variant** drops rows with a missing sex, date or state, reads
  ``d/M/yyyy``, ages by completed calendar years, counts disjoint age bands
  and rolls them up into cumulative columns; an unknown state is kept as its
  own region, and an unreadable date fails the job.

Every report aggregates the raw extract first on the raw keys (sex, state
text, carrier code, ...) and only then attaches regions or names: the big
scan feeds one map-side-combined aggregation and the lookups join a handful
of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.dates import age_by_days, age_calendar, lenient_date, month_end, strict_date
from tally.functions.values import (
    CUMULATIVE_COLUMNS,
    FLAG_COLUMNS,
    age_band,
    band_sets,
    is_missing_token,
    threshold_flags,
)
from tally.operators.aggregates import sum_over_bands
from tally.operators.lineage import materialize, work_path
from tally.plans.regions import with_clean_state, with_region
from tally.sources.csv import write_csv, write_indexed_csv
from tally.sources.tables import TableFolder

# Date on which jobs over stored tables take ages unless another is given; fixed so that
# re-runs over the same extracts agree. The reports themselves default to today.
DEFAULT_AS_OF = dt.date(2021, 3, 15)

FLAG_KEYS = ("TP_SEXO", "REGIAO")
# Written row order of the reports (ascending, nulls first): the flag variant
# by region then sex, the band variant by sex then region.
FLAG_REPORT_ORDER = ("REGIAO", "TP_SEXO")
CUMULATIVE_REPORT_ORDER = ("TP_SEXO", "REGIAO")
BAND_KEYS = ("TP_SEXO", "FAIXA_ETARIA", "REGIAO")


def _flag_sums(rows: DataFrame, keys, age: Column, total: bool = False) -> DataFrame:
    """Flag sums per key. The age is projected once; the five flags then read
    the projected column instead of re-parsing the date for each flag."""
    aged = rows.select(*keys, age.alias("_age"))
    aggs = [F.sum(v).alias(k) for k, v in threshold_flags("_age").items()]
    if total:
        aggs.append(F.count(F.lit(1)).alias("TOTAL"))
    return aged.groupBy(*keys).agg(*aggs)


def resum(df: DataFrame, keys, measures) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])


# ---------------------------------------------------------------- flag variant


def coverage_by_flags(beneficiaries: DataFrame, state_regions: DataFrame, as_of=None) -> DataFrame:
    """Cumulative age counts per sex and macro-region, flag variant.

    Every row counts; a row without a readable date adds five zeros but
    still makes its (sex, region) group exist. Only the three columns used
    are read. :data:`FLAG_REPORT_ORDER` is the order of the written report.
    """
    rows = beneficiaries.select("TP_SEXO", "DT_NASCIMENTO", "SG_UF")
    age = age_by_days(strict_date("DT_NASCIMENTO"), as_of)
    partial = _flag_sums(rows, ["TP_SEXO", "SG_UF"], age)
    report = resum(with_region(partial, state_regions), FLAG_KEYS, FLAG_COLUMNS)
    return report.select(*FLAG_KEYS, *FLAG_COLUMNS)


def write_flag_report(report: DataFrame, path: str) -> None:
    """Write a flag-variant report as CSV with a leading 0-based row number, region then sex."""
    write_indexed_csv(report, path, [F.asc_nulls_first(c) for c in FLAG_REPORT_ORDER])


def coverage_flags_active(beneficiaries: DataFrame, state_regions: DataFrame, as_of=None) -> DataFrame:
    """The flag-variant report over active beneficiaries (``TP_SITUACAO = 'ATIVO'``) only."""
    active = beneficiaries.where(F.col("TP_SITUACAO") == "ATIVO")
    return coverage_by_flags(active, state_regions, as_of)


def coverage_flags_by_state(beneficiaries: DataFrame, as_of=None) -> DataFrame:
    """The flag-variant counts per state code as written; unknown codes and null are groups of their own."""
    rows = beneficiaries.select("TP_SEXO", "DT_NASCIMENTO", "SG_UF")
    return _flag_sums(rows, ["TP_SEXO", "SG_UF"], age_by_days(strict_date("DT_NASCIMENTO"), as_of))


def month_flag_sums(rows: DataFrame, keys) -> DataFrame:
    """Flag sums and ``TOTAL`` per key, ages taken on the last day of each row's month."""
    return _flag_sums(rows, keys, age_by_days(strict_date("DT_NASCIMENTO"), month_end("ref_month")), total=True)


def coverage_by_month(beneficiaries: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Flag-variant counts per extract month, ages taken on the month's last day."""
    partial = month_flag_sums(beneficiaries, ["ref_month", "TP_SEXO", "SG_UF"])
    keys = ["ref_month", *FLAG_KEYS]
    return resum(with_region(partial, state_regions), keys, [*FLAG_COLUMNS, "TOTAL"]).select(
        *keys, *FLAG_COLUMNS, "TOTAL"
    )


def coverage_by_carrier(beneficiaries: DataFrame, carriers: DataFrame, as_of=None) -> DataFrame:
    """Flag-variant counts per carrier code, with the carrier's registered name.

    Aggregating before the name lookup keeps the hot carrier (a tenth of all
    rows) out of any join.
    """
    rows = beneficiaries.select("CD_OPERADORA", "DT_NASCIMENTO")
    age = age_by_days(strict_date("DT_NASCIMENTO"), as_of)
    partial = _flag_sums(rows, ["CD_OPERADORA"], age, total=True)
    names = carriers.select("CD_OPERADORA", "NM_RAZAO_SOCIAL")
    return partial.join(names, "CD_OPERADORA", "left").select(
        "CD_OPERADORA", "NM_RAZAO_SOCIAL", *FLAG_COLUMNS, "TOTAL"
    )


def coverage_by_city(beneficiaries: DataFrame, municipalities: DataFrame, as_of=None) -> DataFrame:
    """Flag-variant counts per city code (null is a group), with city name and state."""
    rows = beneficiaries.select("CD_MUNICIPIO", "DT_NASCIMENTO")
    age = age_by_days(strict_date("DT_NASCIMENTO"), as_of)
    partial = _flag_sums(rows, ["CD_MUNICIPIO"], age, total=True)
    cities = municipalities.select("CD_MUNICIPIO", "NM_MUNICIPIO", "SG_UF")
    return partial.join(cities, "CD_MUNICIPIO", "left").select(
        "CD_MUNICIPIO", "NM_MUNICIPIO", "SG_UF", *FLAG_COLUMNS, "TOTAL"
    )


def coverage_by_modality(
    beneficiaries: DataFrame, carriers: DataFrame, state_regions: DataFrame, as_of=None
) -> DataFrame:
    """Flag-variant counts per carrier type and macro-region."""
    rows = beneficiaries.select("CD_OPERADORA", "SG_UF", "DT_NASCIMENTO")
    age = age_by_days(strict_date("DT_NASCIMENTO"), as_of)
    partial = _flag_sums(rows, ["CD_OPERADORA", "SG_UF"], age, total=True)
    types = carriers.select("CD_OPERADORA", "MODALIDADE")
    typed = with_region(partial.join(types, "CD_OPERADORA", "left"), state_regions)
    keys = ["MODALIDADE", "REGIAO"]
    return resum(typed, keys, [*FLAG_COLUMNS, "TOTAL"]).select(*keys, *FLAG_COLUMNS, "TOTAL")


def coverage_by_state_active_persons(beneficiaries: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Flag-variant counts of distinct active people in the latest month, per state.

    A person's age (per cleaned state) comes from the least readable birth
    date among its rows, taken on the last day of the month.
    """
    # The latest month as a scalar subquery: on a table partitioned by month
    # the scan then reads that month's partition only.
    latest = beneficiaries.select(F.max("ref_month")).scalar()
    rows = beneficiaries.where((F.col("TP_SITUACAO") == "ATIVO") & (F.col("ref_month") == latest))
    rows = rows.select("ref_month", "ID_BENEFICIARIO", "SG_UF", strict_date("DT_NASCIMENTO").alias("birth"))
    # The state is cleaned on the scanned rows (a broadcast lookup), so people
    # are deduplicated in a single aggregation.
    cleaned = with_clean_state(rows, state_regions)
    people = cleaned.groupBy("ref_month", "ID_BENEFICIARIO", "SG_UF_CLEAN").agg(F.min("birth").alias("birth"))
    age = age_by_days(F.col("birth"), month_end("ref_month"))
    aggs = [F.sum(v).alias(k) for k, v in threshold_flags(age).items()]
    return people.groupBy("SG_UF_CLEAN").agg(*aggs, F.count(F.lit(1)).alias("persons"))


# ---------------------------------------------------------------- band variant


def _band_rows(beneficiaries: DataFrame, extra=()) -> DataFrame:
    """Rows with sex, date and state present (not null, empty or a null token)."""
    rows = beneficiaries.select(*extra, "TP_SEXO", "DT_NASCIMENTO", "SG_UF")
    present = ~is_missing_token("TP_SEXO") & ~is_missing_token("DT_NASCIMENTO") & ~is_missing_token("SG_UF")
    return rows.where(present)


def _failing_date(text: str) -> Column:
    birth = lenient_date(text)
    error = F.raise_error(F.concat(F.lit("unreadable birth date: '"), F.col(text), F.lit("'")))
    return F.when(birth.isNull(), error).otherwise(birth)


def band_partials(beneficiaries: DataFrame, as_of=None, per=(), on_bad_date: str = "fail") -> DataFrame:
    """Counts per (``per`` keys, sex, band, raw state) under the band-variant rules.

    ``on_bad_date`` is ``"fail"`` (an unreadable date among kept rows fails the
    job), ``"skip"`` (such rows are left out) or ``"keep"`` (they are counted
    with a null band, so the caller can report how many were left out).
    """
    rows = _band_rows(beneficiaries, extra=per)
    birth = _failing_date("DT_NASCIMENTO") if on_bad_date == "fail" else lenient_date("DT_NASCIMENTO")
    rows = rows.withColumn("_birth", birth)
    if on_bad_date == "skip":
        rows = rows.where(F.col("_birth").isNotNull())
    band = age_band(age_calendar(F.col("_birth"), as_of)).alias("FAIXA_ETARIA")
    return rows.groupBy(*per, "TP_SEXO", band, "SG_UF").agg(F.count(F.lit(1)).alias("QTD_PESSOAS"))


def fold_band_partials(partials: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Attach regions (unknown codes kept as written) and sum partial counts per key."""
    regioned = with_region(partials, state_regions, keep_unknown=True)
    return regioned.groupBy(*BAND_KEYS).agg(F.sum("QTD_PESSOAS").alias("QTD_PESSOAS"))


def coverage_by_band(beneficiaries: DataFrame, state_regions: DataFrame, as_of=None) -> DataFrame:
    """Rows per sex, disjoint age band and macro-region, band variant.

    Fails when a kept row's birth date cannot be read.
    """
    return fold_band_partials(band_partials(beneficiaries, as_of), state_regions)


def cumulative_from_bands(long_table: DataFrame) -> DataFrame:
    """Roll a band table up into cumulative columns; a column with no row is null."""
    wide = sum_over_bands(long_table, ["TP_SEXO", "REGIAO"], "FAIXA_ETARIA", "QTD_PESSOAS", band_sets())
    return wide.select("TP_SEXO", "REGIAO", *CUMULATIVE_COLUMNS)


def write_cumulative_report(report: DataFrame, path: str) -> None:
    """Write a band-variant cumulative report as CSV with a leading row number, sex then region."""
    write_indexed_csv(report, path, [F.asc_nulls_first(c) for c in CUMULATIVE_REPORT_ORDER])


def coverage_cumulative(beneficiaries: DataFrame, state_regions: DataFrame, as_of=None) -> DataFrame:
    """Cumulative counts per sex and macro-region from the disjoint bands.

    Fails when a kept row's birth date cannot be read.
    """
    return cumulative_from_bands(coverage_by_band(beneficiaries, state_regions, as_of))


def coverage_cumulative_skip_bad_dates(
    beneficiaries: DataFrame, state_regions: DataFrame, as_of=None
) -> tuple[DataFrame, DataFrame]:
    """The cumulative report leaving out unreadable dates, and how many were left out.

    One scan feeds both: the small partial table (with a null band for the
    unreadable rows) is materialised and read twice.
    """
    partials = materialize(band_partials(beneficiaries, as_of, on_bad_date="keep"))
    dated = partials.where(F.col("FAIXA_ETARIA").isNotNull())
    report = cumulative_from_bands(fold_band_partials(dated, state_regions))
    skipped = partials.agg(
        F.coalesce(F.sum(F.when(F.col("FAIXA_ETARIA").isNull(), F.col("QTD_PESSOAS"))), F.lit(0))
        .cast("long")
        .alias("skipped_rows")
    )
    return report, skipped


def coverage_band_by_month(beneficiaries: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Band-variant rows per extract month, sex, band and region, ages on the month's last day.

    Rows with an unreadable birth date are left out, so months can be
    trended even when one month's file carries a bad date.
    """
    partials = band_partials(beneficiaries, as_of=month_end("ref_month"), per=("ref_month",), on_bad_date="skip")
    regioned = with_region(partials, state_regions, keep_unknown=True)
    return regioned.groupBy("ref_month", *BAND_KEYS).agg(F.sum("QTD_PESSOAS").alias("QTD_PESSOAS"))


def merge_partial_counts(beneficiaries: DataFrame, state_regions: DataFrame, as_of=None) -> DataFrame:
    """One band-variant partial count table per extract file, folded into one.

    Unreadable dates are left out. The fold is a sum per key, so it equals
    the counts over the whole table for any split of the files.
    """
    per_file = band_partials(beneficiaries, as_of, per=("source_file",), on_bad_date="skip")
    return fold_band_partials(per_file.drop("source_file"), state_regions)


__all__ = [
    "DEFAULT_AS_OF",
    "coverage_by_flags",
    "write_flag_report",
    "write_cumulative_report",
    "coverage_flags_active",
    "coverage_by_month",
    "coverage_by_carrier",
    "coverage_by_city",
    "coverage_by_modality",
    "coverage_by_state_active_persons",
    "band_partials",
    "fold_band_partials",
    "coverage_by_band",
    "cumulative_from_bands",
    "coverage_cumulative",
    "coverage_cumulative_skip_bad_dates",
    "coverage_band_by_month",
    "merge_partial_counts",
]


# ---------------------------------------------------------------- jobs over a table folder


def coverage_by_flags_job(spark, folder: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write the flag report as CSV to ``out`` (a new folder under the shared one if not given) and return it."""
    t = TableFolder(spark, folder)
    report = materialize(coverage_by_flags(t.beneficiaries, t.state_regions, as_of))
    write_flag_report(report, out or work_path(spark, "coverage-by-flags"))
    return report


def coverage_flags_active_job(spark, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return coverage_flags_active(t.beneficiaries, t.state_regions, as_of)


def coverage_flags_by_state_job(spark, folder: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write the report per state as CSV to ``out`` (a new folder under the shared one if not given) and return it."""
    report = materialize(coverage_flags_by_state(TableFolder(spark, folder).beneficiaries, as_of))
    order = [F.asc_nulls_first("SG_UF"), F.asc_nulls_first("TP_SEXO")]
    write_indexed_csv(report, out or work_path(spark, "coverage-flags-by-state"), order)
    return report


def coverage_by_month_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return coverage_by_month(t.beneficiaries, t.state_regions)


def coverage_by_carrier_job(spark, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return coverage_by_carrier(t.beneficiaries, t.carriers, as_of=as_of)


def coverage_by_city_job(spark, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return coverage_by_city(t.beneficiaries, t.municipalities, as_of=as_of)


def coverage_by_modality_job(spark, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return coverage_by_modality(t.beneficiaries, t.carriers, t.state_regions, as_of=as_of)


def coverage_by_state_active_persons_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return coverage_by_state_active_persons(t.beneficiaries, t.state_regions)


def coverage_by_band_job(spark, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return coverage_by_band(t.beneficiaries, t.state_regions, as_of=as_of)


def coverage_cumulative_job(spark, folder: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write the cumulative report as CSV to ``out`` (a new folder under the shared one if not given) and return it."""
    t = TableFolder(spark, folder)
    report = materialize(coverage_cumulative(t.beneficiaries, t.state_regions, as_of))
    write_cumulative_report(report, out or work_path(spark, "coverage-cumulative"))
    return report


def coverage_cumulative_skip_bad_dates_job(spark, folder: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The cumulative report without unreadable birth dates; their number is written beside it.

    ``out`` gets the folders ``report`` and ``skipped_rows``.
    """
    t = TableFolder(spark, folder)
    report, skipped = coverage_cumulative_skip_bad_dates(t.beneficiaries, t.state_regions, as_of)
    out = out or work_path(spark, "coverage-cumulative")
    report = materialize(report)
    write_cumulative_report(report, f"{out}/report")
    write_csv(skipped, f"{out}/skipped_rows", single_file=True)
    return report


def merge_partial_counts_job(spark, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return merge_partial_counts(t.beneficiaries, t.state_regions, as_of)


def coverage_band_by_month_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return coverage_band_by_month(t.beneficiaries, t.state_regions)
