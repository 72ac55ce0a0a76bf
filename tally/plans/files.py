"""Extract files as loaded: inventory, late arrivals and duplicated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.dates import month_number, month_of_number, next_month_start_utc
from tally.functions.values import file_state
from tally.sources.tables import TableFolder

# A file counts as late when first loaded more than this many days after its month ended.
DEFAULT_LATE_DAYS = 30
# An extract is suspicious when its lines change by more than this factor in a month.
DEFAULT_CHANGE_FACTOR = 2
STATUSES = ("ATIVO", "INATIVO")


def _load_span() -> list:
    return [F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")]


def file_inventory(beneficiaries: DataFrame) -> DataFrame:
    """One row per file: month, status, state in the name, loads, lines, rows, load times."""
    # A file has one month and one status, so both are keys: text maxima would sort every row.
    file = ["source_file", "ref_month", "TP_SITUACAO"]
    # 64 neighbouring lines share a row, with one bit each.
    seen = F.bit_or(F.expr("shiftleft(1L, CAST(line_no & 63 AS INT))")).alias("seen")
    lines = beneficiaries.groupBy(*file, F.shiftright("line_no", 6)).agg(
        seen, *_load_span(), F.count(F.lit(1)).alias("rows")
    )
    per_file = lines.groupBy(*file).agg(
        F.sum(F.coalesce(F.bit_count("seen"), F.lit(1))).alias("lines"),
        F.sum("rows").alias("rows"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    loads = beneficiaries.select("source_file", "loaded_at").distinct().groupBy("source_file").agg(F.count("*").alias("loads"))
    return per_file.join(loads, "source_file").select(
        "source_file", "ref_month", "TP_SITUACAO", file_state("source_file").alias("file_uf"),
        "loads", "lines", "rows", "first_loaded_at", "last_loaded_at",
    )


def late_files(beneficiaries: DataFrame, days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Files first loaded more than ``days`` days after 00:00 UTC of the next month."""
    lines = beneficiaries.groupBy("source_file", "ref_month", "line_no").agg(F.min("loaded_at").alias("first_loaded_at"))
    per_file = lines.groupBy("source_file", "ref_month").agg(
        F.min("first_loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("lines")
    )
    end = next_month_start_utc("ref_month")
    delay = F.unix_micros(F.col("first_loaded_at")) - F.unix_micros(end)
    day_us = 86_400 * 1_000_000
    return per_file.where(delay > F.lit(days * day_us)).select(
        "source_file", "ref_month", "first_loaded_at",
        F.floor(delay / F.lit(day_us)).cast("long").alias("delay_days"), "lines",
    )


def duplicate_lines(beneficiaries: DataFrame) -> DataFrame:
    """Lines present in more than one row, with copies, loads and whether all copies agree.

    Agreement ignores ``loaded_at`` and treats nulls as equal. Rows travel as a
    256-bit digest of their values, with nulls told apart from empty text.
    """
    others = [c for c in beneficiaries.columns if c not in ("source_file", "line_no", "loaded_at")]
    digest = F.sha2(F.to_json(F.struct(*others)), 256)
    grouped = beneficiaries.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set("loaded_at")).cast("long").alias("loads"),
        F.size(F.collect_set(digest)).alias("_values"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "source_file", "line_no", "copies", "loads", (F.col("_values") <= 1).alias("same_values")
    )


def suspicious_extracts(beneficiaries: DataFrame, state_regions: DataFrame, factor: float = DEFAULT_CHANGE_FACTOR) -> DataFrame:
    """Expected monthly extracts that are missing, or whose lines changed more than ``factor`` times.

    Every known state should deliver one extract for each status and calendar month
    between the first and the last month of the table.
    """
    keys = ["file_uf", "TP_SITUACAO", "month"]
    lines = beneficiaries.select("source_file", "line_no", "ref_month", "TP_SITUACAO").distinct()
    counts = lines.groupBy(file_state("source_file").alias("file_uf"), "TP_SITUACAO", month_number("ref_month").alias("month")).agg(
        F.count("*").alias("lines")
    )
    first, last = (beneficiaries.select(end(month_number("ref_month"))).scalar() for end in (F.min, F.max))
    states = state_regions.select(F.col("SG_UF").alias("file_uf")).distinct()
    by_status = states.withColumn("TP_SITUACAO", F.explode(F.array(*map(F.lit, STATUSES))))
    expected = by_status.withColumn("month", F.explode(F.sequence(first, last)))
    filled = expected.join(counts, keys, "left").fillna(0, ["lines"])
    in_time = Window.partitionBy("file_uf", "TP_SITUACAO").orderBy("month")
    compared = filled.withColumn("previous", F.lag("lines").over(in_time))
    problem = (
        F.when(F.col("lines") == 0, "missing")
        .when(F.col("lines") * factor < F.col("previous"), "shrunk")
        .when((F.col("previous") > 0) & (F.col("lines") > F.col("previous") * factor), "grown")
    )
    return compared.select(
        month_of_number("month").alias("ref_month"), "TP_SITUACAO", "file_uf", problem.alias("problem"), "lines", "previous"
    ).where("problem is not null")


def file_inventory_job(spark, folder: str) -> DataFrame:
    return file_inventory(TableFolder(spark, folder).beneficiaries)


def late_files_job(spark, folder: str) -> DataFrame:
    return late_files(TableFolder(spark, folder).beneficiaries)


def duplicate_lines_job(spark, folder: str) -> DataFrame:
    return duplicate_lines(TableFolder(spark, folder).beneficiaries)


def suspicious_extracts_job(spark, folder: str, factor: float = DEFAULT_CHANGE_FACTOR) -> DataFrame:
    t = TableFolder(spark, folder)
    return suspicious_extracts(t.beneficiaries, t.state_regions, factor)
