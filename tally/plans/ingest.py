"""Loading extract lines into a deduplicated, typed beneficiary table.

A line is identified by its file and line number. Files are sometimes loaded
twice and some lines are written twice, so the table keeps, per line, the
copy with the latest ``loaded_at``. The table is stored partitioned by
``source_file``: merging a new batch rewrites only the partitions of the
files the batch touches (dynamic partition overwrite), which is an in-place,
idempotent upsert keyed by file and line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.dates import month_end, strict_date
from tally.functions.values import SEX_CODES
from tally.operators.aggregates import latest_per_key
from tally.operators.joins import lookup_join
from tally.operators.lineage import checkpoint_dir, materialize, work_path
from tally.sources.tables import TableFolder

LINE_KEY = ("source_file", "line_no")
# Neighbouring lines of a file that are written by one task.
BLOCK_LINES = 250_000
# Lines that a task sorts, about 150 MB.
TASK_LINES = 500_000

EXTRACT_COLUMNS = (
    "source_file",
    "line_no",
    "loaded_at",
    "ref_month",
    "ID_BENEFICIARIO",
    "CD_OPERADORA",
    "TP_SITUACAO",
    "TP_SEXO",
    "DT_NASCIMENTO",
    "SG_UF",
    "CD_MUNICIPIO",
    "NM_PLANO",
)
TABLE_COLUMNS = (*EXTRACT_COLUMNS, "BIRTH_DATE")
UPSERT_COLUMNS = (
    "source_file",
    "line_no",
    "loaded_at",
    "ID_BENEFICIARIO",
    "TP_SEXO",
    "DT_NASCIMENTO",
    "SG_UF",
    "BIRTH_DATE",
)

# Rows loaded before this instant form the existing table of the upsert job.
DEFAULT_CUTOFF = dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc)

REASONS = ("sex", "birth_date", "state", "carrier")


def latest_lines(rows: DataFrame) -> DataFrame:
    """One row per (file, line): the copy with the latest ``loaded_at``."""
    return latest_per_key(rows, LINE_KEY, [F.desc("loaded_at")])


def standing_copies(rows: DataFrame) -> DataFrame:
    """The rows of :func:`latest_lines`, but with all identical copies of a line.

    For reports that repeats don't change. Only a file loaded at several times can hold
    replaced lines, so the lines of all others are neither sorted nor moved.
    """
    complete = (F.count("loaded_at") == F.count("*")) & (F.count("line_no") == F.count("*"))
    loads = rows.groupBy("source_file").agg(((F.min("loaded_at") == F.max("loaded_at")) & complete).alias("once"))
    once = materialize(loads.where("once AND source_file IS NOT NULL").select("source_file"))
    reloaded = latest_lines(lookup_join(rows, once, "source_file", "left_anti"))
    return lookup_join(rows, once, "source_file", "left_semi").unionByName(reloaded)


def sorting_tasks(lines: int, direct: int, task_lines: int = TASK_LINES) -> int:
    """How many tasks ``lines`` are dealt to for sorting.

    For up to ``direct`` tasks Spark writes lines out as it reads them. For more, each reading task
    first holds all its lines, and writes them twice if they don't fit. So tasks get up to four
    times as many lines before there are more of them than that.
    """
    return max(1, min(-(-lines // task_lines), direct), -(-lines // (4 * task_lines)))


def latest_lines_by_file(rows: DataFrame, task_lines: int = TASK_LINES) -> DataFrame:
    """:func:`latest_lines`, dealt to tasks as a table partitioned by file is written.

    Lines travel once, in blocks of neighbours: a small file is one block and a large one
    is spread over several tasks. There are as many tasks as it takes to sort in memory.
    """
    blocks = rows.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES))
    conf = rows.sparkSession.conf
    direct = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = sorting_tasks(rows.count(), direct, task_lines)
    enough = tasks <= int(conf.get("spark.sql.shuffle.partitions")) <= direct
    dealt = blocks.repartition(*([] if enough else [tasks]), "source_file", "_block")
    return latest_per_key(dealt, ("source_file", "_block", "line_no"), [F.desc("loaded_at")]).drop("_block")


def beneficiary_ingest(beneficiaries: DataFrame) -> DataFrame:
    """Deduplicated extract lines, values as written, plus the strict ``BIRTH_DATE``."""
    return typed_lines(latest_lines(beneficiaries.select(*EXTRACT_COLUMNS)))


def typed_lines(rows: DataFrame) -> DataFrame:
    """Extract rows with the columns of the stored table."""
    return rows.select(*EXTRACT_COLUMNS, strict_date("DT_NASCIMENTO").alias("BIRTH_DATE"))


def beneficiary_quarantine(lines: DataFrame, carriers: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Deduplicated lines failing validation, with every applying reason in order.

    ``lines`` is the output of :func:`beneficiary_ingest`. Reasons: ``sex``
    (not exactly F or M), ``birth_date`` (no strict date, or after the last
    day of ``ref_month``), ``state`` (not exactly a known code), ``carrier``
    (code absent from the register).
    """
    codes = state_regions.select(F.col("SG_UF").alias("_state"))
    known = carriers.select(F.col("CD_OPERADORA").alias("_carrier")).distinct()
    rows = lines.select("source_file", "line_no", "loaded_at", "ref_month", "TP_SEXO", "SG_UF",
                        "CD_OPERADORA", "BIRTH_DATE")
    rows = lookup_join(rows, codes, rows["SG_UF"] == codes["_state"], "left")
    rows = lookup_join(rows, known, rows["CD_OPERADORA"] == known["_carrier"], "left")
    sex_bad = ~F.coalesce(F.col("TP_SEXO").isin(*SEX_CODES), F.lit(False))
    date_bad = F.col("BIRTH_DATE").isNull() | (F.col("BIRTH_DATE") > month_end("ref_month"))
    reasons = F.array_compact(
        F.array(
            F.when(sex_bad, F.lit("sex")),
            F.when(date_bad, F.lit("birth_date")),
            F.when(F.col("_state").isNull(), F.lit("state")),
            F.when(F.col("_carrier").isNull(), F.lit("carrier")),
        )
    )
    return rows.select("source_file", "line_no", "loaded_at", reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored deduplicated table, columns in their documented order."""
    return spark.read.parquet(path).select(*TABLE_COLUMNS)


def merge_lines(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of extract rows into the table at ``table_path``.

    Per (file, line) the copy with the latest ``loaded_at`` among the stored
    row and the batch wins. Only partitions (files) present in the batch are
    rewritten, so applying the same batch twice changes nothing. The merged
    rows are checkpointed before the write, so the write never reads the
    partitions it replaces.
    """
    if not checkpoint_dir(spark):
        raise RuntimeError("merge_lines needs spark.checkpoint.dir to stage merged rows")
    if path_exists(spark, table_path):
        stored = read_line_table(spark, table_path)
        touched = batch.select("source_file").distinct()
        stored = stored.join(touched, "source_file", "left_semi").select(*EXTRACT_COLUMNS)
        rows = stored.unionByName(batch.select(*EXTRACT_COLUMNS))
        merged = typed_lines(latest_lines_by_file(rows)).checkpoint(eager=True)
    else:  # nothing is replaced, so the rows can be written as they are read
        merged = typed_lines(latest_lines_by_file(batch.select(*EXTRACT_COLUMNS)))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("source_file")
        .parquet(table_path)
    )
    return read_line_table(spark, table_path)


def ingest_extracts(
    spark: SparkSession,
    beneficiaries: DataFrame,
    carriers: DataFrame,
    state_regions: DataFrame,
    table_path: str,
    quarantine_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Merge extract rows into the clean table and rewrite the quarantine beside it.

    Re-running over files already loaded adds and changes nothing.
    """
    table = merge_lines(spark, table_path, beneficiaries)
    quarantine = beneficiary_quarantine(table, carriers, state_regions)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return table, spark.read.parquet(quarantine_path)


def beneficiary_upsert(spark: SparkSession, beneficiaries: DataFrame, table_path: str,
                       cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the table from rows loaded before ``cutoff``, then merge the rest in."""
    ts = F.lit(cutoff).cast("timestamp")
    merge_lines(spark, table_path, beneficiaries.where(F.col("loaded_at") < ts))
    merged = merge_lines(spark, table_path, beneficiaries.where(F.col("loaded_at") >= ts))
    return merged.select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------- jobs over a table folder


def beneficiary_ingest_job(spark, folder: str) -> DataFrame:
    """Write the clean and quarantine tables under the shared work folder; return the clean one."""
    t = TableFolder(spark, folder)
    base = work_path(spark, "ingest")
    table, _ = ingest_extracts(spark, t.beneficiaries, t.carriers, t.state_regions,
                               f"{base}/beneficiaries", f"{base}/quarantine")
    return table


def beneficiary_quarantine_job(spark, folder: str) -> DataFrame:
    """Write the clean and quarantine tables side by side; return the quarantine."""
    t = TableFolder(spark, folder)
    base = work_path(spark, "quarantine")
    _, quarantine = ingest_extracts(spark, t.beneficiaries, t.carriers, t.state_regions,
                                    f"{base}/beneficiaries", f"{base}/quarantine")
    return quarantine


def beneficiary_upsert_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return beneficiary_upsert(spark, t.beneficiaries, f"{work_path(spark, 'upsert')}/beneficiaries")
