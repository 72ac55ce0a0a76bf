"""Exact duplicates against an index of text digests that outlives the run.

The index is a Parquet table, bucketed and sorted by digest. A run reduces its
documents to digests, folds copies together before anything is shuffled, finds
the digests that are new by a sort-merge anti join that reads the index bucket
by bucket, and appends those. Texts count as equal when they are identical after
lower-casing A-Z.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.staging import new_folder, stage
from tally.sources.tables import read_table

BUCKETS = 64


def normalized_text(text_col: str = "text"):
    """The text with A-Z lower-cased and null as empty."""
    return F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def open_index(spark: SparkSession, path: str, key_type: str, buckets: int = BUCKETS) -> str:
    """Name of the index table stored at ``path``, created there if it is new."""
    table = f"text_digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {key_type}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return table


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """One row per document: its id, ``digest`` (SHA-256), ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts in this run the largest id stays, unless the index at path
    ``index`` already holds the text: then the document stored earlier stays.
    Running the same documents again therefore gives the same answer.
    ``group_size`` counts the rows of this run. Rows that repeat both id and text
    share their verdict, and a null id loses to any other.
    """
    spark = docs.sparkSession
    table = open_index(spark, index, docs.schema[id_col].dataType.simpleString(), buckets)
    digest = F.unhex(F.sha2(normalized_text(text_col), 256))
    rows = stage(docs.select(F.col(id_col).alias("id"), digest.alias("digest")), "text-digests")
    groups = stage(rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
    fresh = groups.select("digest", "keep_id").join(spark.table(table).hint("merge"), "digest", "left_anti")
    fresh.repartition(buckets, "digest").write.insertInto(table)
    # Reading the verdicts from a table of their own lets the last join split a text that many rows share.
    verdicts = stage(groups.drop("keep_id").join(spark.table(table).hint("merge"), "digest"), "digest-verdicts")
    return rows.join(verdicts, "digest").select(
        F.col("id").alias(id_col), "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every text of the table, checked against a new index."""
    verdicts = deduplicate(read_table(spark, folder, "documents"), new_folder(spark, "digest-index"))
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
