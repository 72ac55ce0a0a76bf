"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept, as a table, and works
on all of them. ``run`` writes every stage's result to the shared folder first.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import bpe, exact_dedup, mixing, quality, set_join
from tally.llm.staging import join_by_size, new_folder, stage
from tally.llm.vocabularies import vocabulary_path
from tally.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_number`` for each row: its file and its place there.

    Ids can be missing or repeated, so they do not tell which rows to keep. A stored
    table needs no copy for this, as its rows stay where they are. ``docs`` that do not
    come from files are written first; rows that a join has multiplied must be, too.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", place.alias("_number"))
    except AnalysisException:
        return stage(docs, "documents").select("*", place.alias("_number"))


def _keep(numbered: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``numbered`` whose ``_number`` is in ``kept``."""
    return join_by_size(numbered, kept.select("_number"), "_number", "left_semi", 32).drop("_number")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rows = _numbered(docs)
    return _keep(rows, quality.judge(rows, id_col="_number").where("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts keep one row, that with the largest id; a missing id loses to any other."""
    rows = _numbered(docs)
    keyed = rows.select(F.struct("doc_id", "_number").alias("row"), "text")  # null is the least
    verdicts = exact_dedup.deduplicate(keyed, new_folder(spark, "digest-index"), id_col="row")
    return _keep(rows, verdicts.where("kept").select("row._number"))


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near duplicates keep one row, that with the smallest id; a missing id loses to any other."""
    rows = _numbered(docs)
    keyed = rows.select(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "_number").alias("row"), "text")
    classes = set_join.near_duplicate_classes(keyed, id_col="row")
    return _keep(rows, classes.where("row._number = component_id._number").select("row._number"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents, some repeatedly, until each source has its share of words."""
    return mixing.mix(docs)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mixture."""
    return bpe.encode(docs, vocabulary_path(bpe.RANK_FILE))


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near-duplicate dedup", keep_one_version),
    ("source mixing", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage_function in STAGES[:-1]:
        docs = stage(stage_function(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
