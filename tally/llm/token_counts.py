"""Token counts kept by content, so that no text is encoded twice.

The cache is a Parquet folder of (text digest, tokenizer digest, count). A run
looks its documents up by digest, encodes one copy of each text not found for
this tokenizer, appends those counts and reads every document's count from the
cache. Copies within a run and texts known from earlier runs cost a lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.staging import new_folder, stage
from tally.llm.vocabularies import VocabularyFile, vocabulary_path
from tally.sources.tables import read_table

CACHE_SCHEMA = "digest binary, tokenizer binary, n_tokens long"
COUNTED_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def tokenizer_digest(vocabulary: str) -> bytes:
    """Identifies a tokenizer by the library that reads it, that library's version and the file's content."""
    from importlib.metadata import version

    library = {"json": "tokenizers", "model": "sentencepiece", "tiktoken": "tiktoken"}[vocabulary.rpartition(".")[2]]
    with open(vocabulary, "rb") as file:
        return hashlib.sha256(f"{library} {version(library)}\n".encode() + file.read()).digest()


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    """The cached counts; an empty table where the folder does not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache)


def count_tokens(docs: DataFrame, vocabulary: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Texts are normalised only as far as every tokenizer agrees: null counts as
    empty. Repeated rows stay. Two runs that append the same text at once store
    its count twice, which changes no result.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer_digest(vocabulary)
    file = VocabularyFile(spark, vocabulary)
    text = F.coalesce(text_col, F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = file.load().ids
        for batch in batches:
            n = pa.array([len(ids_of(text.as_py())) // 4 for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n], names=["digest", "n_tokens"])

    known = read_cache(spark, cache).where(F.col("tokenizer") == F.lit(tokenizer)).select("digest")
    # Copies are folded before they are moved, so that a text of many rows does not meet in one task.
    misses = keyed.groupBy("digest").agg(F.first("text").alias("text")).join(known, "digest", "left_anti")
    counted = misses.mapInArrow(run, "digest binary, n_tokens long")
    counted.select("digest", F.lit(tokenizer).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    narrow = stage(keyed.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")
    needed = read_cache(spark, cache).where(F.col("tokenizer") == F.lit(tokenizer)).join(narrow.select("digest").distinct(), "digest", "left_semi")
    # Written first: a join with a stored table can be split where one digest has very many rows.
    counts = stage(needed.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "counts-of-digests")
    return narrow.join(counts, "digest", "left").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def token_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the limit of 512 tokens."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), vocabulary_path(COUNTED_VOCABULARY), new_folder(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
