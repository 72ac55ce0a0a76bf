"""Byte-level BPE: documents to token ids and back to the exact bytes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.staging import give_back
from tally.llm.vocabularies import VocabularyFile, vocabulary_path
from tally.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``ids``.

    ``ids`` holds unsigned 32-bit little-endian integers. Texts are cut where no
    token can cross before they reach the library, so a text of any length is
    encoded whole. A null or empty text gives no ids; repeated rows stay.
    """
    file = VocabularyFile(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = file.load().ids
        for batch in batches:
            ids = [ids_of(text.as_py()) for text in batch.column(1)]
            n = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n, pa.array(ids, pa.binary())], names=["id", "n_tokens", "ids"])

    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(give_back(run), f"id {key}, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """The columns of ``encode`` and ``decoded``, the bytes that the ids stand for.

    They are not forced into valid UTF-8, so any slice of ids can be decoded. Null ids count as none.
    """
    file = VocabularyFile(encoded.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = file.load().decode
        for batch in batches:
            decoded = pa.array([decode_ids(ids.as_py()) for ids in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=["id", "n_tokens", "ids", "decoded"])

    key = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), "n_tokens", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return rows.mapInArrow(give_back(run), f"id {key}, n_tokens long, ids binary, decoded binary").withColumnRenamed("id", id_col)


def round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    vocabulary = vocabulary_path(RANK_FILE)
    decoded = decode(encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
