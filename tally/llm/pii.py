"""Replacing personal data in documents by stand-ins, consistently over the whole corpus."""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.staging import join_by_size, stage
from tally.llm.surrogates import canonical, find, surrogate
from tally.sources.tables import read_table

# Anyone with the key can tell the values behind the stand-ins: pass a secret one for real data.
DEFAULT_KEY = b"tally"


def _name(key: bytes, kind: str, value: str) -> bytes:
    """Names a value in intermediate tables, which thus hold no personal data."""
    if kind.startswith("name-") and " " not in value:
        kind = "name"  # a family name is one value for all its bearers
    return hmac.digest(key, f"{kind}\0{value}".encode(), "sha256")[:16]


def _stand_ins(rows: DataFrame, key: bytes) -> DataFrame:
    """``row``, ``entity`` and ``stand_in`` (both as digests) and ``attempt`` for each value found, given the attempts so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text, attempts in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                tried = {a["entity"]: a["attempt"] for a in attempts or ()}
                for entity in find(text):
                    if entity.person:  # part of a name that the text also gives in full
                        continue
                    name = _name(key, entity.kind, canonical(entity))
                    attempt = tried.get(name, 0)
                    new = entity._replace(value=surrogate(entity, key, attempt))
                    found.append((row, name, _name(key, entity.kind.partition("-")[0], canonical(new)), attempt))
            columns = list(zip(*set(found), strict=True)) if found else [[]] * 4
            types = (pa.int64(), pa.binary(), pa.binary(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                names=["row", "entity", "stand_in", "attempt"],
            )

    return rows.select("row", "text", "attempts").mapInArrow(run, "row long, entity binary, stand_in binary, attempt int")


def _with_attempts(rows: DataFrame, key: bytes) -> DataFrame:
    """``rows`` with the attempts that keep different values apart, and values apart from themselves.

    Of values with one stand-in, the first keeps it and the others try again until
    none is left; later attempts have ever more stand-ins to choose from. Only
    rows with such values are looked at after the first round.
    """
    none = F.lit(None).cast("array<struct<entity: binary, attempt: int>>")
    all_rows = rows.withColumn("attempts", none)
    found = stage(_stand_ins(all_rows, key), "stand-ins")
    while True:
        entities = found.groupBy("entity").agg(F.first("stand_in").alias("stand_in"), F.max("attempt").alias("attempt"))
        shared = entities.groupBy("stand_in").agg(F.min("entity").alias("first"), F.count("*").alias("n"))
        clashing = entities.join(shared.where((F.col("n") > 1) | (F.col("first") == F.col("stand_in"))), "stand_in").where(
            (F.col("entity") != F.col("first")) | (F.col("entity") == F.col("stand_in"))
        )
        clashing = stage(clashing.select("entity", (F.col("attempt") + 1).alias("next")), "clashing-stand-ins")
        if clashing.isEmpty():
            break
        raised = found.join(clashing, "entity", "left").withColumn("attempt", F.coalesce("next", "attempt")).drop("next")
        tried = raised.where("attempt > 0").groupBy("row").agg(F.collect_set(F.struct("entity", "attempt")).alias("attempts"))
        all_rows = join_by_size(rows, tried, "row", "left", 32 + 32 * F.size("attempts"))
        again = _stand_ins(all_rows.where("attempts is not null"), key)
        kept = found.join(clashing, "entity", "left_anti")
        found = stage(kept.unionByName(again.join(clashing, "entity", "left_semi")), "stand-ins")
    return all_rows


def replace_personal_data(docs: DataFrame, key: bytes = DEFAULT_KEY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``text`` with stand-ins, ``n_replaced`` and ``kinds`` of what was found.

    A value gets the same stand-in in every document, and different values get
    different ones. Text without personal data comes back unchanged; null counts as
    empty; repeated rows are treated alike.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.xxhash64(F.col(id_col), text).alias("row"), F.col(id_col).alias("id"), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, kinds = [], [], []
            for text, attempts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                tried = {a["entity"]: a["attempt"] for a in attempts or ()}
                parts, at, found = [], 0, []
                for entity in find(text):
                    attempt = tried.get(_name(key, entity.kind, canonical(entity)), 0) if tried else 0
                    parts += [text[at : entity.start], surrogate(entity, key, attempt)]
                    at = entity.end
                    found.append(entity.kind)
                texts.append("".join([*parts, text[at:]]))
                counts.append(len(found))
                kinds.append(sorted(set(found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(kinds, pa.list_(pa.string()))],
                names=["id", "text", "n_replaced", "kinds"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    replaced = _with_attempts(rows, key).select("id", "text", "attempts").mapInArrow(
        run, f"id {kind}, text string, n_replaced long, kinds array<string>"
    )
    return replaced.withColumnRenamed("id", id_col)


def surrogates_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced."""
    return replace_personal_data(read_table(spark, folder, "documents"))
