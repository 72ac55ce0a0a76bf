"""Removing passages that an earlier document already has.

A passage is a window of 50 consecutive words. Every window gets a Rabin-Karp hash
from running sums over the document. Counting each one singly would move a row for
every word of the corpus, so neighbouring windows travel together: the least hash
of 16 words within a window is its anchor, neighbours mostly share it, and equal
windows always do. Such a run of windows is one row.

* Runs whose anchor no other document has hold no repeated window and end there.
* A run that an earlier document has as a whole is repeated throughout.
* The rest, where a shared passage begins, ends or was edited, is counted window by
  window.

What is found merges into maximal intervals, which are cut from the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.staging import stage
from tally.llm.word_hashes import WordHashes, scramble
from tally.sources.tables import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 16
BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Hashes of any run of a document's words from one running sum, modulo 2**64."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, words: np.ndarray):
        if len(self.powers) < len(words):
            n = 2 * len(words)
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[: len(words)], dtype=np.uint64, out=self.sums[1:])

    def of(self, first: np.ndarray, length) -> np.ndarray:
        """Hashes of the ``length`` words from each position ``first``."""
        return scramble((self.sums[first + length] - self.sums[first]) * self.inverses[first])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor and content hash of each run of a document."""
    if len(words) < WINDOW_WORDS:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    rolling = RollingHash(words)
    parts = rolling.of(np.arange(len(words) - ANCHOR_WORDS + 1), ANCHOR_WORDS)
    anchors = _sliding_minimum(parts, WINDOW_WORDS - ANCHOR_WORDS + 1)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    n = np.diff(np.r_[first, len(anchors)])
    return first, n, anchors[first], rolling.of(first, n + WINDOW_WORDS - 1)


def _earlier(first_id: Column, own_id: Column) -> Column:
    """Whether an earlier document has it; a null id comes after all others."""
    return F.coalesce(first_id < own_id, own_id.isNull() & first_id.isNotNull())


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``key`` and ``spans`` (first window and number of windows) of what earlier documents have.

    ``rows`` has ``key`` (a name for the row), ``id`` and ``text``.
    """
    id_type = rows.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [window_runs(hashes.of((text.as_py() or "").encode().split())) for text in batch.column(2)]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(runs[0]) for runs in found]))
            first, n, anchor, content = (np.concatenate(column) for column in zip(*found, strict=True)) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(owner),
                    batch.column(1).take(owner),
                    pa.array(first, pa.int32()),
                    pa.array(n, pa.int32()),
                    pa.array(np.asarray(anchor, np.uint64).view(np.int64)),
                    pa.array(np.asarray(content, np.uint64).view(np.int64)),
                ],
                names=["key", "id", "first", "n", "anchor", "content"],
            )

    runs = stage(rows.mapInArrow(split, f"key long, id {id_type}, first int, n int, anchor long, content long"), "window-runs")
    # Aggregates are written before they are joined: a join then only has to read both
    # sides, and adaptive execution can split a passage that very many documents share.
    elsewhere = runs.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    shared = stage(runs.join(stage(elsewhere.select("anchor"), "shared-anchors"), "anchor"), "shared-runs")
    contents = stage(shared.groupBy("anchor", "content", "n").agg(F.min("id").alias("first_id")), "run-contents")
    varied = stage(contents.groupBy("anchor").agg((F.count("*") > 1).alias("varied")), "varied-anchors")
    judged = stage(
        shared.join(contents, ["anchor", "content", "n"])
        .withColumn("repeated", _earlier(F.col("first_id"), F.col("id")))
        .join(varied, "anchor")
        .where("repeated or varied")
        .select("key", "id", "first", "n", "repeated"),
        "judged-runs",
    )
    span = F.struct("first", "n")
    unsure = judged.where("not repeated").groupBy("key").agg(F.collect_set(span).alias("spans"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            owner, places, values = [], [], []
            for i, (text, spans) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                rolling = RollingHash(hashes.of(text.as_py().encode().split()))
                at = np.concatenate([np.arange(s["first"], s["first"] + s["n"]) for s in spans.as_py()])
                owner.append(np.full(len(at), i))
                places.append(at)
                values.append(rolling.of(at, WINDOW_WORDS).view(np.int64))
            if owner:
                taken = pa.array(np.concatenate(owner))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(taken),
                        batch.column(1).take(taken),
                        pa.array(np.concatenate(places).astype(np.int32)),
                        pa.array(np.concatenate(values)),
                    ],
                    names=["key", "id", "first", "window"],
                )

    texts = rows.join(stage(unsure, "unsure-spans").hint("merge"), "key").select("key", "id", "text", "spans")
    single = stage(texts.mapInArrow(windows, f"key long, id {id_type}, first int, window long"), "single-windows")
    counted = single.groupBy("window").agg(F.min("id").alias("first_id"), F.min("key").alias("low"), F.max("key").alias("high"))
    repeated = single.join(stage(counted.where("low < high").select("window", "first_id"), "repeated-windows"), "window").where(_earlier(F.col("first_id"), F.col("id")))
    found = judged.where("repeated").select("key", "first", "n").unionByName(repeated.select("key", "first", F.lit(1).alias("n")))
    return found.groupBy("key").agg(F.collect_set(span).alias("spans"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed``, ``kept`` (its remaining words) and ``removed``.

    ``removed`` lists the maximal intervals cut, as first word and number of words.
    A window goes if it also starts in a document with a smaller id, judged on the
    input; repeats within one document stay, and so do rows that repeat an id. A null
    id counts as the largest. Null and empty texts have no words.
    """
    rows = docs.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                intervals: list[list[int]] = []
                for first, last in sorted((s["first"], s["first"] + s["n"] + WINDOW_WORDS - 1) for s in spans.as_py() or ()):
                    if intervals and first <= intervals[-1][1]:
                        intervals[-1][1] = max(intervals[-1][1], last)
                    else:
                        intervals.append([first, last])
                kept, at = [], 0
                for first, last in intervals:
                    kept += words[at:first]
                    at = last
                kept += words[at:]
                removed = [{"first": first, "n": last - first} for first, last in intervals]
                for column, value in zip(columns, (len(words), len(words) - len(kept), b" ".join(kept).decode(), removed), strict=True):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("first", pa.int32()), ("n", pa.int32())])))
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["id", "n_words", "n_removed", "kept", "removed"])

    joined = rows.join(stage(repeated_spans(rows), "repeated-spans").hint("merge"), "key", "left").select("id", "text", "spans")
    kind = rows.schema["id"].dataType.simpleString()
    result = joined.mapInArrow(
        cut, f"id {kind}, n_words long, n_removed long, kept string, removed array<struct<first: int, n: int>>"
    )
    return result.withColumnRenamed("id", id_col)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is a passage from an earlier one, with a digest of what remains."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
