"""Packing documents into as few training sequences of a fixed length as possible.

Documents longer than a sequence are cut; everything else stays whole. Pieces are
dealt at random to groups of a few thousand, which are packed side by side: best fit
first, then a local search in which underfull sequences exchange pieces. An exchange
moves tokens from an emptier sequence to a fuller one, so the sum of squared fills
grows until what is left over gathers in a few sequences, or these are emptied. They
go into the next round, where they are mixed with those of other groups.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.staging import stage
from tally.llm.vocabularies import VocabularyFile, vocabulary_path
from tally.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
CAPACITY = 2048
GROUP_PIECES = 8192
# In each pass so many of the emptiest sequences of a group offer pieces to all others.
DONORS = 64
# Sequences with a larger share of room than this are packed once more with those of other groups.
ROOM_LEFT = 1 / 64


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each length, longest first, where it leaves the least room."""
    sequences, rooms, by_room = [], [], defaultdict(list)
    for length in sorted(lengths, reverse=True):
        at = bisect_right(rooms, length - 1)
        if at < len(rooms):
            room = rooms[at]
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
        else:
            room, sequence = capacity, []
            sequences.append(sequence)
        sequence.append(length)
        room -= length
        if room:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(sequence)
    return sequences


def _offers(donor: list[int]) -> dict[int, tuple[int, ...]]:
    """One or two of a sequence's pieces by their joint length."""
    lengths = sorted(set(donor))
    offers = {x: (x,) for x in lengths}
    for i, x in enumerate(lengths):
        for y in lengths[i + (donor.count(x) == 1) :]:
            offers.setdefault(x + y, (x, y))
    return offers


def exchange(sequences: list[list[int]], capacity: int) -> list[list[int]]:
    """Let underfull sequences exchange pieces while that increases the sum of squared fills.

    One or two pieces move to a fuller sequence, for one in return or none, so that as
    little room as possible remains there. Sequences left without pieces go.
    """
    fills = [[sum(pieces), pieces] for pieces in sequences]
    underfull, improving = fills, True
    while improving:
        improving = False
        underfull = sorted(sequence for sequence in underfull if 0 < sequence[0] < capacity)
        for i, donor in enumerate(underfull[:DONORS]):
            offers = None
            for other in underfull[i + 1 :]:
                room = capacity - other[0]
                if not room:
                    continue
                if offers is None:
                    offers = _offers(donor[1])
                    lengths = sorted(offers)
                gain, given, taken = 0, 0, 0
                for back in {0, *other[1]}:
                    at = bisect_right(lengths, room + back) - 1
                    if at >= 0 and lengths[at] - back > gain:
                        gain, given, taken = lengths[at] - back, lengths[at], back
                if gain and other[0] + gain > donor[0]:
                    for length in offers[given]:
                        donor[1].remove(length)
                        other[1].append(length)
                    if taken:
                        other[1].remove(taken)
                        donor[1].append(taken)
                    other[0] += gain
                    donor[0] -= gain
                    offers, improving = None, True
                    if not donor[0]:
                        break
    return [pieces for fill, pieces in fills if fill]


def _pack_group(capacity: int):
    def pack(group: pa.Table) -> pa.Table:
        keys = defaultdict(list)
        for key, length in sorted(zip(group["key"].to_pylist(), group["length"].to_pylist(), strict=True), reverse=True):
            keys[length].append(key)
        rows = []
        for lengths in exchange(best_fit(group["length"].to_pylist(), capacity), capacity):
            members = [keys[length].pop() for length in lengths]
            offsets = np.cumsum([0, *lengths])
            rows += zip(members, lengths, [min(members)] * len(members), offsets, [capacity - offsets[-1]] * len(members))
        columns = zip(*rows, strict=True)
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=["key", "length", "sequence_id", "offset", "room"])

    return pack


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``key``, ``sequence_id`` and ``offset`` for pieces given by a unique ``key`` (a long) and ``length``.

    A sequence is named for the least key in it. Only keys and lengths move.
    """
    placed = pieces.where(F.col("length") >= capacity).select("key", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    waiting = stage(pieces.where(F.col("length") < capacity).select("key", F.col("length").cast("long")), "pieces-to-pack")
    n = waiting.count()
    while n:
        groups = -(-n // GROUP_PIECES)
        packed = stage(
            waiting.groupBy(F.pmod(F.xxhash64("key", F.lit(n)), F.lit(groups)).alias("group")).applyInArrow(
                _pack_group(capacity), "key long, length long, sequence_id long, offset long, room long"
            ),
            "packed-pieces",
        )
        again = F.col("room") > ROOM_LEFT * capacity
        left = packed.where(again).count()
        # Where most pieces find no partner, mixing them again would not help.
        if groups == 1 or left > n / 2:
            return placed.unionByName(packed.select("key", "sequence_id", "offset"))
        placed = placed.unionByName(packed.where(~again).select("key", "sequence_id", "offset"))
        waiting, n = packed.where(again).select("key", "length"), left
    return placed


def cut_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, in pieces of at most ``capacity``; ``key`` names a piece."""
    file = VocabularyFile(docs.sparkSession, vocabulary)
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = file.load().ids
        for batch in batches:
            owner, starts, pieces = [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = ids_of(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * capacity):
                    owner.append(i)
                    starts.append(start // 4)
                    pieces.append(ids[start : start + 4 * capacity])
            start = np.array(starts, np.int64)
            arrays = [
                batch.column(0).take(pa.array(owner, pa.int64())),
                pa.array((start // capacity).astype(np.int32)),
                pa.array(start),
                pa.array([len(ids) // 4 for ids in pieces], pa.int64()),
                pa.array(pieces, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "piece", "start", "length", "ids"])

    kind = rows.schema[0].dataType.simpleString()
    pieces = rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)
    return stage(pieces.withColumn("key", F.monotonically_increasing_id()), "document-pieces")


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = END_OF_DOCUMENT,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: the document's id, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Every row of ``docs`` is a document of its own, also where ids repeat or are null. A
    null or empty text is its end id alone. ``ids`` are little-endian unsigned 32-bit
    integers; :func:`joined_sequences` puts them together.
    """
    pieces = cut_into_pieces(docs, vocabulary, end_id, capacity, id_col, text_col)
    return pieces.join(assign_sequences(pieces, capacity), "key").drop("key")


def joined_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and the ``ids`` of its pieces one after another."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), vocabulary_path(WORD_VOCABULARY))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
