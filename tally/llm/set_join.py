"""Near duplicates: an exact join of documents by the Jaccard similarity of their word shingles.

Two sets that are similar enough differ in at most H shingles, H depending on
their sizes. Shingles are dealt by hash into segments, more than H of them, so two
similar sets agree in some segments whole. Segments are indexed by the hash of
their content. For small sets, whose segments would often be empty or hold one
shingle, a cost estimate chooses half as many segments, indexed together with every
subset that lacks one shingle: each such segment also bears one difference.

Sets of more than some hundred shingles are indexed by their least shingles instead,
each alone. Similar sets share many of these, and one list serves partners of every
size, where segments have to be indexed anew for each band of sizes.

A pair must agree in many segments or shingles, not just one, so a set stays a candidate
only if enough of them occur elsewhere, and can do without its most frequent ones.
Candidates that share one of the others form families, and the sets of a family are
compared exactly, in blocks: first with one block of the family, then only where they
are not connected yet. A family, even one that holds a third of all documents, is thus
spread over many tasks, and each returns a tree of links instead of all pairs. A task
holds the texts of two blocks, very long ones whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.staging import give_back, stage
from tally.llm.word_hashes import WordHashes, scramble
from tally.operators.joins import lookup_join
from tally.sources.tables import read_table

SHINGLE_WORDS = 5
# Two sets are linked if 100 * intersection >= 80 * union; so they differ in at
# most a ninth of the sum of their sizes, and in a quarter of the smaller size.
LINK_PERCENT = 80
BAND_RATIO = 1.25
SPARE_SEGMENTS = 0.25
WEAK_SEGMENT_COST = 8
# Sets in bands beyond this size are indexed by their least shingles.
SEGMENTED_SHINGLES = 128
LEAST_SHARED = 16
SHARED_PART = 0.2
# Shingles whose signatures a task sorts, about 250 MB.
TASK_SHINGLES = 4_000_000
BLOCK_SETS = 512
SLICE_SHINGLES = 8192
# Signatures keep 48 bits: a chance match only adds a candidate.
SIGNATURE_BITS = np.uint64(16)


def shingles(hashes: WordHashes, text: str | None) -> np.ndarray:
    """The sorted distinct shingles of a text as 64-bit hashes; A-Z count as a-z.

    Fewer words than a shingle has make one shingle; no words make none.
    """
    words = hashes.of((text or "").encode().lower().split())
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = scramble(total + words[k : len(words) - width + 1 + k])
    return np.unique(total)


def set_id(items: np.ndarray) -> int:
    """One 64-bit name for equal sets."""
    mixed = scramble(items + np.uint64(len(items)))
    return int(scramble(np.array([mixed.sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0])


@lru_cache(maxsize=1)
def band_tops() -> np.ndarray:
    """The largest set size of each band."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_RATIO)))
    return np.array(tops)


@lru_cache(maxsize=None)
def allocation(top: int) -> tuple[int, bool]:
    """Number of segments for pairs whose smaller set has up to ``top`` shingles, and whether subsets are indexed.

    The estimate counts signatures, and dearer ones for segments with no or one
    shingle, which unrelated sets often share.
    """
    differences = top // 4
    whole = differences + 1 + int(SPARE_SEGMENTS * differences)
    halved = differences // 2 + 1

    def weak(segments: int) -> float:
        mean = top / segments
        return segments * np.exp(-mean) * (1 + mean) * WEAK_SEGMENT_COST

    subsets = whole > 1 and top + halved + weak(halved) < whole + weak(whole)
    return (halved, True) if subsets else (whole, False)


def shared_least(size: int) -> int:
    """How many of their least shingles similar sets must share, if the smaller one has ``size``."""
    return min(-(-4 * size // 5), LEAST_SHARED + int(SHARED_PART * size))


def least_shingles(items: np.ndarray) -> tuple[int, np.ndarray]:
    """The signatures of a set's least shingles, and how many of them any similar set has too.

    Similar sets have at least four fifths of either in common. A set can thus lack a fifth
    of its shingles in the other, and indexes that many more than the two must share.
    """
    common = -(-4 * len(items) // 5)
    indexed = items[: len(items) - common + shared_least(len(items))] >> SIGNATURE_BITS
    found = np.unique(indexed)
    return max(1, shared_least(common) - (len(indexed) - len(found))), found


def signatures(items: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Band, number of segments that must be found elsewhere, and signatures, for each band of partners.

    A pair meets in the band of its smaller set, so a set is indexed for its own
    band and for those of smaller partners. All bands of large sets are one.
    """
    n, tops = len(items), band_tops()
    for band in range(np.searchsorted(tops, -(-4 * n // 5)), np.searchsorted(tops, n) + 1):
        top = int(tops[band])
        if top > SEGMENTED_SHINGLES:
            yield int(np.searchsorted(tops, SEGMENTED_SHINGLES, "right")), *least_shingles(items)
            return
        count, subsets = allocation(top)
        most_differences = min(n // 4 if n <= top else (top + n) // 9, top // 4)
        segment = (scramble(items ^ np.uint64(band + 1)) >> np.uint64(11)) % np.uint64(count)
        segment = segment.astype(np.int64)
        values = scramble(items + np.uint64(0x9E3779B97F4A7C15))
        sums = np.zeros(count, np.uint64)
        np.add.at(sums, segment, values)
        places = scramble(np.arange(count, dtype=np.uint64) + np.uint64(band << 40))
        if subsets:
            found = np.concatenate([scramble(sums + places), scramble(sums[segment] - values + places[segment])])
            needed = 1
        else:
            empty = np.bincount(segment, minlength=count) == 0
            found = scramble(sums + places)
            if empty.sum() < count - most_differences:  # similar sets then also share a segment that is not empty
                found = found[~empty]
            # A partner may leave its empty segments out, so they are not counted on.
            needed = max(1, count - most_differences - int(empty.sum()))
        yield band, needed, found >> SIGNATURE_BITS


def set_names(docs: DataFrame) -> DataFrame:
    """``id``, ``n_shingles`` and ``node``, the name of the set, for ``id`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(hashes, text.as_py()) for text in batch.column(1)]
            n = pa.array([len(items) for items in sets], pa.int64())
            nodes = pa.array([set_id(items) if len(items) else None for items in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n, nodes], names=["id", "n_shingles", "node"])

    return docs.mapInArrow(give_back(run), f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, node long")


def index_segments(docs: DataFrame) -> DataFrame:
    """``signature``, ``node``, ``band`` and ``needed`` for every set; a task indexes copies once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for text in batch.column(0):
                items = shingles(hashes, text.as_py())
                node = set_id(items) if len(items) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                for band, needed, found in signatures(items):
                    for column, value in zip(columns, (found.view(np.int64), node, band, needed), strict=True):
                        column.append(value if isinstance(value, np.ndarray) else np.full(len(found), value, np.int64))
            if columns[0]:
                types = (np.int64, np.int64, np.int32, np.int32)
                arrays = [pa.array(np.concatenate(column).astype(kind)) for column, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["signature", "node", "band", "needed"])

    return docs.select("text").mapInArrow(give_back(run), "signature long, node long, band int, needed int")


def dealt(index: DataFrame, n_shingles: int) -> DataFrame:
    """``index`` in as many tasks as it takes to sort the signatures of ``n_shingles`` in memory, by signature."""
    tasks = -(-n_shingles // TASK_SHINGLES)
    enough = tasks <= int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index if enough else index.repartition(tasks, "signature")


def families(index: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all sets that may have a similar one.

    Similar sets share at least ``needed`` signatures, so they still share one when each leaves
    out all but one of that number, the most frequent first. Passages that many unrelated
    texts quote are left out that way and do not chain them into one family.
    """
    bucket = Window.partitionBy("signature")
    ends = F.min("node").over(bucket).alias("first"), F.max("node").over(bucket).alias("last")
    shared = index.select("*", *ends, F.count("*").over(bucket).alias("frequency")).where("first < last")
    shared = shared.select("signature", "node", "band", "needed", "frequency").distinct()
    frequent_first = Window.partitionBy("node", "band").orderBy(F.desc("frequency"), "signature")
    telling = shared.withColumn("place", F.row_number().over(frequent_first)).where("place >= needed")
    kept = stage(telling.select("signature", "node"), "shared-segments")
    firsts = kept.groupBy("signature").agg(F.min("node").alias("b"))
    return stage(connected_components(kept.join(firsts, "signature").select(F.col("node").alias("a"), "b")), "set-families")


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links between the sets at ``left`` and ``right``, enough of them to connect all that are linked."""
    sizes = np.array([len(items) for items in sets])
    everything, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    repeated = count[place] > 1  # others are in no intersection
    rank = np.cumsum(count > 1) - 1
    owner, column = owner[repeated], rank[place[repeated]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = int((count > 1).sum())
    for first in range(0, width, SLICE_SHINGLES):
        low, high = np.searchsorted(column, [first, first + SLICE_SHINGLES])
        held = np.zeros((len(sets), min(SLICE_SHINGLES, width - first)), np.float32)
        held[owner[low:high], column[low:high] - first] = 1
        common[np.ix_(left, right)] += held[left] @ held[right].T
    union = sizes[:, None] + sizes[None, :] - common
    linked = np.zeros(common.shape, bool)
    linked[np.ix_(left, right)] = (100 * common >= LINK_PERCENT * union)[np.ix_(left, right)]
    np.fill_diagonal(linked, False)
    linked |= linked.T
    tree, open_sets = [], set(range(len(sets)))
    while open_sets:  # breadth first from each set not reached yet
        frontier = [open_sets.pop()]
        while frontier:
            at = frontier.pop()
            for other in np.flatnonzero(linked[at]).tolist():
                if other in open_sets:
                    open_sets.remove(other)
                    tree.append((at, other))
                    frontier.append(other)
    return tree


def verified_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``a`` and ``b`` of sets of a family that are similar, compared exactly; enough links to connect all that are.

    Every block of a family is compared with itself and with the first block. In a family of
    copies of one text that connects nearly all; only sets that it leaves apart are compared further.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = (shingles(hashes, text.as_py()) for text in batch.column(0))
            nodes = pa.array([set_id(items) if len(items) else None for items in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([nodes, batch.column(0)], names=["node", "text"])

    named = docs.select("text").mapInArrow(give_back(name), "node long, text string")
    texts = lookup_join(named, stage(placed, "set-places"), "node", "inner")
    texts = stage(texts.groupBy("node", "root", "blocks", "block").agg(F.first("text").alias("text")), "family-texts")
    meets = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = texts.withColumn("meeting", F.explode(meets)).withColumn("own", F.col("meeting") == F.col("block"))
    links = stage(_compare(first), "first-links")
    large = texts.where("blocks > 1")
    return links if large.isEmpty() else links.unionByName(_compare(_unconnected(large, links)))


def _compare(meetings: DataFrame) -> DataFrame:
    """Links ``a`` and ``b`` that connect all similar sets of a ``meeting``, one of them marked as its ``own``."""

    def compare(group: pa.Table) -> pa.Table:
        hashes = WordHashes()
        nodes = group.column("node").to_pylist()
        sets = [shingles(hashes, text.as_py()) for text in group.column("text")]
        tree = _links(sets, np.arange(len(sets)), np.flatnonzero(group.column("own").to_numpy()))
        return pa.table({"a": pa.array([nodes[i] for i, _ in tree], pa.int64()), "b": pa.array([nodes[j] for _, j in tree], pa.int64())})

    return meetings.select("node", "text", "own", "root", "meeting").groupBy("root", "meeting").applyInArrow(compare, "a long, b long")


def _unconnected(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Meetings of those sets of a family that ``links`` do not connect yet.

    Sets that are connected need no comparison. Each large class is cut into blocks of its
    own, and the small ones of a family share blocks, so that blocks of one class never meet.
    """
    classes = connected_components(links).withColumnRenamed("root", "class")
    classed = texts.select("node", "root").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    classed = stage(classed, "family-classes")
    part = F.when(F.col("n") >= BLOCK_SETS, F.col("class").cast("string")).otherwise("small").alias("part")
    named = stage(classed.groupBy("root", "class").agg(F.count("*").alias("n")).select("root", "class", "n", part), "class-parts")
    parts = named.groupBy("root", "part").agg(F.ceil(F.sum("n") / BLOCK_SETS).cast("int").alias("blocks"))
    parts = stage(parts, "family-parts")
    left = parts.select("root", F.col("part").alias("part_a"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("a"))
    others = parts.select("root", F.col("part").alias("part_b"), "blocks")
    pairs = left.join(others, "root").where("part_a < part_b OR (part_a = 'small' AND part_b = 'small')")
    pairs = pairs.withColumn("b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("part_a <> part_b OR a <= b")
    own = F.struct(F.col("part_b").alias("part"), F.col("b").alias("block"), F.lit(True).alias("own"))
    other = F.struct(F.col("part_a").alias("part"), F.col("a").alias("block"), F.lit(False).alias("own"))
    sides = F.when(F.expr("part_a = part_b AND a = b"), F.array(own)).otherwise(F.array(own, other))
    meetings = pairs.select("root", F.struct("part_a", "a", "part_b", "b").alias("meeting"), F.inline(sides))

    placed = classed.join(named.select("root", "class", "part"), ["root", "class"]).join(parts, ["root", "part"])
    placed = placed.select("node", "root", "part", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    return placed.join(meetings, ["root", "part", "block"]).join(texts.select("node", "text"), "node")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    The component is the least id among all documents reachable by links. Texts
    without words have an empty set and are linked with nothing, so they name
    themselves. Repeated rows share a set and with it the component.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = stage(set_names(rows), "set-names")
    n_shingles = named.agg(F.sum("n_shingles")).first()[0] or 0
    members = families(dealt(index_segments(rows), n_shingles))
    classes = stage(connected_components(verified_links(rows, members)), "set-classes")
    classed = named.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    roots = stage(classed.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id")), "set-roots")
    return classed.join(roots, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
