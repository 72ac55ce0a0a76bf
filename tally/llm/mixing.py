"""Mixing sources to target weights.

Documents are dealt into blocks by a hash, about the square root of a source's
documents to a block, so that neither the list of blocks nor any block is large.
Each source's target becomes an exact quota of whole blocks and one cut block. A
splitting tree then deals the quotas out to the shards: at every node the blocks
of all sources in its range of shards are divided between its halves by a
multivariate hypergeometric draw, so each shard is a fair sample of the whole
mixture while the quotas stay exact. Each shard receives the next blocks of the
sources' permuted sequences and is shuffled on its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.staging import stage
from tally.llm.text_statistics import WORD
from tally.sources.tables import read_table

SEED = 20
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_PASSES = 2
SHARDS = 64


def targets(sizes: dict, weights: dict, total: float, most_passes: float = MOST_PASSES) -> dict:
    """Words to take from each source: ``total`` shared by weight.

    A source stops at ``most_passes`` times its size; what it leaves is shared
    among the others by weight until none is above.
    """
    result: dict = {}
    open_sources = [source for source in sizes if weights[source] > 0]
    left = total
    while open_sources:
        share = left / sum(weights[source] for source in open_sources)
        full = [source for source in open_sources if share * weights[source] > most_passes * sizes[source]]
        if not full:
            result.update((source, share * weights[source]) for source in open_sources)
            break
        for source in full:
            result[source] = float(most_passes * sizes[source])
            left -= result[source]
        open_sources = [source for source in open_sources if source not in result]
    return {source: result.get(source, 0.0) for source in sizes}


def cycled_weights(sources: list, pattern: tuple[float, ...] = WEIGHTS) -> dict:
    """Weights 5, 2, 1 and so on again, over the sources by code point with null last."""
    ordered = sorted(sources, key=lambda source: (source is None, source or ""))
    return {source: pattern[i % len(pattern)] for i, source in enumerate(ordered)}


class SplittingTree:
    """Deals ``quotas`` (blocks of each source) out to ``shards``; the same seed gives the same deal.

    Nothing but the quotas is stored. A node's draw depends on its place alone, so
    any task can walk from the root to the shard of any block.
    """

    def __init__(self, quotas: list[int], shards: int, seed: int = SEED):
        self.quotas, self.shards, self.seed = tuple(quotas), shards, seed
        self.left_of = lru_cache(maxsize=4096)(self._left_of)

    def _left_of(self, first: int, last: int, quotas: tuple[int, ...]) -> tuple[int, ...]:
        """Blocks of each source for the lower half of the shards ``first`` to ``last`` - 1."""
        total = sum(quotas)
        draws = total * ((last - first) // 2) // (last - first)
        random = np.random.default_rng([self.seed, first, last])
        taken, rest = [], total
        for quota in quotas:  # one source after another: a multivariate draw by its marginals
            rest -= quota
            drawn = _hypergeometric(random, quota, rest, draws)
            taken.append(drawn)
            draws -= drawn
        return tuple(taken)

    def shard(self, source: int, position: int) -> int:
        """The shard that gets block number ``position`` of a source's sequence."""
        first, last, quotas = 0, self.shards, self.quotas
        while last - first > 1:
            left, middle = self.left_of(first, last, quotas), first + (last - first) // 2
            if position < left[source]:
                last, quotas = middle, left
            else:
                position -= left[source]
                first, quotas = middle, tuple(a - b for a, b in zip(quotas, left, strict=True))
        return first


def _hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    if min(good, draws) == 0:
        return 0
    if bad == 0:
        return draws
    if max(good, bad) < 10**9:
        return int(random.hypergeometric(good, bad, draws))
    # numpy draws no larger counts; there the normal limit is exact to a few blocks.
    n = good + bad
    mean = draws * good / n
    spread = math.sqrt(mean * (bad / n) * ((n - draws) / max(n - 1, 1)))
    return int(min(max(round(random.normal(mean, spread)), draws - bad, 0), good, draws))


def _numbered(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` (with ``source`` and ``key``) with their source's row and their block."""
    named = sources.withColumnRenamed("source", "listed")
    joined = docs.join(F.broadcast(named), docs["source"].eqNullSafe(named["listed"])).drop("listed")
    return joined.withColumn("block", F.pmod("key", "blocks"))


def plan_draws(docs: DataFrame, weights: Callable[[list], dict], total_share: float, shards: int) -> tuple[DataFrame, DataFrame]:
    """The table of sources with their targets, and the draws of each block.

    ``docs`` has ``source``, ``size`` and ``key``. A draw names its ``shard`` and a
    ``cut``: documents of the block with a larger key stay out. Totals by source
    pass through the driver, as the weights do: both are settings of the mixture.
    """
    spark = docs.sparkSession
    rows = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    rows.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = {row["source"]: row["size"] for row in rows}
    wanted = targets(sizes, weights(list(sizes)), total_share * sum(sizes.values()))
    listed = [
        (i, row["source"], row["size"], wanted[row["source"]], math.isqrt(row["n"]) + 1) for i, row in enumerate(rows)
    ]
    sources = spark.createDataFrame(listed, "source_no int, source string, source_size long, target double, blocks long")

    numbered = _numbered(docs, sources)
    sized = numbered.groupBy("source_no", "target", "block").agg(F.sum("size").alias("size")).where("size > 0")
    # Every pass takes all blocks of a source in an order of its own, until the target is reached.
    passes = sized.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(MOST_PASSES))))
    order = Window.partitionBy("source_no").orderBy("pass", F.xxhash64(F.lit(SEED), "source_no", "pass", "block"), "block")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = passes.withColumns({"room": F.col("target") - before, "position": F.row_number().over(order) - 1})
    drawn = stage(placed.where("room > 0"), "mixing-draws")

    # A block that does not fit whole gives its first documents by key, to the nearest document.
    partial = drawn.where("room < size").select("source_no", "block", "pass", "room")
    inside = Window.partitionBy("source_no", "block", "pass").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (
        numbered.select("source_no", "block", "key", "size")
        .join(partial, ["source_no", "block"])
        .withColumn("reached", F.sum("size").over(inside))
        .where(F.col("reached") - F.col("size") / 2 <= F.col("room"))
        .groupBy("source_no", "block", "pass")
        .agg(F.max("key").alias("cut"))
    )
    lowest, highest = F.lit(-(1 << 63)), F.lit((1 << 63) - 1)
    cut = F.when(F.col("room") < F.col("size"), F.coalesce("cut", lowest)).otherwise(highest)

    blocks = {row["source_no"]: row["count"] for row in drawn.groupBy("source_no").count().collect()}
    quotas = [blocks.get(i, 0) for i in range(len(listed))]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = SplittingTree(quotas, shards)
        for batch in batches:
            batch["shard"] = [tree.shard(*place) for place in zip(batch.pop("source_no"), batch.pop("position"), strict=True)]
            yield batch

    cut_draws = drawn.join(cuts, ["source_no", "block", "pass"], "left").withColumn("cut", cut)
    dealt = cut_draws.select("source_no", F.col("source_no").alias("number"), "block", "position", "cut").mapInPandas(
        deal, "number int, block long, cut long, shard int"
    )
    draws = dealt.groupBy("number", "block").agg(F.collect_list(F.struct("cut", "shard")).alias("draws"))
    return sources, stage(draws, "mixing-plan")


def assign(
    docs: DataFrame,
    weights: Callable[[list], dict] = cycled_weights,
    total_share: float = TOTAL_SHARE,
    shards: int = SHARDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: its id, ``key``, ``size`` in words, ``source_size``, ``target`` and ``shards``.

    ``shards`` lists the output shards that the document goes to, none if it is
    not drawn; its length is the number of times the mixture repeats it. Null and
    empty texts have no words and are not drawn. A null source is a source. Rows
    that are equal throughout are drawn together.
    """
    rows = stage(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            permutation_key(id_col, text_col).alias("key"),
        ),
        "mixing-sizes",
    )
    sources, draws = plan_draws(rows, weights, total_share, shards)
    numbered = _numbered(rows, sources).withColumnRenamed("source_no", "number")
    fitting = F.filter("draws", lambda draw: (F.col("key") <= draw["cut"]) & (F.col("size") > 0))
    taken = F.coalesce(F.transform(fitting, lambda draw: draw["shard"]), F.array().cast("array<int>"))
    return numbered.join(draws, ["number", "block"], "left").select(
        F.col("id").alias(id_col), "key", "size", "source_size", "target", taken.alias("shards")
    )


def permutation_key(id_col: str, text_col: str) -> Column:
    """Where a document stands in its source's permutation."""
    return F.xxhash64(F.lit(SEED), F.col(id_col), F.col(text_col))


def mix(docs: DataFrame, shards: int = SHARDS, **options) -> DataFrame:
    """The mixture itself: rows of ``docs`` as often as drawn, each shard in one partition and shuffled there."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    assigned = assign(docs, shards=shards, **options)
    copies = assigned.dropDuplicates(["key"]).select(
        F.col("key").alias("_drawn_key"), F.explode("shards").alias("_shard")
    )
    keyed = docs.withColumn("_key", permutation_key(id_col, text_col))
    drawn = keyed.join(copies, F.col("_key") == F.col("_drawn_key"))
    shuffled = drawn.repartition(shards, "_shard").sortWithinPartitions("_shard", F.xxhash64("_key", "_shard"), "_key")
    return shuffled.select(*[docs[c] for c in docs.columns])


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the mixture takes of every document."""
    assigned = assign(read_table(spark, folder, "documents"))
    return assigned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
