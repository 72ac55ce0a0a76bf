"""Stations followed through the crawler runs although names and addresses are spelled differently.

Two spellings are one station when their addresses hold the same numbers and no more
than a tenth of the characters differ. Spellings with the same numbers are few as a rule
and are compared with each other where they meet. Numbers that very many addresses share,
such as none at all, would take too long that way. Their texts are cut into one piece more
than characters may differ: a spelling close enough has one of the pieces unchanged, near
the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.names import name_key
from tally.operators.graph import connected_nodes
from tally.operators.joins import lookup_join
from tally.operators.lineage import materialize
from tally.plans.crawl import Crawl
from tally.plans.station_register import station_register

# One character in so many may differ.
CHARACTERS_PER_EDIT = 10

# Most spellings with the same numbers that are compared all with all.
COMPARED_WHOLE = 5000
# Letter pairs of a text are marked in so many numbers of 64 bits.
PAIR_MARKS = 4

# First character (from 0) and length of piece i of a text of n characters cut into edits + 1 pieces.
PIECE_START = "i * n DIV (edits + 1)"
PIECE_LENGTH = f"(i + 1) * n DIV (edits + 1) - {PIECE_START}"


def similar_spellings(spellings: DataFrame, compared_whole: int = COMPARED_WHOLE) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``spelling`` keys whose ``numbers`` are equal and whose ``text`` is nearly so."""
    frequent = materialize(spellings.groupBy("numbers").count().where(F.col("count") > compared_whole).select("numbers"))
    if frequent.isEmpty():
        return similar_in_groups(spellings)
    few = similar_in_groups(spellings.join(frequent, "numbers", "left_anti"))
    return few.unionByName(similar_by_pieces(spellings.join(frequent, "numbers", "left_semi")))


def _pair_marks(part: int) -> Column:
    """One bit for each pair of neighbouring letters that occurs in ``text`` and falls to this part."""
    places = F.sequence(F.lit(1), F.greatest(F.length("text") - 1, F.lit(1)))
    codes = F.transform(places, lambda i: F.pmod(F.xxhash64(F.substring("text", i, F.lit(2))), F.lit(64 * PAIR_MARKS)))
    bits = F.filter(codes, lambda code: F.floor(code / 64) == part)
    one = F.lit(1).cast("long")
    return F.aggregate(
        bits, F.lit(0).cast("long"), lambda marks, code: marks.bitwiseOR(F.call_function("shiftleft", one, (code % 64).cast("int")))
    )


def similar_in_groups(spellings: DataFrame) -> DataFrame:
    """:func:`similar_spellings` by comparing all that have the same numbers; each text travels once.

    A changed character changes two pairs of neighbouring letters into two others at most, so
    texts whose pairs differ more need no closer look.
    """
    marks = [f"marks{part}" for part in range(PAIR_MARKS)]
    marked = spellings.select(
        "numbers", "spelling", "text", F.length("text").alias("size"), *[_pair_marks(i).alias(name) for i, name in enumerate(marks)]
    )
    edits = f"greatest(a.size, b.size) DIV {CHARACTERS_PER_EDIT}"
    differing = " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in marks)
    near = marked.alias("a").join(marked.alias("b"), F.expr(
        f"a.numbers = b.numbers AND a.spelling < b.spelling AND abs(a.size - b.size) <= {edits} AND {differing} <= 4 * ({edits})"
        f" AND levenshtein(a.text, b.text, CAST({edits} AS INT)) >= 0"
    ))
    return near.select(F.col("a.spelling").alias("a"), F.col("b.spelling").alias("b"))


def similar_by_pieces(spellings: DataFrame) -> DataFrame:
    """:func:`similar_spellings` by looking up unchanged pieces of the texts."""
    sized = spellings.withColumn("size", F.length("text").cast("long"))
    # The longer text of a pair decides how many edits are allowed, so the shorter is cut for each number it may meet.
    pieces = (
        sized.select("spelling", "numbers", "text", F.col("size").alias("n"))
        .withColumn("edits", F.explode(F.expr(f"sequence(n DIV {CHARACTERS_PER_EDIT}, n DIV {CHARACTERS_PER_EDIT - 1} + 1)")))
        .withColumn("i", F.explode(F.expr("sequence(0L, edits)")))
        .withColumn("piece", F.expr(f"substring(text, {PIECE_START} + 1, {PIECE_LENGTH})"))
    )
    # With i pieces before it changed and edits - i after it, a piece can only have moved so far.
    looked_up = (
        sized.withColumn("edits", F.expr(f"size DIV {CHARACTERS_PER_EDIT}"))
        .withColumn("n", F.explode(F.expr("sequence(size - edits, size)")))
        .withColumn("i", F.explode(F.expr("sequence(0L, edits)")))
        .withColumns({"start": F.expr(PIECE_START), "width": F.expr(PIECE_LENGTH)})
        .withColumn("low", F.expr("greatest(0, start - i, start + size - n - edits + i)"))
        .withColumn("high", F.expr("least(size - width, start + i, start + size - n + edits - i)"))
        .where("low <= high")
        .withColumn("at", F.explode(F.expr("sequence(low, high)")))
        .select(
            F.col("spelling").alias("other"), F.col("text").alias("longer"), "numbers", "n", "edits", "i",
            F.expr("substring(text, at + 1, width)").alias("piece"),
        )
    )
    near = looked_up.join(pieces, ["numbers", "n", "edits", "i", "piece"]).where("spelling <> other")
    pairs = near.select(
        F.least("spelling", "other").alias("a"), F.greatest("spelling", "other").alias("b"), "text", "longer"
    ).dropDuplicates(["a", "b"])
    return pairs.where(F.levenshtein("text", "longer") * CHARACTERS_PER_EDIT <= F.length("longer")).select("a", "b")


def station_identity(c: Crawl) -> DataFrame:
    """One row per station: how the last run writes it, and in which runs it is listed.

    Spellings that are similar directly or through others are one station.
    """
    text = F.trim(F.regexp_replace(name_key(F.concat_ws(" ", "station", "address")), r"[^\p{L}\p{N}]+", " "))
    numbers = F.array_join(F.regexp_extract_all("address", F.lit("([0-9]+)"), F.lit(1)), " ")
    listed = station_register(c).select("root_crawl_id", "station", "address", text.alias("text"), numbers.alias("numbers"))
    listed = materialize(listed.withColumn("spelling", F.concat_ws("\n", "numbers", "text")))
    spellings = listed.select("spelling", "numbers", "text").distinct()
    stations = connected_nodes(spellings.select(F.col("spelling").alias("node")), materialize(similar_spellings(spellings)))
    runs = c.runs.select("root_crawl_id", "started_at")
    rows = lookup_join(listed, runs, "root_crawl_id").join(stations.withColumnRenamed("node", "spelling"), "spelling")
    order = F.struct("started_at", "root_crawl_id")
    latest_first = F.struct(-F.unix_micros("started_at"), -F.col("root_crawl_id"), "station", "address")
    found = rows.groupBy("root").agg(
        F.min(latest_first).alias("last"),
        F.min(order)["root_crawl_id"].alias("first_root_crawl_id"),
        F.max(order)["root_crawl_id"].alias("last_root_crawl_id"),
        F.count_distinct("root_crawl_id").alias("runs"),
        F.count_distinct(F.struct("station", "address")).alias("spellings"),
    )
    return found.select("last.station", "last.address", "first_root_crawl_id", "last_root_crawl_id", "runs", "spellings")


def station_identity_job(spark, folder: str) -> DataFrame:
    return station_identity(Crawl.of_folder(spark, folder))
