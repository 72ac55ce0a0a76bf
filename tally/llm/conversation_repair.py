"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Blank and repeated turns have to go; other turns are kept, given
another role or deleted, and missing turns are inserted empty. The cheapest edits
come from a weighted parse by spans of turns. What a span can become is told by its
first and last role, and two neighbouring spans join where the roles that meet may
follow one another. A cell keeps the least (cost, audit) for each such outcome, and
spans of 1, 2, 4, ... turns are combined from the bottom up. As every join looks only at
the roles that meet, any split of a span gives the same cell, so one is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.staging import stage

MAY_FOLLOW = ("su", "ua", "au")  # initials of neighbouring roles
ROLES = {"u": "user", "a": "assistant"}  # those that a turn can be given
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
# Spans up to this many turns are remembered, as most conversations have few faults.
REMEMBERED_TURNS = 16

# Cost and audit by what the span becomes: its first and last initial, or "" for nothing.
Cell = dict[str, tuple[int, str]]


def _add(cell: Cell, outcome: str, cost: int, audit: str) -> bool:
    if outcome in cell and cell[outcome] <= (cost, audit):
        return False
    cell[outcome] = (cost, audit)
    return True


def _joined(left: str, right: str) -> str | None:
    if not left or not right:
        return left or right
    return left[0] + right[1] if left[1] + right[0] in MAY_FOLLOW else None


def _turn_cell(initial: str, fault: str) -> Cell:
    """What one turn can become, with any turns inserted before and after it."""
    cell: Cell = {"": (DELETE_COST, "D")}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial in ("s", *ROLES):
            _add(cell, 2 * initial, extra, "K")
        for role in ROLES:
            _add(cell, 2 * role, extra + REROLE_COST, "R")
    growing = True
    while growing:
        growing = False
        for outcome, (cost, audit) in list(cell.items()):
            for role in ROLES:
                before, after = _joined(2 * role, outcome), _joined(outcome, 2 * role)
                if before:
                    growing |= _add(cell, before, cost + INSERT_COST, "I" + audit)
                if after:
                    growing |= _add(cell, after, cost + INSERT_COST, audit + "I")
    return cell


def _span_cell(turns: str) -> Cell:
    """The cell of a span; ``turns`` has two characters for each: initial and fault."""
    return _short_cell(turns) if len(turns) <= 2 * REMEMBERED_TURNS else _combined(turns)


@lru_cache(200_000)
def _short_cell(turns: str) -> Cell:
    return _turn_cell(*turns) if len(turns) == 2 else _combined(turns)


def _combined(turns: str) -> Cell:
    half = 1 << (len(turns) - 1).bit_length() - 1  # the largest power of two below the length
    cell: Cell = {}
    right_cell = _span_cell(turns[half:]).items()
    for left, (left_cost, left_audit) in _span_cell(turns[:half]).items():
        for right, (right_cost, right_audit) in right_cell:
            outcome = _joined(left, right)
            if outcome is not None:
                _add(cell, outcome, left_cost + right_cost, left_audit + right_audit)
    return cell


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and its audit: an initial for each Keep, Rerole, Delete and Insert, in order."""
    cell = _span_cell(turns)
    return min(cell[outcome] for outcome in ("", "ua", "sa") if outcome in cell)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Every conversation in one partition, its turns in order; equal turns are neighbours."""
    return rows.repartition("conv").sortWithinPartitions("conv", *first, F.asc_nulls_first("turn"), "role", "content")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def judge_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: how it is damaged, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn`` (a number), ``role`` and ``text``. Turns are taken by
    number, nulls first; of equal numbers by role, then by a digest of the text. A turn
    has at most one fault: ``blank`` (no word), ``duplicate`` (role and text seen earlier)
    or ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``gaps`` counts missing numbers and
    ``illegal`` neighbours whose roles may not follow one another. Null roles and texts
    count as empty. Texts are only read for this, never moved: a conversation passes
    through its task as a stream of short codes.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    rows = turns.select(
        F.col("conv_id").alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.unhex(F.md5(text)).alias("content"),
        fault.alias("fault"),
    )
    equal = rows.groupBy("conv", "turn", "role", "content", "fault").agg(F.count("*").alias("copies"))
    seen = F.row_number().over(Window.partitionBy("conv", "role", "content").orderBy(F.asc_nulls_first("turn"))) > 1
    found = F.when((F.col("fault") != BLANK) & F.col("seen"), DUPLICATE).otherwise(F.col("fault"))
    coded = equal.withColumn("seen", seen).select(
        "conv", "turn", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), found.alias("fault"), "copies", "role", "content"
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[str] = []
        conv, numbers, least, last = None, 0, None, None

        def judged() -> tuple:
            codes = "".join(parts)
            initials, faults = codes[::2], codes[1::2]
            legal = sum(map(initials.count, MAY_FOLLOW))
            gaps = 0 if last is None else last - least + 1 - numbers
            return conv, gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), len(initials) - 1 - legal, *cheapest_edits(codes)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [batch.schema.field(0).type, *[pa.int64()] * len(COUNTS), pa.string()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", *COUNTS, "audit"])

        for batch in batches:
            done = []
            columns = (column.to_pylist() for column in batch.columns[:5])
            for of, turn, initial, fault, copies in zip(*columns, strict=True):
                if parts and of != conv:
                    done.append(judged())
                    parts, numbers, least, last = [], 0, None, None
                conv = of
                parts.append(initial + fault + (copies - 1) * (initial + (fault if fault == BLANK else DUPLICATE)))
                if turn is not None and turn != last:
                    numbers, least, last = numbers + 1, turn if least is None else least, turn
            if done:
                yield table(done)
        if parts:
            yield table([judged()])

    kind = rows.schema["conv"].dataType.simpleString()
    return _in_order(coded).mapInArrow(judge, f"conv_id {kind}, {' long, '.join(COUNTS)} long, audit string")


def repaired_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns that remain after the edits of :func:`judge_conversations`.

    Columns: ``conv_id``, ``place`` (from 0), ``edit`` (``K``, ``R`` or ``I``), ``role`` and ``text``.
    A conversation's turns lie in one partition in order, so a step that follows can
    read them as a stream. They never have to fit into memory together.
    """
    rows = turns.select(
        F.col("conv_id").alias("conv"),
        F.lit(None).cast("string").alias("audit"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    edits = judged.select(F.col("conv_id").alias("conv"), "audit")
    # The edits of a conversation travel as a row ahead of its turns.
    both = rows.unionByName(edits, allowMissingColumns=True).select(
        "conv", "audit", "turn", "role", "text", F.unhex(F.md5("text")).alias("content"), F.isnull("audit").alias("is_turn")
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last = "", 0, 0, ""
        for batch in batches:
            owner, places, made, roles, texts = [], [], [], [], []
            columns = (batch.column(name).to_pylist() for name in ("audit", "role", "text"))
            for i, (edits, role, text) in enumerate(zip(*columns, strict=True)):
                if edits is not None:
                    audit, at, place, last = edits, 0, 0, ""
                    own_edits = len(edits.rstrip("I"))
                    continue
                own = False
                while at < len(audit) and (not own or at >= own_edits):
                    edit, at = audit[at], at + 1
                    own |= edit != "I"
                    if edit == "D":
                        continue
                    roles.append(role if edit == "K" else ROLES["a" if last == "u" else "u"])
                    last = roles[-1][0]
                    owner.append(i)
                    places.append(place)
                    made.append(edit)
                    texts.append("" if edit == "I" else text)
                    place += 1
            arrays = [pa.array(places, pa.int64()), *(pa.array(column, pa.string()) for column in (made, roles, texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *arrays], names=["conv_id", "place", "edit", "role", "text"]
            )

    kind = rows.schema["conv"].dataType.simpleString()
    return _in_order(both, "is_turn").mapInArrow(apply, f"conv_id {kind}, place long, edit string, role string, text string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The verdict on every conversation, written once, and the repaired turns."""
    judged = stage(judge_conversations(turns), "judged-conversations")
    return judged, repaired_turns(turns, judged)
