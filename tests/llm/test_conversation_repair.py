"""Repairs of conversations against a shortest-path search over all edits. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from tally.llm.conversation_repair import COUNTS, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit string, place int"


def may_follow(last: str, initial: str) -> bool:
    return last + initial in ("s", "u", "su", "ua", "au")


def slow_repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Least (cost, audit) and the turns it gives, for turns of role, text and fault."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, made = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(made)
        given = [role for role in ("user", "assistant") if may_follow(last, role[0])]
        for role in given:
            heapq.heappush(heap, (cost + 3, audit + "I", at, role[0], (*made, (role, ""))))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, made))
        if fault in ("blank", "duplicate"):
            continue
        extra = 3 if fault == "truncated" else 0
        if role and may_follow(last, role[0]):
            heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*made, (role, text))))
        for other in given:
            heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, other[0], (*made, (other, text))))


def judged(rows: list[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """The expected verdict and turns for the rows of one conversation."""
    rows = [(turn, role or "", text or "") for _, turn, role, text, *_ in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.md5(row[2].encode()).digest()))
    seen, turns = set(), []
    for _, role, text in rows:
        fault = "truncated" if text.strip(" \t\n\v\f\r")[-1:] not in (*".!?",) else ""
        fault = "blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else fault
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(turn[2] == fault for turn in turns) for fault in ("blank", "duplicate", "truncated")]
    illegal = sum(left[0][:1] + right[0][:1] not in ("su", "ua", "au") for left, right in zip(turns, turns[1:]))
    cost, audit, made = slow_repair(turns)
    return (gaps, *faults, illegal, cost, audit), made


def test_verdicts_and_turns_equal_the_slow_search(spark):
    rng = random.Random(4)
    texts = ["Hello.", "What is it?", "It is a", "Yes!  \n", "", " \t", None, "No. And", "Well ", "One.", "Two.", "Three."]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    conversations = {}
    for conv in range(250):
        turns = [
            (conv or None, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts), "x", 1) for _ in range(rng.randint(1, 12))
        ]
        conversations[conv or None] = turns + turns[:1] * rng.randrange(3)
    rows = [row for turns in conversations.values() for row in turns]
    rng.shuffle(rows)
    verdicts, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {row.conv_id: tuple(row[name] for name in (*COUNTS, "audit")) for row in verdicts.collect()}
    made = {}
    for row in sorted(turns.collect(), key=lambda row: row.place):
        made.setdefault(row.conv_id, []).append((row.role, row.text))
    assert len(found) == len(conversations)
    for conv, own in conversations.items():
        verdict, repaired = judged(own)
        assert (found[conv], made.get(conv, [])) == (verdict, repaired), own


def test_a_very_long_conversation(spark):
    rows = spark.range(60_000).selectExpr(
        "7L AS conv_id", "CAST(id AS int) AS turn", "IF(id % 2 = 0 OR id = 31, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text"
    )
    verdicts, turns = repair_conversations(rows)
    [verdict] = verdicts.collect()
    assert (verdict.cost, verdict.illegal, verdict.audit) == (3, 2, "K" * 31 + "R" + "K" * 59_968)
    assert turns.where("edit = 'R'").collect()[0].role == "assistant" and turns.count() == 60_000


def test_insertions_wherever_they_are_cheapest():
    assert cheapest_edits("a-") == (3, "IK")
    assert cheapest_edits("s-u-") == (3, "KKI")
    assert cheapest_edits("sd") == (4, "D")
    assert cheapest_edits("s-") == (4, "D")


def test_an_empty_table_gives_no_rows(spark):
    verdicts, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert verdicts.count() == 0 and turns.count() == 0
