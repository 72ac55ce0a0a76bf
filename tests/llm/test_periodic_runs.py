"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import random

from tally.llm.periodic_runs import find_periodic_runs
from tests.llm.rows import documents, invented, same


def slow_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    periods: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - i + period >= max(12, 2 * period):
                periods.setdefault((i - period, end - i + period), period)
            i = max(end, i + 1)
    return sorted(((start, length, period) for (start, length), period in periods.items()), key=lambda run: (run[0], run[2]))


def expected(key, text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = slow_runs(words)
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return key, len(words), runs, b" ".join(word for i, word in enumerate(words) if i not in repeated).decode()


def found(docs) -> list[tuple]:
    return [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect()]


def repeating(rng: random.Random) -> str:
    """Few different words, a tail that repeats some of them, and something after it."""
    n, kinds = rng.choice([1, 11, 12, 13, 40, 150]), rng.choice([1, 2, 3, 30])
    words = [str(rng.randrange(kinds)) for _ in range(n)]
    first = rng.randrange(n)
    period = rng.randint(1, max(1, (n - first) // 2))
    for i in range(first, n):
        words[i] = words[first + (i - first) % period]
    return " ".join(words + [str(rng.randrange(kinds)) for _ in range(rng.randrange(20))])


def test_runs_equal_the_slow_search(spark):
    rng = random.Random(7)
    rows = [row for row in invented() if len(row[1] or "") < 5000] + [(i, repeating(rng), None, None, "x", 1) for i in range(300)]
    same(found(documents(spark, rows)), [expected(row[0], row[1]) for row in rows])


def test_long_texts_that_only_repeat_themselves(spark):
    once, pair = "spam " * 300_000, ("a b " * 40_000 + "c ") * 2
    rows = [(1, once, None, None, "x", 1), (2, pair, None, None, "x", 1)]
    by_id = {row[0]: row[1:] for row in found(documents(spark, rows))}
    assert by_id[1] == (300_000, [(0, 300_000, 1)], "spam")
    assert by_id[2] == (160_002, [(0, 80_000, 2), (0, 160_002, 80_001), (80_001, 80_000, 2)], "a b c")


def test_an_empty_table_gives_no_rows(spark):
    assert found(documents(spark, []).limit(0)) == []
