"""Hidden counts against a search through all tables that agree with what is shown."""

from __future__ import annotations

import itertools
import random
import time

from tally.functions.values import BAND_LABELS
from tally.plans.publication import TOTAL, deducible, hide_counts, publishable_coverage_job
from tests.helpers import data_dir


def with_totals(inner: dict) -> dict:
    cells = dict(inner)
    for (city, band), n in inner.items():
        for cell in ((city, TOTAL), (TOTAL, band), (TOTAL, TOTAL)):
            cells[cell] = cells.get(cell, 0) + n
    return cells


def slow_deducible(table: dict, hidden: set, most: int) -> set:
    """Hidden cells that have one value in all tables with inner counts up to ``most``."""
    inner = [cell for cell in table if TOTAL not in cell]
    values: dict = {cell: set() for cell in hidden}
    choices = [range(1, most + 1) if cell in hidden else [table[cell]] for cell in inner]
    for counts in itertools.product(*choices):
        other = with_totals(dict(zip(inner, counts, strict=True)))
        if all(other[cell] == table[cell] for cell in table if cell not in hidden):
            for cell in hidden:
                values[cell].add(other[cell])
    return {cell for cell, found in values.items() if len(found) == 1}


def test_what_can_be_worked_out_and_that_nothing_is_hidden_needlessly():
    rng = random.Random(3)
    for _ in range(10):
        inner = {(city, band): rng.choice([0, 1, 1, 2, 3, 4]) for city in "ab" for band in "xyz"}
        table = with_totals(inner)
        some = {cell for cell, n in table.items() if n and rng.random() < 0.7}
        assert deducible({cell: table[cell] for cell in some}) == slow_deducible(table, some, 7), (table, some)
        hidden = hide_counts(table, 3)
        small = {cell for cell, n in table.items() if 0 < n < 3}
        assert small <= hidden and all(table[cell] for cell in hidden)
        assert not slow_deducible(table, hidden, 7)
        for cell in hidden - small:
            assert slow_deducible(table, hidden - {cell}, 7) & small


def test_large_tables_are_judged_in_time():
    rng = random.Random(5)
    table = with_totals({(str(city), band): int(rng.paretovariate(0.7)) * 4 for city in range(700) for band in BAND_LABELS})
    started = time.process_time()
    hidden = hide_counts(table)
    assert not deducible({cell: table[cell] for cell in hidden}) and time.process_time() - started < 120


def test_published_tables_add_up(spark):
    rows = publishable_coverage_job(spark, data_dir("sf0.001")).collect()
    cells = {(r.SG_UF, r.CD_MUNICIPIO, r.FAIXA_ETARIA): r.persons for r in rows}
    assert len(cells) == len(rows) and all(n is None or n == 0 or n >= 10 for n in cells.values())
    for (state, city, band), n in cells.items():
        row = [cells[state, city, b] for b in BAND_LABELS]
        if band == TOTAL and None not in (n, *row):
            assert n == sum(row)
