"""Coverage counts per city, ready for publication: small counts cannot be read or worked out.

Each state has a table of its cities and their total by the age bands and their total.
A hidden count can be worked out from the totals unless some of the hidden counts can
change together. Seen as a graph in which a hidden cell links its row with its column,
that is a closed walk through the cell: counts along it go up and down in turn. A
count of one cannot go down, so such a cell can be walked in one direction only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.dates import age_calendar, month_end
from tally.functions.values import BAND_LABELS, age_band
from tally.plans.membership import person_master
from tally.sources.tables import TableFolder

LEAST_SHOWN = 10
TOTAL = "TOTAL"

Cell = tuple[str, str]  # city and band


def _explore(start: str, arcs: dict[str, list[str]], seen: set[str]) -> list[str]:
    """Nodes first reached from ``start``, each after all that were reached through it."""
    seen.add(start)
    done, open_nodes = [], [(start, iter(arcs.get(start, ())))]
    while open_nodes:
        node, rest = open_nodes[-1]
        following = next((other for other in rest if other not in seen), None)
        if following is None:
            done.append(node)
            open_nodes.pop()
        else:
            seen.add(following)
            open_nodes.append((following, iter(arcs.get(following, ()))))
    return done


def _regions(links: list[tuple[str, str]]) -> dict[str, str]:
    """For every node the name of the set within which each node reaches every other along ``links``."""
    forward: dict[str, list[str]] = {}
    backward: dict[str, list[str]] = {}
    for a, b in links:
        forward.setdefault(a, []).append(b)
        backward.setdefault(b, []).append(a)
    seen: set[str] = set()
    order = [node for start in {**forward, **backward} if start not in seen for node in _explore(start, forward, seen)]
    seen = set()
    return {node: start for start in reversed(order) if start not in seen for node in _explore(start, backward, seen)}


def _only_links(links: list[tuple[str, str]]) -> set[tuple[str, str]]:
    """The links without which their two ends are no longer connected."""
    neighbours: dict[str, list[str]] = {}
    for a, b in links:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    number: dict[str, int] = {}
    lowest: dict[str, int] = {}
    only = set()
    for root in neighbours:
        if root in number:
            continue
        number[root] = lowest[root] = len(number)
        walk = [(root, None, iter(neighbours[root]))]
        while walk:
            node, parent, rest = walk[-1]
            for other in rest:
                if other == parent:
                    continue
                if other in number:
                    lowest[node] = min(lowest[node], number[other])
                    continue
                number[other] = lowest[other] = len(number)
                walk.append((other, node, iter(neighbours[other])))
                break
            else:
                walk.pop()
                if parent is not None:
                    lowest[parent] = min(lowest[parent], lowest[node])
                    if lowest[node] > number[parent]:
                        only |= {(parent, node), (node, parent)}
    return only


def deducible(hidden: dict[Cell, int]) -> set[Cell]:
    """The hidden cells whose counts follow from the shown ones, given that none of them is zero."""
    links, ends = [], {}
    for (city, band), persons in hidden.items():
        row, column = f"row {city}", f"column {band}"
        ends[city, band] = row, column
        # A total moves against the counts it adds up.
        up, down = ((row, column), (column, row)) if (city == TOTAL) == (band == TOTAL) else ((column, row), (row, column))
        links.append(up)
        if persons > 1:
            links.append(down)
    region = _regions(links)
    inside = [(row, column) for row, column in ends.values() if region[row] == region[column]]
    only = _only_links(inside)
    return {cell for cell, (row, column) in ends.items() if region[row] != region[column] or (row, column) in only}


def hide_counts(persons: dict[Cell, int], least: int = LEAST_SHOWN) -> set[Cell]:
    """The cells of one table, totals included, to hide.

    Counts from one to below ``least`` are hidden, and of the others as few as are needed in the
    sense that none of them could be shown. Large ones are shown first.
    """
    small = {cell: n for cell, n in persons.items() if 0 < n < least}
    if not small:
        return set()
    # With everything hidden nothing can be worked out: a cell, its two totals and the grand total can grow together.
    others = {cell: n for cell, n in persons.items() if n >= least}
    hidden = small | others
    parts = [sorted(others, key=lambda cell: (-others[cell], cell))]
    while parts:
        part = parts.pop()
        shown = set(part)
        fewer = {cell: n for cell, n in hidden.items() if cell not in shown}
        if deducible(fewer).isdisjoint(small):
            hidden = fewer
        elif len(part) > 1:
            half = len(part) // 2
            parts += [part[half:], part[:half]]
    return set(hidden)


def publishable_coverage(
    beneficiaries: DataFrame, state_regions: DataFrame, municipalities: DataFrame, least: int = LEAST_SHOWN
) -> DataFrame:
    """Active people per city and age band with totals, ``persons`` null where hidden.

    People are counted in parallel; what remains to be judged in one piece is the table
    of a state, which has six cells for each of its cities.
    """
    latest = beneficiaries.select(F.max("ref_month")).scalar()
    people = person_master(beneficiaries, state_regions, municipalities).where("active AND birth_date IS NOT NULL")
    aged = people.withColumn("latest", latest).select(
        "CD_MUNICIPIO", age_band(age_calendar("birth_date", month_end("latest"))).alias("FAIXA_ETARIA")
    )
    counts = aged.where("CD_MUNICIPIO IS NOT NULL").groupBy("CD_MUNICIPIO", "FAIXA_ETARIA").agg(F.count("*").alias("persons"))
    cities = municipalities.select("SG_UF", "CD_MUNICIPIO").distinct()
    cells = cities.withColumn("FAIXA_ETARIA", F.explode(F.array(*map(F.lit, BAND_LABELS))))
    filled = cells.join(counts, ["CD_MUNICIPIO", "FAIXA_ETARIA"], "left").fillna(0, ["persons"])

    def publish(table: pd.DataFrame) -> pd.DataFrame:
        cities, bands = [*table["CD_MUNICIPIO"].unique(), TOTAL], [*BAND_LABELS, TOTAL]
        persons = {(city, band): 0 for city in cities for band in bands}
        for city, band, n in zip(table["CD_MUNICIPIO"], table["FAIXA_ETARIA"], table["persons"], strict=True):
            for cell in ((city, band), (city, TOTAL), (TOTAL, band), (TOTAL, TOTAL)):
                persons[cell] += int(n)
        hidden = hide_counts(persons, least)
        rows = [(table["SG_UF"].iloc[0], *cell, None if cell in hidden else n) for cell, n in persons.items()]
        return pd.DataFrame(rows, columns=["SG_UF", "CD_MUNICIPIO", "FAIXA_ETARIA", "persons"]).astype({"persons": "Int64"})

    return filled.groupBy("SG_UF").applyInPandas(
        publish, "SG_UF string, CD_MUNICIPIO string, FAIXA_ETARIA string, persons long"
    )


def publishable_coverage_job(spark, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return publishable_coverage(t.beneficiaries, t.state_regions, t.municipalities)
