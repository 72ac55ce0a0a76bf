"""Stations recognised under other spellings, against comparing all spellings with all. Names are made up for the tests."""

from __future__ import annotations

import random

from tally.operators.graph import connected_nodes
from tally.plans.crawl import Crawl
from tally.plans.station_identity import similar_by_pieces, similar_spellings, station_identity
from tests import stations_fixture as fx


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_pairs_equal_a_comparison_of_all_with_all(spark):
    rng = random.Random(6)
    texts = set()
    for _ in range(25):
        first = "".join(rng.choices("ab ", k=rng.choice([1, 5, 9, 10, 18, 20, 21, 30, 45, 60])))
        for _ in range(8):
            text = list(first)
            for _ in range(rng.randint(0, len(first) // 8 + 1)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randrange(2)] = rng.choice(["", "a", "b", "c"])
            texts.add("".join(text))
    rows = [(f"{numbers}:{text}", numbers, text) for text in sorted(texts) for numbers in ("", "12")]
    found = similar_spellings(spark.createDataFrame(rows, "spelling string, numbers string, text string")).collect()
    expected = {
        (a[0], b[0]) for a in rows for b in rows
        if a[0] < b[0] and a[1] == b[1] and 10 * distance(a[2], b[2]) <= max(len(a[2]), len(b[2]))
    }
    assert len(expected) > 50 and sorted(map(tuple, found)) == sorted(expected)
    # Numbers that many addresses share are compared by pieces of their texts, alone or beside others.
    table = spark.createDataFrame(rows + [("9:a", "9", "a"), ("9:b", "9", "b")], "spelling string, numbers string, text string")
    assert sorted(map(tuple, similar_by_pieces(table).collect())) == sorted(expected)
    assert sorted(map(tuple, similar_spellings(table, compared_whole=2).collect())) == sorted(expected)


def test_spellings_with_few_alike_numbers_are_not_cut_to_pieces(spark):
    table = spark.createDataFrame([("a", "1", "POSTO AZUL 1"), ("b", "1", "POSTO AZUL 1 A")], "spelling string, numbers string, text string")
    assert "Generate" not in similar_spellings(table)._jdf.queryExecution().executedPlan().toString()


def test_long_chains_are_connected(spark):
    nodes = spark.range(40).selectExpr("lpad(id, 3, '0') AS node")
    links = spark.range(39).where("id <> 20").selectExpr("lpad((id * 7) % 40, 3, '0') AS a", "lpad((id * 7 + 7) % 40, 3, '0') AS b")
    roots = {row.node: row.root for row in connected_nodes(nodes, links).collect()}
    second = {f"{i * 7 % 40:03d}" for i in range(21, 40)}
    assert roots == {node: min(second) if node in second else min(set(roots) - second) for node in roots}


def test_a_station_keeps_its_identity_under_other_spellings(spark):
    def listing(*stations):
        lines = "".join(f"<tr><td>{name}</td><td>{address}</td><td>GNV</td></tr>" for name, address in stations)
        return fx.page(f"<table class=res>{lines}</table>")

    state = fx.body(sEstado="11")
    pages = [
        (1, 1, fx.at(1), 200, state, listing(("Auto Posto São João Ltda", "Rua das Flores, 12"), ("Posto B", "Rua Azul, 7"))),
        (2, 3, fx.at(301), 200, state, listing(
            ("AUTO POSTO SAO JOAO LTDA.", "RUA DAS FLORES 12"), ("AUTO POSTO SAO JOAO LTDA", "RUA DA FLORES 12"), ("Posto B", "Rua Azul, 8"),
        )),
    ]
    runs, stored = fx.tables(spark)
    found = station_identity(Crawl(runs, spark.createDataFrame(pages, stored.schema))).collect()
    assert sorted(map(tuple, found)) == [
        ("AUTO POSTO SAO JOAO LTDA", "RUA DA FLORES 12", 1, 3, 2, 3), ("Posto B", "Rua Azul, 7", 1, 1, 1, 1), ("Posto B", "Rua Azul, 8", 3, 3, 1, 1),
    ]
    assert not station_identity(Crawl(runs, stored.limit(0))).collect()
