"""Small invented documents for the tests, odd ones included."""

from __future__ import annotations

import random

import duckdb

from tests.helpers import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, key int"


def invented(seed: int = 3) -> list[tuple]:
    """Texts with copies, near copies, shared passages, ties, nulls and repeated rows.

    ``n_tokens`` and ``key`` are extra columns whose names the operators use themselves.
    """
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgilmnorstu", k=rng.randint(2, 7))) for _ in range(300)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage = prose(70)
    texts: list[str | None] = [None, "", " \n\t ", "One", "one", "a b c d", "A b c d", "Zürich, naïve café.  \n\n x\t\ny "]
    for n in (5, 6, 12, 49, 50, 51, 120, 400, 9000):
        words = prose(n)
        edited = list(words)
        edited[n // 2] = "changed"
        texts += [" ".join(words), " ".join(words).upper(), " ".join(edited), " ".join(words + passage + prose(20))]
    texts += [" ".join(passage)] * 3 + ["spam " * 500, "spam " * 700, "it's <|endoftext|>  don't <|ENDOFTEXT|>", "日本語のテキスト　です"]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, "x", 1) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[5], rows[5], (None, "no id " * 30, "en", "s1", "x", 1), (rows[7][0], "same id, other text", "en", "s1", "x", 1)]


def documents(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(invented() if rows is None else rows, SCHEMA).repartition(3)


def stored(table: str, columns: str, scale: str = "sf0.001") -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM '{data_dir(scale)}/{table}.parquet'").fetchall()


def same(found, expected) -> None:
    """Compare rows in any order."""
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, map(tuple, expected)))
