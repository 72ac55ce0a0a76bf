"""Counts over the words and lines of a text, as Spark expressions.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. All counts read the whole text; a null text
counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def one_blank(text: Column) -> Column:
    """The text with each white space character as a blank, which splits faster than a pattern."""
    for character in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def word_characters(text: Column) -> Column:
    return F.char_length(F.replace(one_blank(text), F.lit(" "), F.lit(""))).cast("long")


def symbols(text: Column) -> Column:
    return F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def count_words(text: Column, window: int = WINDOW_WORDS) -> Column:
    """A struct of ``n_words`` and ``n_repeat_words``.

    The second counts the words inside a window of ``window`` consecutive words
    that occurs more than once in the text. Words and windows are compared by
    64-bit hashes; only a text that repeats a window is sorted to find where.
    """
    word_hashes = F.array_remove(F.transform(F.split(one_blank(text), " "), lambda word: F.xxhash64(word)), F.xxhash64(F.lit("")))

    def windows(words: Column) -> Column:
        starts = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def repeated(rows: Column) -> Column:
        found = F.filter(rows, lambda row, i: same(row, F.get(rows, i + 1)) | same(row, F.get(rows, i - 1)))
        return F.array_sort(F.transform(found, lambda row: row["i"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeats(found: Column) -> Column:
        by_hash = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(bind(bind(by_hash, repeated), covered))

    return bind(
        word_hashes,
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), bind(windows(words), repeats).cast("long").alias("n_repeat_words")
        ),
    )
