"""Finding stretches in which a text repeats itself word for word with a fixed period.

Words that equal the word ``lag`` places earlier form diagonals in the table of all
pairs of places, and a run is a diagonal at least as long as its lag. The search
follows the diagonals through the text, but only where one can become a run: such
a diagonal covers a whole block of some 2, 4, 8, ... words, so those blocks are
looked up among their own earlier occurrences. A block found at a lag continues the
match at that lag, any other lag ends there, and what ended long enough is a run.
Unrelated occurrences of frequent words thus cost nothing, and a text takes time in
proportion to its length, times the logarithm of its longest possible period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.word_hashes import WordHashes, scramble

LEAST_WORDS = 12
# Documents are searched together up to this many words; longer ones alone.
WORDS_AT_ONCE = 1 << 17
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())]))


def _live_diagonals(blocks: np.ndarray, width: int, lags: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lag, first and last block of every unbroken series of blocks found at one lag.

    ``blocks`` names the ``width`` words from each place; every ``width``-th is looked up.
    """
    own = blocks[::width]
    # Row k holds the names found at the lags before block k, the longest lag first.
    padded = np.concatenate([np.zeros(lags[-1], np.uint64), blocks])
    earlier = np.lib.stride_tricks.as_strided(
        padded, (len(own), len(lags)), (width * padded.itemsize, padded.itemsize), writeable=False
    )
    place, column = np.nonzero(earlier == own[:, None])
    cells = np.sort((lags[-1] - column) * len(own) + place)
    first = cells[np.diff(cells, prepend=-1) != 1]
    last = cells[np.diff(cells, append=-1) != 1]
    # A series never goes on at the next lag: block 0 has nothing before it.
    return first // len(own), first % len(own), last % len(own)


def periodic_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and least period of every run among ``words``, by start and period.

    ``longest`` is the length of the longest text among them; texts are kept apart by
    a value that occurs once.
    """
    levels = [words]  # levels[i] names the 2**i words from each place
    found = []
    width, lags = 2, range(1, 8)
    while lags[0] <= longest // 2:
        half = levels[-1]
        levels.append(scramble(half[: -(width // 2)] * MIX + half[width // 2 :]))
        lag, first, last = _live_diagonals(levels[-1], width, lags)
        if len(lag):
            start, end = first * width, (last + 1) * width
            for level in range(len(levels) - 2, -1, -1):
                step, names = 1 << level, levels[level]
                after = np.minimum(end, len(names) - 1)
                end = end + step * ((end < len(names)) & (names[after] == names[after - lag]))
                before = start - step
                back = np.maximum(before, lag)
                start = np.where((before >= lag) & (names[back] == names[back - lag]), before, start)
            enough = end - start >= np.maximum(LEAST_WORDS - lag, lag)
            found.append(np.stack([start - lag, end - start + lag, lag])[:, enough])
        width, lags = 2 * width, range(4 * width, 8 * width)
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    # Multiples of a period give the same stretch once more.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    least = np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)][: len(start)]
    start, length, period = start[least], length[least], period[least]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _search(texts: list[list[bytes]], hashes: WordHashes) -> tuple[pa.Array, list[str]]:
    """Runs of each text and what remains of it without repetitions."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    starts = ends - [len(text) + 1 for text in texts]
    words = np.empty(ends[-1], np.uint64)
    for text, first, end in zip(texts, starts, ends, strict=True):
        words[first : end - 1] = hashes.of(text)
    words[ends - 1] = scramble(np.arange(1, len(texts) + 1, dtype=np.uint64))
    start, length, period = periodic_runs(words, max(map(len, texts)))
    owner = np.searchsorted(ends, start, "right")
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = np.cumsum(repeated) == 0
    remaining = []
    n = np.bincount(owner, minlength=len(texts))
    for text, first, runs in zip(texts, starts, n, strict=True):
        if runs:
            text = [text[i] for i in np.flatnonzero(kept[first : first + len(text)])]
        remaining.append(b" ".join(text).decode())
    fields = [pa.array(column.astype(np.int32)) for column in (start - starts[owner], length, period)]
    offsets = pa.array(np.r_[0, np.cumsum(n)].astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(RUNS.value_type))), remaining


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of at least 12 words and twice its period in which words a
    period apart are equal, as long as it can be, with its least period. ``runs`` lists
    start (from 0), length and period in words, by start and period. ``collapsed`` has
    the words, one blank apart, without any that repeats an earlier period of a run.
    Null and empty texts have no words and no runs; repeated rows and ids are judged
    row by row. Memory grows with the longest text, by about 200 bytes a word.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def found(first: int, texts: list[list[bytes]]) -> pa.RecordBatch:
            runs, remaining = _search(texts, hashes)
            n = pa.array([len(text) for text in texts], pa.int64())
            ids = batch.column(0).slice(first, len(texts))
            return pa.RecordBatch.from_arrays([ids, n, runs, pa.array(remaining, pa.string())], names=["id", "n_words", "runs", "collapsed"])

        for batch in batches:
            first, texts, size = 0, [], 0
            for i, value in enumerate(batch.column(1)):
                words = (value.as_py() or "").encode().split()
                if texts and size + len(words) > WORDS_AT_ONCE:
                    yield found(first, texts)
                    first, texts, size = i, [], 0
                texts.append(words)
                size += len(words)
            if texts:
                yield found(first, texts)

    kind = rows.schema[0].dataType.simpleString()
    result = rows.mapInArrow(
        run, f"id {kind}, n_words long, runs array<struct<start: int, length: int, period: int>>, collapsed string"
    )
    return result.withColumnRenamed("id", id_col)
