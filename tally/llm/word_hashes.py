"""64-bit hashes of a text's words, for the operators that compare runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED_WORDS = 250_000


class WordHashes(dict):
    """Hash by word, worked out when a word first comes up.

    A word is a run of bytes other than blank, tab, line feed, vertical tab, form
    feed and carriage return, which is what ``bytes.split`` gives.
    """

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole result; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
