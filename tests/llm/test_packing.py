"""Packed sequences: nothing lost, nothing too long, hardly any room left."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tally.llm import packing
from tally.llm.packing import assign_sequences, best_fit, exchange, joined_sequences, pack_documents
from tally.llm.vocabularies import vocabulary_path
from tests.llm.rows import documents, invented


def test_every_document_is_in_the_sequences_once(spark):
    path, capacity = vocabulary_path("word_bpe_49k.json"), 64
    tokenizer, rows = Tokenizer.from_file(path), invented()
    packed = packing.stage(pack_documents(documents(spark, rows), path, end_id=0, capacity=capacity), "packed")
    sequences = {row.sequence_id: bytes(row.ids) for row in joined_sequences(packed).collect()}
    texts, found = defaultdict(list), packed.collect()
    for row in sorted(found, key=lambda row: row.start):
        place = sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        assert place == bytes(row.ids) and row.start == capacity * row.piece
        texts[row.doc_id].append(place)
    expected = defaultdict(list)
    for row in rows:
        ids = np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        expected[row[0]] += [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
    assert {key: sorted(pieces) for key, pieces in texts.items()} == {key: sorted(pieces) for key, pieces in expected.items()}
    total = sum(row.length for row in found)
    assert sum(map(len, sequences.values())) == 4 * total and max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= total / capacity + 4  # few pieces are left to choose from


@pytest.mark.parametrize("group", [50, 100_000])
def test_groups_share_what_is_left_over(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    rng = random.Random(1)
    lengths = [rng.choice([rng.randint(1, 200), rng.randint(1, 2048)]) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "key long, length long")
    fills, at = defaultdict(int), defaultdict(list)
    for row in assign_sequences(pieces).collect():
        fills[row.sequence_id] += lengths[row.key]
        at[row.sequence_id].append((row.offset, lengths[row.key]))
    for places in at.values():
        assert [offset for offset, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
    assert sum(fills.values()) == sum(lengths) and max(fills.values()) <= 2048
    assert len(fills) <= 1.01 * sum(lengths) / 2048 + 1


def test_exchanges_only_improve_and_lose_nothing():
    rng = random.Random(2)
    for _ in range(30):
        lengths = [rng.randint(1, 100) for _ in range(rng.randint(1, 200))]
        start = best_fit(lengths, 100)
        before = sum(sum(sequence) ** 2 for sequence in start)
        after = exchange(start, 100)
        assert sorted(length for sequence in after for length in sequence) == sorted(lengths)
        assert max(map(sum, after)) <= 100 and sum(sum(sequence) ** 2 for sequence in after) >= before


def test_exchanges_empty_a_sequence():
    assert sorted(map(sorted, exchange([[6], [5, 1], [4, 2, 2]], 10))) == [[1, 2, 2, 5], [4, 6]]


def test_pieces_that_never_fit_together_and_none_at_all(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 10)
    pieces = spark.range(100).selectExpr("id AS key", "1100L AS length")
    assert assign_sequences(pieces).select("sequence_id").distinct().count() == 100
    assert assign_sequences(pieces.limit(0)).count() == 0
