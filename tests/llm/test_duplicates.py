"""Exact, near and passage duplicates against brute force on small and stored documents."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tally.llm import set_join
from tally.llm.exact_dedup import deduplicate
from tally.llm.set_join import allocation, band_tops, near_duplicate_classes, signatures
from tally.llm.staging import new_folder
from tally.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from tests.llm.rows import documents, invented, same, stored

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def all_rows() -> list[tuple]:
    return invented() + [(i, text, None, None, None, None) for i, text in stored("documents", "doc_id + 1000, text")]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_exact_copies(spark):
    rows = all_rows()
    groups = defaultdict(list)
    for row in rows:
        groups[(row[1] or "").translate(LOWER)].append(row[0])
    expected = []
    for row in rows:
        text = (row[1] or "").translate(LOWER)
        keep = max((i for i in groups[text] if i is not None), default=None)
        expected.append((row[0], hashlib.sha256(text.encode()).hexdigest(), keep, len(groups[text]), row[0] == keep))
    index = new_folder(spark, "digest-index")
    for _ in range(2):  # the same documents again give the same answer
        found = deduplicate(documents(spark, rows), index).collect()
        same([(r.doc_id, bytes(r.digest).hex(), r.keep_id, r.group_size, r.kept) for r in found], expected)


def test_the_index_remembers_earlier_texts(spark):
    index = new_folder(spark, "digest-index")
    deduplicate(documents(spark, [(5, "Old text", None, None, None, None)]), index).collect()
    later = documents(spark, [(9, "old TEXT", None, None, None, None), (10, "new", None, None, None, None)])
    same(deduplicate(later, index).select("doc_id", "keep_id", "kept").collect(), [(9, 5, False), (10, 10, True)])


def linked_classes(rows: list[tuple]) -> list[tuple]:
    sets, holders = [], defaultdict(list)
    for n, row in enumerate(rows):
        found = [word.lower() for word in words(row[1])]
        sets.append({tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set())
        for shingle in sets[-1]:
            holders[shingle].append(n)
    parent = list(range(len(rows)))

    def root(n: int) -> int:
        while parent[n] != n:
            n = parent[n]
        return n

    for n, own in enumerate(sets):
        for other, common in Counter(m for shingle in own for m in holders[shingle] if m < n).items():
            if 100 * common >= 80 * (len(own) + len(sets[other]) - common):
                parent[root(n)] = root(other)
    least = defaultdict(list)
    for n, row in enumerate(rows):
        least[root(n)] += [row[0]] * (row[0] is not None)
    return [(row[0], len(sets[n]), min(least[root(n)], default=None) if sets[n] else row[0]) for n, row in enumerate(rows)]


def test_near_duplicate_classes(spark):
    rows = all_rows()
    same(near_duplicate_classes(documents(spark, rows)).collect(), linked_classes(rows))


def test_near_duplicates_of_all_sizes_and_distances(spark):
    """Short and long invented texts with few to many words changed, around the limit of similarity."""
    rng, rows = random.Random(5), []
    for n in [*range(1, 40), 80, 150, 300]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        for changes in (0, 0, 1, 1, 2, 3, n // 40, n // 25):
            text = list(base)
            for _ in range(changes):
                text[rng.choice((0, n - 1, rng.randrange(n)))] = f"x{rng.randrange(10**6)}"
            text += [f"y{k}" for k in range(rng.choice((0, 0, 1, n // 10)))]
            rows.append((len(rows), " ".join(text), None, None, None, None))
    same(near_duplicate_classes(documents(spark, rows)).collect(), linked_classes(rows))


def test_families_of_many_blocks(spark, monkeypatch):
    """Made-up texts that drift away from one another word by word, with a few larger steps between."""
    monkeypatch.setattr(set_join, "BLOCK_SETS", 4)
    rng, texts = random.Random(11), []
    for _ in range(2):
        text = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        for step in range(60):
            for k in range(6 if step % 14 == 13 else 1):
                text[(7 * step + 19 * k) % 120] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(text))
    rng.shuffle(texts)
    rows = [(i, text, None, None, None, None) for i, text in enumerate([*texts, texts[0], texts[1]])]
    expected = linked_classes(rows)
    assert 4 < len({row[2] for row in expected}) < 40
    same(near_duplicate_classes(documents(spark, rows)).collect(), expected)


def test_a_passage_that_many_texts_quote_does_not_make_them_a_family(spark):
    """Invented texts in pairs of near copies; all of them quote one long passage."""
    passage = [f"p{k}" for k in range(150)]
    texts = [" ".join([*(f"w{pair}-{k}" for k in range(400)), *passage, f"x{pair}-{copy}"]) for pair in range(30) for copy in (0, 1)]
    docs = documents(spark, [(i, text, None, None, None, None) for i, text in enumerate(texts)])
    sizes = [row["count"] for row in set_join.families(set_join.index_segments(docs)).groupBy("root").count().collect()]
    assert sizes == [2] * 30


def test_copies_of_one_text_meet_one_block_only(spark, monkeypatch):
    """The work on a large family of near copies grows with their number, not with that of their pairs."""
    monkeypatch.setattr(set_join, "BLOCK_SETS", 8)
    met = []
    compare = set_join._compare
    monkeypatch.setattr(set_join, "_compare", lambda meetings: met.append(meetings.count()) or compare(meetings))
    base = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join([*base[:-1], f"x{i}"]), None, None, None, None) for i in range(400)]
    assert {row.component_id for row in near_duplicate_classes(documents(spark, rows)).collect()} == {0}
    assert sum(met) < 3 * len(rows)


def test_small_sets_are_indexed_with_their_subsets_and_segments_outnumber_differences():
    tops = [int(top) for top in band_tops() if top < 10**6]
    assert any(allocation(top)[1] for top in tops) and not allocation(500)[1]
    for top in tops:
        segments, subsets = allocation(top)
        assert segments * (2 if subsets else 1) > top // 4


def test_similar_short_sets_find_each_other_without_help_from_others():
    """Pairs just at the limit of similarity, each as if alone in its table."""
    random = np.random.default_rng(7)
    for small, large in ((16, 20), (20, 25)):
        for _ in range(4000):
            items = random.integers(0, 1 << 63, large).astype(np.uint64)
            own, other = ({band: (needed, {*found.tolist()}) for band, needed, found in signatures(part)} for part in (items[:small], items))
            shared = {band: len(own[band][1] & other[band][1]) for band in own.keys() & other.keys()}
            assert any(n >= max(own[band][0], other[band][0]) for band, n in shared.items())


def test_similar_long_sets_find_each_other_with_few_signatures():
    """Pairs at the limit of similarity, around and beyond the size from which single shingles are indexed."""
    random = np.random.default_rng(3)
    for union in (*range(120, 170), 330, 700, 3000):
        common = -(-80 * union // 100)
        for extra in {0, (union - common) // 2, union - common}:
            items = random.integers(0, 1 << 63, union).astype(np.uint64) << np.uint64(1)
            pair = np.unique(items[: common + extra]), np.unique(np.concatenate([items[:common], items[common + extra :]]))
            own, other = ({band: (needed, {*found.tolist()}) for band, needed, found in signatures(part)} for part in pair)
            assert any(len(own[band][1] & other[band][1]) >= max(own[band][0], other[band][0]) for band in own.keys() & other.keys())
    assert sum(len(found) for _, _, found in signatures(np.unique(items))) < len(items) / 2


def test_a_large_index_is_sorted_in_more_tasks_than_shuffles_have(spark, monkeypatch):
    index = spark.range(1000).select(F.col("id").alias("signature"))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(set_join, "TASK_SHINGLES", 10)
    assert set_join.dealt(index, 10 * usual) is index
    tasks = set_join.dealt(index, 10 * usual + 1)
    assert tasks.rdd.getNumPartitions() == usual + 1
    ranked = tasks.withColumn("n", F.count("*").over(Window.partitionBy("signature")))
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_passages_of_earlier_documents_are_removed(spark):
    rows, first = all_rows(), {}
    last = float("inf")
    windows = []
    for row in rows:
        found = words(row[1])
        windows.append([tuple(found[k : k + WINDOW_WORDS]) for k in range(len(found) - WINDOW_WORDS + 1)])
        for window in windows[-1]:
            first[window] = min(first.get(window, last), last if row[0] is None else row[0])
    expected = []
    for row, own in zip(rows, windows, strict=True):
        gone = {k + i for k, w in enumerate(own) if first[w] < (last if row[0] is None else row[0]) for i in range(WINDOW_WORDS)}
        kept = [word for k, word in enumerate(words(row[1])) if k not in gone]
        expected.append((row[0], len(words(row[1])), len(gone), b" ".join(kept).decode()))
    found = remove_repeated_passages(documents(spark, rows)).collect()
    same([(r.doc_id, r.n_words, r.n_removed, r.kept) for r in found], expected)
    assert all(sum(span.n for span in r.removed) == r.n_removed for r in found)


def test_empty_table(spark):
    empty = documents(spark, [])
    assert deduplicate(empty, new_folder(spark, "digest-index")).count() == 0
    assert near_duplicate_classes(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
