"""Token ids, counts and files against the libraries on whole texts."""

from __future__ import annotations

import base64

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tally.llm.bpe import decode, encode
from tally.llm.staging import new_folder
from tally.llm.token_counts import count_tokens, read_cache
from tally.llm.token_files import read_token_files, write_token_files
from tally.llm.vocabularies import SPLIT_PATTERN, vocabulary_path
from tests.llm.rows import documents, invented, same, stored


def rank_encoding() -> tiktoken.Encoding:
    with open(vocabulary_path("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def all_rows() -> list[tuple]:
    return invented() + [(i, text, None, None, None, None) for i, text in stored("documents", "doc_id + 1000, text")]


def test_bytes_come_back_and_ids_equal_the_library(spark):
    rows, encoding = all_rows(), rank_encoding()
    vocabulary = vocabulary_path("byte_bpe_50k.tiktoken")
    found = decode(encode(documents(spark, rows), vocabulary), vocabulary).collect()
    expected = [(row[0], packed(encoding.encode_ordinary(row[1] or "")), (row[1] or "").encode()) for row in rows]
    same([(r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found], expected)


def test_counts_equal_the_library_and_are_not_made_twice(spark):
    rows, vocabulary = all_rows(), vocabulary_path("byte_bpe_50k.json")
    cache, tokenizer = new_folder(spark, "cache"), Tokenizer.from_file(vocabulary)
    expected = [
        (row[0], len((row[1] or "").encode()), len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids)) for row in rows
    ]
    same(count_tokens(documents(spark, rows), vocabulary, cache).collect(), expected)
    stored_counts = read_cache(spark, cache).count()
    assert stored_counts == len({row[1] or "" for row in rows})
    same(count_tokens(documents(spark, rows), vocabulary, cache).collect(), expected)
    assert read_cache(spark, cache).count() == stored_counts


def test_sentencepiece_files_are_read_by_their_own_library(spark):
    import sentencepiece

    path = vocabulary_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = count_tokens(documents(spark), path, new_folder(spark, "cache")).collect()
    same([(r.doc_id, r.n_tokens) for r in found], [(row[0], len(model.encode(row[1] or ""))) for row in invented()])


def test_token_files_hold_all_ids_in_order(spark):
    rows, vocabulary = all_rows(), vocabulary_path("word_bpe_49k.json")
    folder, tokenizer = new_folder(spark, "token-files"), Tokenizer.from_file(vocabulary)
    write_token_files(documents(spark, rows), folder, vocabulary)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda row: row.start)
    ids = {(row[0], packed([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1])) for row in rows}
    assert len(found) == len(rows) and {(r.doc_id, bytes(r.ids)) for r in found} == ids
    assert [r.doc_id for r in found] == sorted((row[0] for row in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    one = spark.read.parquet(f"{folder}/index").where("doc_id = 1005")
    assert bytes(read_token_files(spark, folder, one).first().ids) in {ids for i, ids in ids if i == 1005}


@pytest.mark.parametrize("file", ["byte_bpe_50k.tiktoken"])
def test_empty_table(spark, file):
    empty = documents(spark, [])
    assert encode(empty, vocabulary_path(file)).count() == 0
    assert count_tokens(empty, vocabulary_path("byte_bpe_50k.json"), new_folder(spark, "cache")).count() == 0
    folder = new_folder(spark, "token-files")
    write_token_files(empty, folder, vocabulary_path("word_bpe_49k.json"))
    assert read_token_files(spark, folder).count() == 0
