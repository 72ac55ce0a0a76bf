"""Token-id files for training: one small compressed frame per document.

A folder holds

* ``dictionary-<hash>``: a zstandard dictionary trained on serialized id arrays,
  which lets even a short document compress well on its own;
* ``ids-*.bin``: the frames of documents in ascending id order, nothing between them;
* ``index``: a Parquet table with a row per document: file, offset and length of
  its frame, number of tokens, number of ids in all documents before it, and the
  hash of the dictionary it needs.

A reader fetches any document with one seek. Only files that the index names
count: a task that is repeated writes new files and leaves the old ones unused.
The folder may be local, or anything that ``pyarrow.fs`` opens by URI.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.staging import new_folder, stage
from tally.llm.vocabularies import VocabularyFile, vocabulary_path
from tally.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on about this many documents, on the first ids of each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_IDS = 4096
LEVEL = 3


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _ids_with_end(ids_of, text: str | None, end_id: int) -> bytes:
    return ids_of(text or "") + end_id.to_bytes(4, "little")


def train_dictionary(docs: DataFrame, file: VocabularyFile, end_id: int) -> bytes:
    """A dictionary from a bounded sample, the same for the same documents.

    Too few documents to train on give their ids themselves as the dictionary.
    """
    total = docs.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(total, 1))
    chosen = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).limit(2 * SAMPLE_DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = file.load().ids
        for batch in batches:
            ids = [_ids_with_end(ids_of, text.as_py(), end_id)[: 4 * SAMPLE_IDS] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    samples = sorted(bytes(row.ids) for row in chosen.mapInArrow(run, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int = END_OF_DOCUMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every document, append ``end_id`` and write the files described above to a new folder.

    Null ids come first; rows with the same id follow one another in the order of
    their frames. A null or empty text is its end id alone. Without documents the
    index is an empty table.
    """
    spark = docs.sparkSession
    file = VocabularyFile(spark, vocabulary)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = rows.schema["id"].dataType.simpleString()
    dictionary = train_dictionary(rows, file, end_id)
    dictionary_hash = hashlib.sha256(dictionary).hexdigest()
    system, path = _open_folder(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/dictionary-{dictionary_hash}") as out:
        out.write(dictionary)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = file.load().ids
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False)
        for batch in batches:
            ids = [_ids_with_end(ids_of, text.as_py(), end_id) for text in batch.column(1)]
            frames = pa.array(map(packer.compress, ids), pa.binary())
            n = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n, frames], names=["id", "n_tokens", "frame"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"ids-{shard:06d}-{uuid.uuid4().hex}.bin"
        out, offset, first = None, 0, 0
        for batch in batches:
            if out is None:
                out = _open_folder(folder)[0].open_output_stream(f"{path}/{name}")
            lengths = np.array([len(x.as_buffer()) for x in batch.column(2)], np.int64)
            n = batch.column(1).to_numpy()
            for frame in batch.column(2):
                out.write(frame.as_buffer())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([shard] * len(n), pa.int32()),
                    pa.array([name] * len(n)),
                    pa.array(offset + np.cumsum(lengths) - lengths),
                    pa.array(lengths),
                    batch.column(1),
                    pa.array(first + np.cumsum(n) - n),
                ],
                names=["id", "shard", "file", "offset", "length", "n_tokens", "first"],
            )
            offset, first = offset + int(lengths.sum()), first + int(n.sum())
        if out is not None:
            out.close()

    frames = stage(rows.mapInArrow(compress, f"id {key}, n_tokens long, frame binary"), "token-frames")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = frames.repartitionByRange(shards, "id", F.crc32("frame")).sortWithinPartitions("id", F.crc32("frame"), "frame")
    written = stage(
        ordered.mapInArrow(write, f"id {key}, shard int, file string, offset long, length long, n_tokens long, first long"),
        "token-shards",
    )
    # One row per file: few enough to add up in one task.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_starts = written.groupBy("shard").agg(F.sum("n_tokens").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before")
    )
    written.join(F.broadcast(shard_starts), "shard").select(
        F.col("id").alias(id_col),
        "file",
        "offset",
        "length",
        "n_tokens",
        (F.col("ids_before") + F.col("first")).alias("start"),
        F.lit(dictionary_hash).alias("dictionary"),
    ).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> DataFrame:
    """The index columns of a folder and ``ids``, read from the files frame by frame.

    ``documents``, if given, holds rows of the index: only their frames are read.
    """
    index = spark.read.parquet(f"{folder}/index") if documents is None else documents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        name = source = loaded = unpacker = None
        for batch in batches:
            ids = []
            columns = (batch.column(c).to_pylist() for c in ("file", "offset", "length", "dictionary"))
            for file, offset, length, wanted in zip(*columns, strict=True):
                if wanted != loaded:
                    with system.open_input_stream(f"{path}/dictionary-{wanted}") as stored:
                        dictionary = stored.read()
                    if hashlib.sha256(dictionary).hexdigest() != wanted:
                        raise ValueError(f"dictionary-{wanted} does not have the content it is named for")
                    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
                    loaded = wanted
                if file != name:
                    if source is not None:
                        source.close()
                    name, source = file, system.open_input_file(f"{path}/{file}")
                source.seek(offset)
                ids.append(unpacker.decompress(source.read(length)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "ids"])
        if source is not None:
            source.close()

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in index.schema)
    return index.mapInArrow(run, f"{fields}, ids binary")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents, then check them as read back: position, length and checksum of each."""
    out = new_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), out, vocabulary_path(WORD_VOCABULARY))
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
