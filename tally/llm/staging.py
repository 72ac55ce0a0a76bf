"""Intermediate tables in the shared folder of the cluster.

A staged table is written once as Parquet and read back: work that follows does
not repeat what led to it, survives lost executors, and plans its joins by the
table's true size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.lineage import checkpoint_dir, work_path

BROADCAST_BYTES = 32 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name not used before, under ``spark.checkpoint.dir``.

    Where that is unset, a local master gets a temporary folder; a cluster is refused.
    """
    if checkpoint_dir(spark) is None and spark.sparkContext.master.startswith("local["):
        return f"{tempfile.mkdtemp(prefix=f'tally-{name}-')}/table"
    return work_path(spark, name)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame that reads it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back(run: Callable) -> Callable:
    """``run``, a function for ``mapInArrow``, whose worker returns unused memory to the system when a task ends.

    Idle workers keep it otherwise, beside an executor that is busy with other work.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return task


def broadcast_if_small(table: DataFrame, row_bytes: Column | int, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``table``, marked for broadcast if its rows, of ``row_bytes`` each, fit into ``most_bytes``.

    Larger ones are left to shuffle joins, where adaptive execution splits skewed keys.
    Spark's own estimate goes by files, which for many small ones says too much.
    """
    size = table.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= most_bytes else table


def join_by_size(big: DataFrame, small: DataFrame, on: str, how: str, row_bytes: Column | int) -> DataFrame:
    """Join with a table that is computed once and broadcast only if it is small."""
    return big.join(broadcast_if_small(stage(small, "join-side"), row_bytes), on, how)
