"""Versioned report snapshots written from ``foreachBatch``.

Each micro-batch writes the complete current report into its own
``batch=<id>`` partition with dynamic partition overwrite. A batch that is
replayed after a failure rewrites exactly its own partition, so the sink is
idempotent; readers take the greatest batch. A running stream removes its own
older snapshots and keeps the last few, so that open readers can finish.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.lineage import materialize


KEPT_SNAPSHOTS = 3


def snapshot_writer(output_path: str, report: Callable[[DataFrame], DataFrame], keep: int = KEPT_SNAPSHOTS):
    """A ``foreachBatch`` function writing ``report(batch)`` as snapshot ``batch_id``.

    Of the snapshots that it wrote itself, the last ``keep`` stay; those of earlier runs are not touched.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        # The state snapshot is checkpointed first: reports read it several
        # times (self-joins included), and a stored copy gives every read the
        # same rows without re-running the stateful plan.
        state = materialize(batch)
        out = report(state).withColumn("batch", F.lit(batch_id).cast("long"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(output_path)
        )
        state.unpersist()
        written.append(batch_id)
        while len(written) > keep:
            _remove(batch.sparkSession, f"{output_path}/batch={written.pop(0)}")

    return write


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def latest_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The report as written by the most recent micro-batch."""
    snaps = spark.read.parquet(output_path)
    # The greatest batch as a scalar subquery: the scan reads that snapshot's partition only.
    last = snaps.select(F.max("batch")).scalar()
    return snaps.where(F.col("batch") == last).drop("batch")


def start_stream(partials: DataFrame, output_path: str, checkpoint_path: str,
                 report: Callable[[DataFrame], DataFrame], available_now: bool = True,
                 name: str | None = None):
    """Run a streaming aggregate in complete mode into versioned report snapshots.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running. The checkpoint makes a restart resume exactly
    after the last committed micro-batch.
    """
    writer = (
        partials.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(snapshot_writer(output_path, report))
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
