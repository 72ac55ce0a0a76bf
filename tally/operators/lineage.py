"""Cutting lineage and sharing intermediate results.

Intermediates that several reports reuse, or that loops build up step by step,
are materialised with ``DataFrame.checkpoint`` into the folder the cluster
names in ``spark.checkpoint.dir``. Checkpoint files are reliable storage, so a
lost executor does not force recomputation from the source tables. Without a
configured folder the plan is persisted instead (recomputable from lineage).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        sc = spark.sparkContext
        # DataFrame.checkpoint writes to the context's folder, which a setting
        # made after the context started does not update.
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for tables a job writes."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    return f"{base.rstrip('/')}/tally-{name}-{uuid.uuid4().hex}"
