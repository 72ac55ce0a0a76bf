"""Session settings sized to the input.

Most jobs shuffle only partial aggregates, but a few move whole rows (the
line dedup of the ingest, exact distinct people, duplicate lines). Those need
enough shuffle partitions for each to fit in task memory at the largest
input. Adaptive execution then merges the small partitions of the aggregate
shuffles and splits skewed ones, so one generous starting count serves both.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024
# Bytes of scanned input per task, and shuffle bytes per partition after merging.
SPLIT_BYTES = 256 * MB
ADVISORY_BYTES = 256 * MB
# Input bytes per starting shuffle partition, and the bounds on that count.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 512 * MB
MIN_SHUFFLE_PARTITIONS_PER_CORE = 2
MAX_SHUFFLE_PARTITIONS = 60_000


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Spark settings for jobs reading ``input_bytes`` of Parquet on ``cores`` task slots."""
    wanted = -(-max(input_bytes, 1) // INPUT_BYTES_PER_SHUFFLE_PARTITION)
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(cores * MIN_SHUFFLE_PARTITIONS_PER_CORE, wanted))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
    }


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files under ``folder``, from the file system's own summary."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def apply_scale_settings(spark: SparkSession, folder: str) -> dict[str, str]:
    """Size the session's SQL settings to the tables in ``folder``; returns what was set."""
    settings = scale_settings(folder_bytes(spark, folder), spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
