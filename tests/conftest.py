from __future__ import annotations

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tests.helpers import scratch_dir


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", SparkConf().get("spark.checkpoint.dir") or scratch_dir() + "/checkpoints")
        .config("spark.sql.warehouse.dir", scratch_dir() + "/warehouse")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
