"""Intermediate tables and the disk space they take."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from skyfold.llm.storage import stored


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "/shuffle_" in f}


def test_shuffle_files_go_once_a_table_is_written(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, value = shuffle_files(spark), spark.conf.get(setting, None)
    table = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("n")).agg(F.sum("id").alias("total")), "sums")
    until = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(setting, None) == value
    assert table.count() == 100
