"""Intermediate tables that several jobs of one run read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyfold.session import configure, run_dir, ship_package

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    The copy is computed once however often it is read, has no lineage, and
    survives lost executors.  The shuffle files of the computation are deleted
    as soon as it is written, so the next one has their space.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


#: Bytes of a batch that goes to a Python worker.  A worker keeps the memory of its largest batch for later stages.
BATCH_BYTES = 8 << 20


def prepared(df: DataFrame) -> DataFrame:
    """``df`` itself, after its session has the settings and the package that Python workers need."""
    configure(df.sparkSession).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    ship_package(df.sparkSession)
    return df
