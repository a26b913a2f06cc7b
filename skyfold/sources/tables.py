"""Read the stored tables against their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from skyfold import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of stored tables (one Parquet file each)."""
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema.

    Only the columns a query uses are read and its filters reach the Parquet
    scan, since the plan stays declarative from here on.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a Parquet table written by one of the jobs."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow scan over every core before CPU-heavy row work.

    A table stored as a few large row groups scans as fewer tasks than the
    cluster has cores; only then are its rows dealt round-robin to
    ``defaultParallelism`` tasks.  A scan already as wide as the cluster is
    left alone, so at scale no shuffle is added.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        scanned = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the plan as it is
        return df
    if scanned >= cores:
        return df
    return df.repartition(cores)


def read_records(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load accumulated records of table ``name`` from ``path`` (Parquet, JSON lines or CSV).

    The declared schema is always applied, so nothing is inferred; JSON and
    CSV rows that do not fit it become nulls in the offending fields, as in
    Spark's permissive mode.
    """
    reader = spark.read.schema(schemas.TABLES[name])
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    raise ValueError(f"unsupported format {fmt!r}")
