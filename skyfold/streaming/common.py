"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import posixpath
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply ``settings`` to the session for the duration of the block, then restore them.

    A streaming query keeps the settings it was started with, so starting it
    inside the block scopes them to that query.
    """
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def dedup_state_settings(spark: SparkSession) -> dict[str, str]:
    """RocksDB for deduplication state (on local disk, checkpointed) unless a store is configured.

    Deduplication keys grow with the data, so they must not live on the JVM heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        return {key: ROCKSDB}
    return {}


def fresh_stream_settings(spark: SparkSession) -> dict[str, str]:
    """State partitions for a stream started on a new checkpoint: one per core of the cluster.

    The count is fixed in the checkpoint at the first start; the session's
    shuffle-partition setting is sized for batch shuffles, not for state.
    """
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:  # Spark Connect: keep the session's setting
        return {}
    return {"spark.sql.shuffle.partitions": str(max(1, cores))}


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files appended to ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stored_table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A stream of stored table ``name``, which is one Parquet file or a folder that files are appended to."""
    path = table_path(base_dir, name)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop).isDirectory():
        return table_stream(spark, path, schema)
    return table_stream(spark, base_dir, schema, f"{name}.parquet")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch under ``root/batch=<id>``, replacing an earlier try of the same batch."""
    df.write.mode("overwrite").parquet(posixpath.join(root, f"batch={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every micro-batch written under ``root`` (an empty frame when none was)."""
    try:
        df = spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # no batch was written
    return df.select(*[f.name for f in schema.fields])


def run_until_done(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the highest batch folder under ``root``."""
    df = spark.read.parquet(root)
    top = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == F.lit(top)).select(*[f.name for f in schema.fields])
