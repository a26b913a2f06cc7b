"""The hour-of-day profile kept current while the monitor log grows.

The aggregate is the batch profile's (exact decimal sums and counts per UTC
hour), run on a stream in complete mode: the state is one row per hour, no
watermark is needed, and readings stored hours late still count in their
hour.  After every micro-batch the complete profile is written as its own
folder, so readers always see a whole profile.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyfold import schemas
from skyfold.operators.monitor import hourly_profile
from skyfold.session import configure, run_dir
from skyfold.streaming.common import (fresh_stream_settings, latest_batch, run_until_done, session_settings,
                                      stored_table_stream, write_batch)

PROFILE_SCHEMA = T.StructType([
    T.StructField("hour", T.IntegerType()), T.StructField("temp_mean", T.DoubleType()),
    T.StructField("humidity_mean", T.DoubleType()), T.StructField("wind_mean", T.DoubleType()),
    T.StructField("readings", T.LongType())])


def start_hourly_profile(readings: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str | None = None):
    """Start the live profile over a stream of monitor-log rows; returns the streaming query."""
    profile = hourly_profile(readings)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.coalesce(1), out_dir, batch_id)

    writer = (profile.writeStream.outputMode("complete").foreachBatch(each_batch)
                     .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """The profile written after the latest micro-batch."""
    return latest_batch(spark, out_dir, PROFILE_SCHEMA).orderBy("hour")


def hourly_profile_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the live profile over the monitor log until caught up; return the current profile."""
    configure(spark)
    root = run_dir(spark, "hourly_profile_stream")
    out, checkpoint = posixpath.join(root, "profile"), posixpath.join(root, "checkpoint")
    stream = stored_table_stream(spark, base_dir, "readings", schemas.READINGS)
    with session_settings(spark, fresh_stream_settings(spark)):
        query = start_hourly_profile(stream, out, checkpoint)
    run_until_done(query)
    return current_profile(spark, out)
