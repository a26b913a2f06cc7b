"""Storm warnings from falling pressure, kept right while responses land in any order.

Every micro-batch stores its observations by date and then works out again
the alerts of the days they touch, from all observations stored so far.  Its
folder holds those alerts and the list of (location, day) that they replace,
so a response that lands days late adds, changes or withdraws alerts.  A
batch that is run again after a failure overwrites its own folders.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.functions.clock import utc_date
from skyfold.operators import series
from skyfold.session import configure, run_dir
from skyfold.sources import payloads as PL
from skyfold.streaming.common import fresh_stream_settings, run_until_done, session_settings, stored_table_stream

_OBSERVED = "location_id long, response_id long, observed_at timestamp, pressure double, batch long, day date"
_ALERTS = ("location_id long, day date, alerts array<struct<observed_at: timestamp, pressure: double, peak_pressure: double, "
           "peak_at: timestamp, fall: double>>, batch long")


def _store_batch(parsed: DataFrame, batch_id: int, root: str) -> None:
    spark = parsed.sparkSession
    seen, alerts = posixpath.join(root, "observations"), posixpath.join(root, "alerts")
    new = parsed.where(F.col("reason").isNull() & F.col("pressure").isNotNull() & F.col("observed_at").isNotNull())
    (new.select("location_id", "response_id", "observed_at", "pressure", utc_date("observed_at").alias("day"))
        .write.mode("overwrite").partitionBy("day").parquet(posixpath.join(seen, f"batch={batch_id}")))
    stored = spark.read.schema(_OBSERVED).parquet(seen).where(F.col("batch") <= batch_id)

    # An observation matters on its own day and, late in the day, on the next one.
    here = series.by_day(stored.where(F.col("batch") == batch_id).drop("day"), series.ALERT_HOURS * 3600)
    touched = here.select("location_id", "day").distinct()
    span = touched.agg(F.date_sub(F.min("day"), 1), F.max("day")).first()
    needed = touched.select("location_id", F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct()
    around = stored.where(F.col("day").between(*span)).join(needed, ["location_id", "day"], "left_semi")
    drops = series.pressure_drops(series.distinct_observations(around, "pressure"))
    found = drops.groupBy("location_id", utc_date("observed_at").alias("day")).agg(
        F.collect_list(F.struct("observed_at", "pressure", "peak_pressure", "peak_at", "fall")).alias("alerts"))
    (touched.join(found, ["location_id", "day"], "left")
            .write.mode("overwrite").parquet(posixpath.join(alerts, f"batch={batch_id}")))


def start_pressure_alerts(responses: DataFrame, root: str, checkpoint_dir: str,
                          available_now: bool = True, processing_time: str | None = None):
    """Start the alerts over a stream of landed responses, with tables below ``root``; returns the streaming query."""
    parsed = PL.parse_payloads(PL.successful_fetches(responses), PL.OBSERVATION_SPEC, ("response_id", "location_id"))
    writer = (parsed.writeStream.foreachBatch(lambda batch, batch_id: _store_batch(batch, batch_id, root))
                    .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts in force: for each location and day those of the last batch that touched it."""
    days = spark.read.schema(_ALERTS).parquet(posixpath.join(root, "alerts"))
    latest = days.groupBy("location_id", "day").agg(F.max_by("alerts", "batch").alias("alerts"))
    return latest.select("location_id", F.inline("alerts"))


def pressure_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the alerts over the landed responses until caught up; return those in force."""
    configure(spark)
    root = run_dir(spark, "pressure_drop_alerts")
    with session_settings(spark, fresh_stream_settings(spark)):
        query = start_pressure_alerts(stored_table_stream(spark, base_dir, "responses", schemas.RESPONSES),
                                      root, posixpath.join(root, "checkpoint"))
    run_until_done(query)
    return current_alerts(spark, root)
