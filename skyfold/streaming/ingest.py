"""Continuous ingest of landed responses: observations and monitor readings.

Both streams parse payloads exactly as the batch ingest does, drop copies of
a response by ``response_id`` with streaming deduplication (keys kept in the
state store, so a copy arriving in any later batch adds nothing), and write
accepted rows and the quarantine of rejects from the same micro-batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.session import configure, run_dir
from skyfold.sources import payloads as PL
from skyfold.streaming.common import (dedup_state_settings, fresh_stream_settings, read_batches,
                                      run_until_done, session_settings, stored_table_stream, write_batch)

REJECT_SCHEMA = schemas.PAYLOAD_REJECT
READING_REJECT_COLUMNS = ("response_id", "run_id", "reason")


def _start(parsed: DataFrame, accepted_rows, rejected_rows, out_dir: str, quarantine_dir: str,
           checkpoint_dir: str, available_now: bool, processing_time: str | None):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(accepted_rows(batch.where(F.col("reason").isNull())), out_dir, batch_id)
            write_batch(rejected_rows(batch.where(F.col("reason").isNotNull())), quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "30 seconds")
    spark = parsed.sparkSession
    with session_settings(spark, dedup_state_settings(spark)):
        return writer.start()


def start_payload_ingest(responses: DataFrame, out_dir: str, quarantine_dir: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str | None = None):
    """Start the observation ingest over a stream of landed responses; returns the streaming query."""
    keep = ("response_id", "location_id", "run_id", "source", "requested_name")
    parsed = PL.parse_payloads(PL.successful_fetches(responses), PL.OBSERVATION_SPEC, keep)
    parsed = parsed.dropDuplicates(["response_id"])
    return _start(parsed, PL.observation_rows,
                  lambda b: b.select("response_id", "location_id", "run_id", "reason"),
                  out_dir, quarantine_dir, checkpoint_dir, available_now, processing_time)


def start_readings_ingest(responses: DataFrame, out_dir: str, quarantine_dir: str, checkpoint_dir: str,
                          available_now: bool = True, processing_time: str | None = None):
    """Start the monitor-log append over a stream of landed responses; returns the streaming query."""
    keep = ("response_id", "run_id", "fetched_at")
    parsed = PL.parse_payloads(PL.successful_fetches(responses, "monitor"), PL.READING_SPEC, keep)
    parsed = parsed.dropDuplicates(["response_id"])
    return _start(parsed, PL.reading_rows, lambda b: b.select(*READING_REJECT_COLUMNS),
                  out_dir, quarantine_dir, checkpoint_dir, available_now, processing_time)


def _folders(spark: SparkSession, job: str) -> tuple[str, str, str]:
    root = run_dir(spark, job)
    return (posixpath.join(root, "table"), posixpath.join(root, "quarantine"),
            posixpath.join(root, "checkpoint"))


def ingest_payloads_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the observation ingest over the landed responses until caught up; return the observations."""
    configure(spark)
    out, quarantine, checkpoint = _folders(spark, "ingest_payloads_stream")
    stream = stored_table_stream(spark, base_dir, "responses", schemas.RESPONSES)
    with session_settings(spark, fresh_stream_settings(spark)):
        query = start_payload_ingest(stream, out, quarantine, checkpoint)
    run_until_done(query)
    return read_batches(spark, out, schemas.OBSERVATION)


def append_readings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the monitor-log append over the landed responses until caught up; return the readings."""
    configure(spark)
    out, quarantine, checkpoint = _folders(spark, "append_readings_stream")
    stream = stored_table_stream(spark, base_dir, "responses", schemas.RESPONSES)
    with session_settings(spark, fresh_stream_settings(spark)):
        query = start_readings_ingest(stream, out, quarantine, checkpoint)
    run_until_done(query)
    return read_batches(spark, out, schemas.READINGS)
