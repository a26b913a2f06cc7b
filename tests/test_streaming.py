"""Streams over files that arrive in parts, stopped and restarted from their checkpoints."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.operators.monitor import hourly_profile
from skyfold.sources import payloads as PL
from skyfold.sources.tables import read_table
from skyfold.streaming import ingest, profile
from skyfold.streaming.common import read_batches, run_until_done, table_stream


def land_parts(df, folder, parts, names):
    """Write ``df`` as ``parts`` files, copies of a key spread over different files."""
    split = df.withColumn("__part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
    for p in names:
        split.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{p}"))


def stream_dir(spark, folder, schema):
    return table_stream(spark, folder + "/*", schema, None, 1)


def test_ingest_stream_equals_batch_after_restart(spark, sf001, scratch_dir):
    responses = read_table(spark, sf001, "responses")
    src, out, quarantine, cp = (os.path.join(scratch_dir, n) for n in ("src", "out", "q", "cp"))
    land_parts(responses, src, 4, [0, 1])
    run_until_done(ingest.start_payload_ingest(stream_dir(spark, src, schemas.RESPONSES), out, quarantine, cp))
    first = read_batches(spark, out, schemas.OBSERVATION).count()
    land_parts(responses, src, 4, [2, 3])
    run_until_done(ingest.start_payload_ingest(stream_dir(spark, src, schemas.RESPONSES), out, quarantine, cp))
    got = read_batches(spark, out, schemas.OBSERVATION)
    accepted, rejected = PL.ingest_observations(responses)
    expected = PL.observation_rows(accepted)
    assert 0 < first < got.count()
    assert got.count() == expected.count() == got.select("obs_id").distinct().count()
    assert got.exceptAll(expected).count() == 0
    q = spark.read.parquet(quarantine).select("response_id", "location_id", "run_id", "reason")
    assert q.count() == rejected.count()
    assert q.exceptAll(rejected.select("response_id", "location_id", "run_id", "reason")).count() == 0


def test_readings_stream_equals_batch(spark, sf001, scratch_dir):
    responses = read_table(spark, sf001, "responses")
    src, out, quarantine, cp = (os.path.join(scratch_dir, n) for n in ("src", "out", "q", "cp"))
    land_parts(responses, src, 3, [0, 1, 2])
    run_until_done(ingest.start_readings_ingest(stream_dir(spark, src, schemas.RESPONSES), out, quarantine, cp))
    got = read_batches(spark, out, schemas.READINGS)
    expected = PL.reading_rows(PL.ingest_readings(responses)[0])
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_profile_stream_equals_batch_whatever_the_arrival(spark, sf001, scratch_dir):
    readings = read_table(spark, sf001, "readings")
    src, out, cp = (os.path.join(scratch_dir, n) for n in ("src", "out", "cp"))
    land_parts(readings, src, 5, [4, 0])
    run_until_done(profile.start_hourly_profile(stream_dir(spark, src, schemas.READINGS), out, cp))
    partial = profile.current_profile(spark, out).agg(F.sum("readings")).first()[0]
    land_parts(readings, src, 5, [1, 2, 3])
    run_until_done(profile.start_hourly_profile(stream_dir(spark, src, schemas.READINGS), out, cp))
    got = profile.current_profile(spark, out)
    expected = hourly_profile(readings)
    assert 0 < partial < readings.count()
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def scripted_polls():
    """Made-up service answers: run 2's second poll times out."""
    from skyfold.sources.fetch import TIMEOUT, FetchResult

    def call(request, attempt):
        if request["run_id"] == 2 and request["poll"] == 1:
            return FetchResult(None, None, TIMEOUT)
        return FetchResult(200, '{"poll": %d}' % request["poll"], None)
    return call


def test_poll_stream_keeps_each_runs_own_interval(spark, scratch_dir):
    """The runs are made up.  One tick lasts 10 seconds, so a micro-batch of one tick shows when a poll ran."""
    from skyfold.streaming.poll import run_poll_stream
    runs = spark.createDataFrame(
        [(1, 10, "Valmora", 1, 20), (2, 11, "Ostravia", 2, 30), (3, 12, "Rento", 1, 90)],
        "run_id long, location_id long, requested_name string, duration_minutes int, interval_seconds int")
    landing, cp = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "cp")
    ticks = run_poll_stream(runs, scripted_polls, landing, cp, processing_time="0 seconds", timeout_seconds=300)
    assert ticks == 10
    landed = spark.read.schema(schemas.RESPONSES).parquet(landing).collect()
    seconds = {run: sorted(r.batch * 10 for r in landed if r.run_id == run) for run in (1, 2, 3)}
    assert seconds == {1: [0, 20, 40], 2: [0, 30, 60, 90], 3: []}
    assert [r.batch for r in landed if r.error == "timeout"] == [3]
    assert {(r.source, r.attempt) for r in landed} == {("monitor", 1)}
    assert len({r.response_id for r in landed}) == 7


def test_poll_stream_runs_many_ticks_at_once(spark, scratch_dir):
    from skyfold.streaming.poll import run_poll_stream
    runs = spark.createDataFrame([(1, 10, "Valmora", 1, 20), (2, 11, "Ostravia", 2, 30)],
                                 "run_id long, location_id long, requested_name string, duration_minutes int, interval_seconds int")
    landing, cp = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "cp")
    run_poll_stream(runs, scripted_polls, landing, cp, ticks_per_batch=4, processing_time="0 seconds", timeout_seconds=300)
    landed = spark.read.schema(schemas.RESPONSES).parquet(landing).collect()
    assert sorted((r.run_id, r.batch) for r in landed) == [(1, 0), (1, 0), (1, 1), (2, 0), (2, 0), (2, 1), (2, 2)]


def echoed_details():
    """Made-up service answers: what the request itself holds for its poll."""
    from skyfold.sources.fetch import FetchResult
    return lambda request, attempt: FetchResult(200, request["said"], None)


def test_each_poll_gets_its_own_details(spark, scratch_dir):
    """Details past the last planned poll or of unknown runs are left out, polls without any still run."""
    from skyfold.streaming.poll import run_poll_stream
    runs = spark.createDataFrame([(1, 10, "Valmora", 1, 20), (2, 11, "Ostravia", 2, 30)],
                                 "run_id long, location_id long, requested_name string, duration_minutes int, interval_seconds int")
    details = spark.createDataFrame([(run, poll, f"{run}-{poll}") for run in (1, 2, 3) for poll in range(9) if (run, poll) != (2, 1)],
                                    "run_id long, poll int, said string")
    landing, cp = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "cp")
    run_poll_stream(runs, echoed_details, landing, cp, ticks_per_batch=4, processing_time="0 seconds", timeout_seconds=300, details=details)
    landed = spark.read.schema(schemas.RESPONSES).parquet(landing).collect()
    assert sorted((r.run_id, r.body or "") for r in landed) == [(1, "1-0"), (1, "1-1"), (1, "1-2"), (2, ""), (2, "2-0"), (2, "2-2"), (2, "2-3")]
