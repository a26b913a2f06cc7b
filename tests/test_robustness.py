"""Values and tables at the edge of what the jobs expect, made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyfold.functions.numeric import mean_half_even
from skyfold.operators.profile import describe_all
from skyfold.plans import fetches, history, monitor
from skyfold.sources.fetch import response_id
from skyfold.streaming import ingest, profile


def test_means_of_nan_and_very_large_values(spark):
    rows = [("a", float("nan")), ("a", 50.0), ("b", 1e15), ("b", 3e15), ("c", 1e20), ("d", None), ("e", 0.125), ("e", 0.125)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = dict(df.groupBy("k").agg(mean_half_even("v")).collect())
    assert got == {"a": 50.0, "b": 2e15, "c": 1e20, "d": None, "e": 0.12}
    stats = {(r.column_name, r.statistic): r.num_value for r in describe_all(df.where("k = 'c'")).collect()}
    assert stats["v", "mean"] == 1e20


def test_attempts_of_long_run_ids_stay_apart():
    runs = [700_000_000_000, 700_000_000_000 + 2**31, 700_000_000_000 + 2**32]
    assert len({response_id(r, p, a) for r in runs for p in (1, 2**28 + 1) for a in (1, 2, 3)}) == 18


def test_streams_read_tables_of_several_files(spark, sf0001, scratch_dir):
    for name in ("responses", "readings"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    stream = ingest.ingest_payloads_stream(spark, scratch_dir)
    batch = fetches.ingest_payloads_batch(spark, scratch_dir)
    assert stream.count() == batch.count() > 0
    assert ingest.append_readings_stream(spark, scratch_dir).count() > 0
    live = {r.hour: r.asDict() for r in profile.hourly_profile_stream(spark, scratch_dir).collect()}
    assert live == {r.hour: r.asDict() for r in monitor.hourly_profile(spark, scratch_dir).collect()}


@pytest.mark.parametrize("job", [history.daytime_rows, history.hour_distribution])
def test_daytime_jobs_read_only_the_history(spark, sf0001, scratch_dir, job):
    empty = spark.read.parquet(os.path.join(sf0001, "obs_history.parquet")).where(F.lit(False))
    empty.write.parquet(os.path.join(scratch_dir, "obs_history.parquet"))
    assert job(spark, scratch_dir).agg(F.count("*")).first()[0] in (0, 24, 48)
