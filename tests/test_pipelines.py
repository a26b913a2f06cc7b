"""The end-to-end runs write the same tables the single jobs return."""

from __future__ import annotations

import os

from skyfold.plans import history, monitor, observations, pipelines


def same(spark, path, df):
    got = spark.read.parquet(path).select(*df.columns)
    assert got.count() == df.count() and got.exceptAll(df).count() == 0


def test_batch_run(spark, sf0001, scratch_dir):
    out = pipelines.batch_run(spark, sf0001, os.path.join(scratch_dir, "batch"))
    for name in ["city_weather_summary", "wind_pressure_summary", "city_counts", "band_box_stats",
                 "temperature_histogram", "observation_extremes", "cleaning_audit", "null_counts"]:
        same(spark, out[name], getattr(observations, name)(spark, sf0001))
    assert spark.read.parquet(out["obs_history_appended"]).count() == observations.cleaned(spark, sf0001).count()
    assert spark.read.parquet(out["obs_snapshot"]).count() == observations.cleaned(spark, sf0001).count()


def test_history_and_monitor_runs(spark, sf0001, scratch_dir):
    out = pipelines.history_run(spark, sf0001, os.path.join(scratch_dir, "history"))
    for name in ["daytime_summary", "daytime_extremes", "daytime_correlation", "hour_distribution"]:
        same(spark, out[name], getattr(history, name)(spark, sf0001))
    out = pipelines.monitor_run(spark, sf0001, os.path.join(scratch_dir, "monitor"))
    for name in ["hourly_profile", "hourly_series", "hourly_readings", "stale_readings", "poll_completeness"]:
        same(spark, out[name], getattr(monitor, name)(spark, sf0001))
