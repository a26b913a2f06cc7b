"""A store keeps its snapshot and history from one run to the next."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfold.sources.weather_store import WeatherStore
from tests.test_store import snapshot_rows


def test_snapshot_changes_last(spark, scratch_dir):
    kept = WeatherStore(spark, scratch_dir)
    assert kept.snapshot().count() == 0
    batch = snapshot_rows(spark, [(1, "Cali", None), (2, "Lima", None), (3, "Lima", None)])
    _, report = kept.replace_snapshot(batch.drop("note"))
    assert (report.inserted, report.removed) == (3, 0)
    _, report = WeatherStore(spark, scratch_dir).update_note("Lima", "seen")
    assert (report.matched, report.changed) == (2, 1)
    rows, report = WeatherStore(spark, scratch_dir).update_note("Lima", "seen")
    assert report.changed == 0 and {r.obs_id: r.note for r in rows.collect()} == {1: None, 2: "seen", 3: None}
    _, report = kept.replace_snapshot(batch.limit(0).drop("note"))
    assert report.path is None and kept.snapshot().count() == 3
    rows, report = kept.replace_snapshot(snapshot_rows(spark, [(9, "Quito", None)]).drop("note"))
    assert (report.inserted, report.removed) == (1, 3) and [r.obs_id for r in rows.collect()] == [9]


def test_a_failed_write_keeps_the_old_snapshot(spark, scratch_dir):
    kept = WeatherStore(spark, scratch_dir)
    batch = snapshot_rows(spark, [(1, "Cali", None)]).drop("note")
    kept.replace_snapshot(batch)
    broken = batch.withColumn("city", F.when(F.col("obs_id") == 1, F.raise_error(F.lit("made-up failure"))).otherwise("x"))
    with pytest.raises(Exception, match="made-up failure"):
        kept.replace_snapshot(broken)[0].collect()
    assert [r.city for r in kept.snapshot().collect()] == ["Cali"]


def test_appends_add_up(spark, scratch_dir):
    kept = WeatherStore(spark, scratch_dir)
    with pytest.raises(RuntimeError):
        kept.backfill_history()
    kept.replace_snapshot(snapshot_rows(spark, [(1, "Cali", None), (2, "Lima", None)]).drop("note"))
    copied, _ = kept.backfill_history(dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc))
    assert copied.count() == 2
    again, report = kept.backfill_history()
    assert report.path is None and again.count() == 0
    appended, report = kept.append_history(kept.snapshot(), dt.datetime(2025, 5, 2, tzinfo=dt.timezone.utc))
    assert report.inserted == 2 and appended.count() == 2
    rows = kept.history().collect()
    assert len(rows) == len({r.record_id for r in rows}) == 4 and sorted(r.obs_id for r in rows) == [1, 1, 2, 2]
