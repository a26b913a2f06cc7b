"""Spells, compaction and the rebuilt history, with expectations written by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.operators import history as H
from skyfold.plans import snapshot
from skyfold.sources.weather_store import WeatherStore

UTC = dt.timezone.utc


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=UTC)


def stored(spark, rows):
    """Made-up history rows from (record_id, obs_id, city, temp, observed_at, note)."""
    full = [(r, o, c, t, None, None, None, None, None, "nubes", None, None, seen, at(20), note)
            for r, o, c, t, seen, note in rows]
    return spark.createDataFrame(full, schemas.OBS_HISTORY)


def test_spells_end_at_a_gap_or_another_band(spark):
    rows = [(1, 1, "Lima", 26.0, at(1, 0), None), (2, 2, "Lima", 12.0, at(1, 23), None),  # the high decides the day's band
            (3, 3, "Lima", 29.9, at(2), None), (4, 3, "Lima", 29.9, at(2), None),          # appended again
            (5, 4, "Lima", 30.0, at(3), None),                                             # the next band
            (6, 5, "Lima", 25.0, at(5), None), (7, 6, "Lima", 27.0, at(6), None),          # behind a day without rows
            (8, 7, "Lima", float("nan"), at(7), None), (9, 8, "Lima", 26.0, None, None),   # say nothing about a day
            (10, 9, "lima", 5.0, at(1), None)]
    got = [tuple(r) for r in H.temperature_spells(stored(spark, rows)).orderBy("city", "start_date").collect()]
    day = lambda n: dt.date(2025, 3, n)
    assert got == [("Lima", day(1), day(2), 2, "Cálido", 29.9), ("Lima", day(3), day(3), 1, "Calor Extremo", 30.0),
                   ("Lima", day(5), day(6), 2, "Cálido", 27.0), ("lima", day(1), day(1), 1, "Frío Extremo", 5.0)]


def test_compacted_keeps_the_first_row_and_the_first_note(spark):
    rows = [(5, 1, "A", 1.0, at(1), None), (3, 1, "A", 2.0, None, None), (9, 1, "A", 3.0, at(1), "late"), (7, 1, "A", 4.0, at(1), "early"),
            (4, 2, "A", 2.0, None, None)]  # equal to another observation in all but its id
    once = H.compacted(stored(spark, rows))
    assert sorted((r.obs_id, r.record_id, r.temp, r.note) for r in once.collect()) == [(1, 3, 2.0, "early"), (2, 4, 2.0, None)]
    assert once.schema.names == list(schemas.HISTORY_COLUMNS)
    assert H.compacted(once).exceptAll(once).count() == 0


def test_compaction_replaces_the_stored_history(spark, scratch_dir):
    given = os.path.join(scratch_dir, "given")
    stored(spark, [(1, 1, "A", 1.0, at(1), None), (2, 1, "A", 1.0, at(1), "n"), (3, 2, "B", 2.0, None, None)]).write.parquet(given)
    kept = WeatherStore(spark, os.path.join(scratch_dir, "store")).adopt(None, given)
    batch = kept.history().where("obs_id = 2").select(*schemas.OBSERVATION_COLUMNS)
    appended = kept.append_history(batch)[0].collect()
    assert [r.record_id > 3 for r in appended] == [True] and kept.history().count() == 4
    rows, report = kept.compact_history()
    assert (report.inserted, report.removed) == (2, 2)
    assert sorted((r.record_id, r.obs_id, r.note) for r in rows.collect()) == [(1, 1, "n"), (3, 2, None)]
    assert kept.compact_history()[1].removed == 0
    assert kept.append_history(batch)[0].first().record_id > appended[0].record_id  # ids are never given twice
    assert spark.read.parquet(given).count() == 3
    with pytest.raises(ValueError, match="already holds"):
        kept.adopt(None, given)


def response(i, run, landed, name, temp, status=200, source="batch", **more):
    """A made-up landed response."""
    main = {k: 1.5 for k in ("feels_like", "temp_min", "temp_max", "humidity", "pressure")} | {"temp": temp}
    body = {"name": name, "dt": 1740830400, "main": main, "wind": {"speed": 1}, "clouds": {"all": 5}, "weather": [{"description": "sol"}]} | more
    return (i, run, 1, "x", source, 1, status, None, landed, json.dumps(body))


@pytest.fixture()
def landed(spark, scratch_dir):
    """Made-up responses of three runs; the last run has nothing to keep."""
    rows = [response(1, 10, at(1), "Lima", 20), response(2, 10, at(2), "Lima", 20), response(3, 10, at(1), "Cali", "20.0"),
            response(4, 11, at(3), "Lima", 20), response(4, 11, at(3), "Lima", 20), response(5, 11, at(1), "Lima", None),
            response(6, 12, at(9), None, 20), response(7, 12, at(9), "Lima", 20, weather=[]), response(8, 13, at(9), "Lima", 20, source="monitor")]
    spark.createDataFrame(rows, schemas.RESPONSES).write.parquet(os.path.join(scratch_dir, "responses.parquet"))
    return scratch_dir


def test_rebuild_stores_what_every_run_would_have(spark, landed):
    place = os.path.join(landed, "store")
    got = snapshot.rebuild_stored_tables(spark, landed, place)
    rows = {r.obs_id: (r.run_id, r.city, r.temp, r.current) for r in got.collect()}
    assert rows == {1: (10, "Lima", 20.0, False), 3: (10, "Cali", 20.0, False), 4: (11, "Lima", 20.0, True)}
    kept = WeatherStore(spark, place)
    assert [r.obs_id for r in kept.snapshot().collect()] == [4]
    assert sorted((r.record_id, r.obs_id, r.inserted_at) for r in kept.history().withColumn("inserted_at", F.dayofmonth("inserted_at")).collect()) == [(1, 1, 2), (3, 3, 2), (4, 4, 3)]
    rejected = spark.read.parquet(os.path.join(place, "quarantine", "*"))
    assert [(r.response_id, r.reason) for r in rejected.collect()] == [(7, "missing_path")]
    again = snapshot.rebuild_stored_tables(spark, landed, place)
    assert again.exceptAll(got).count() == 0 and kept.history().count() == 3


def test_a_failed_rebuild_keeps_both_tables(spark, landed):
    place = os.path.join(landed, "store")
    snapshot.rebuild_stored_tables(spark, landed, place)
    kept = WeatherStore(spark, place)
    fail = lambda rows: rows.withColumn("city", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        kept.replace_tables(kept.history().limit(1), fail)
    assert kept.history().count() == 3 and [r.obs_id for r in kept.snapshot().collect()] == [4]
    assert kept.replace_tables(kept.history().limit(0), fail).path is None and kept.history().count() == 3
