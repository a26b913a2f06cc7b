"""Jobs that count, filter, order and compare, on rows made up for the test with expectations by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skyfold import schemas
from skyfold.operators import distributions as D
from skyfold.operators import extremes as X
from skyfold.operators import history as H
from skyfold.operators import monitor as M
from skyfold.operators import profile as P
from skyfold.operators import summaries as S
from skyfold.plans import fetches, snapshot

UTC = dt.timezone.utc


def at(hour: float = 0, day: int = 3) -> dt.datetime:
    """A time in March 2025; the third is a Monday."""
    return dt.datetime(2025, 3, day, tzinfo=UTC) + dt.timedelta(hours=hour)


def rows_of(frame, *order):
    return [tuple(r) for r in (frame.orderBy(*order) if order else frame).collect()]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder of stored tables with a made-up snapshot."""
    base = tmp_path_factory.mktemp("tables")
    rows = [(3, "Valmora", 20.0, None, None, None, 75.0), (2, "Valmora", 21.0, None, None, None, 75.1), (5, "valmora", 22.0, None, None, None, None),
            (4, "Santa Lucia", 23.0, None, None, None, float("nan")), (1, "Santa Lucia ", 24.0, None, None, None, 90.0)]
    full = [(*r, None, "sol", None, None, at(), None) for r in rows]
    spark.createDataFrame(full, schemas.OBS_SNAPSHOT).write.parquet(os.path.join(base, "obs_snapshot.parquet"))
    for name in set(schemas.TABLES) - {"obs_snapshot"}:
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(os.path.join(base, f"{name}.parquet"))
    return str(base)


def test_snapshot_look_ups(spark, stored):
    assert [r.obs_id for r in snapshot.filter_city_equals(spark, stored).collect()] == [4]
    assert rows_of(snapshot.humid_cities(spark, stored), "humidity") == [("Valmora", 75.1), ("Santa Lucia ", 90.0)]
    assert [r.obs_id for r in snapshot.first_city_match(spark, stored).collect()] == [2]
    assert snapshot.first_city_match(spark, stored, "Nowhere").count() == 0


def test_row_counts_tell_empty_tables(spark, stored):
    got = {r[0]: tuple(r)[1:] for r in snapshot.table_row_counts(spark, stored).collect()}
    assert set(got) == set(schemas.TABLES) and got["obs_snapshot"] == (5, False) and got["readings"] == (0, True)


def test_value_counts_order_ties_by_value(spark):
    frame = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "city string")
    assert [tuple(r)[:2] for r in P.value_counts(frame, "city").collect()] == [("c", 2), ("a", 1), ("b", 1)]


def test_first_rows_and_time_range(spark):
    frame = spark.createDataFrame([(3, at(2)), (1, None), (2, at(1))], "record_id long, observed_at timestamp")
    assert [r.record_id for r in X.first_n(frame, 2, [frame.record_id]).collect()] == [1, 2]
    count, first, last = M.time_range(frame).first()
    assert count == 3 and last - first == dt.timedelta(hours=1)
    assert tuple(M.time_range(frame.limit(0)).first()) == (0, None, None)


def test_wind_and_pressure_per_city(spark):
    frame = spark.createDataFrame([("A", 1.0, 1000.0), ("A", 2.0, None), ("B", None, None)], "city string, wind_speed double, pressure double")
    assert [tuple(r)[:3] for r in S.wind_pressure_summary(frame).orderBy("city").collect()] == [("A", 1.5, 1000.0), ("B", None, None)]


def test_scatter_points_collapse_repeats(spark):
    frame = spark.createDataFrame([("A", 1.0, 5.0), ("A", 1.0, 5.0), ("A", 1.0, 6.0), ("B", 1.0, 5.0), ("B", 1.0, None)], "city string, temp double, humidity double")
    assert rows_of(D.scatter_points(frame), "city", "humidity") == [("A", 1.0, 5.0, 2), ("A", 1.0, 6.0, 1), ("B", 1.0, 5.0, 1)]


@pytest.fixture(scope="module")
def attempts(spark):
    """Made-up batch attempts: retried to success, given up, refused, and a monitor poll."""
    rows = [(1, 1, 7, 1, 503, None, 1), (2, 1, 7, 2, 200, None, 2), (2, 1, 7, 2, 200, None, 2), (3, 2, 7, 1, None, "timeout", 3), (4, 2, 7, 2, 429, None, 4),
            (5, 2, 7, 3, None, "connection error", 5), (6, 1, 8, 1, 404, None, 6), (7, 1, 8, 2, 302, None, 7)]
    full = [(i, run, place, "x", "batch", n, status, error, at(hour), None) for i, run, place, n, status, error, hour in rows]
    return spark.createDataFrame([*full, (9, 9, 7, "x", "monitor", 1, 500, None, at(9), None)], schemas.RESPONSES)


def test_poll_completeness(spark):
    runs = spark.createDataFrame([(1, 7, 1, 20), (2, 8, 1, 90), (3, 9, 5, 0)], "run_id long, location_id long, duration_minutes int, interval_seconds int")
    landed = spark.createDataFrame([(1, 1, "monitor", 200), (1, 1, "monitor", 200), (1, 2, "monitor", None), (1, 3, "batch", 200)], "run_id long, response_id long, source string, status int")
    readings = spark.createDataFrame([(2,), (2,), (99,)], "run_id long")
    assert rows_of(M.poll_completeness(runs, landed, readings), "run_id") == [(1, 7, 3, 2, 1, 0), (2, 8, 0, 0, 0, 2), (3, 9, None, 0, 0, 0)]


@pytest.fixture(scope="module")
def history(spark):
    rows = [(2, 1, "A", 10.0, 50.0, at(0), at(24)), (5, 1, "A", 10.0, 50.0, at(0), at(25)), (3, 2, "A", 11.0, None, at(23.5), at(23.5 + 24.5)), (4, 3, "A", 30.0, 1.0, None, at(30))]
    return spark.createDataFrame(rows, "record_id long, obs_id long, city string, temp double, humidity double, observed_at timestamp, inserted_at timestamp")


def test_repeats_and_late_rows_of_history(history):
    (again,) = H.reappends(history).collect()
    assert again[:2] == (1, 2) and again.last_inserted_at - again.first_inserted_at == dt.timedelta(hours=1)
    assert sorted((r.record_id, r.delay_hours) for r in H.late_rows(history).collect()) == [(3, 24.5), (5, 25.0)]
    assert rows_of(H.daily_city_summary(history)) == [("A", dt.date(2025, 3, 3), 2, 10.5, 10.0, 11.0, 50.0)]


def test_snapshot_freshness(spark, history):
    snap = spark.createDataFrame([("A", at(-2)), ("A", at(-3)), ("B", at())], "city string, observed_at timestamp")
    readings = spark.createDataFrame([("A", at(-4)), ("C", at())], "city string, observed_at timestamp")
    got = {r.city: (r.snapshot_rows, r.history_lag_hours, r.readings_lag_hours) for r in H.snapshot_freshness(snap, history, readings).collect()}
    assert got == {"A": (2, 25.5, -2.0), "B": (1, None, None)}


def test_weekdays_run_from_monday(spark):
    frame = spark.createDataFrame([("Domingo", 1.0, 2.0), ("Lunes", 1.0, None), ("Lunes", 2.0, 4.0)], "weekday string, temp double, humidity double")
    got = [r.asDict() for r in S.weekday_profile(frame).collect()]
    assert [g["weekday"] for g in got] == ["Lunes", "Domingo"] and 1.5 in got[0].values() and 4.0 in got[0].values()


def test_city_summary_in_metric_units(spark, tmp_path):
    """A made-up city seen by two locations, one of which reports Fahrenheit."""
    body = '{"name": "A", "dt": 1740830400, "main": {"temp": %s, "feels_like": 1, "temp_min": 1, "temp_max": 1, "humidity": 50, "pressure": 1000}, "wind": {"speed": 1}, "clouds": {"all": 1}, "weather": [{"description": "sol"}]}'
    rows = [(i, 1, i, "A", "batch", 1, 200, None, at(), body % temp) for i, temp in ((1, 10), (2, 68))]
    spark.createDataFrame(rows, schemas.RESPONSES).write.parquet(str(tmp_path / "responses.parquet"))
    places = [(i, "A", "XX", 0.0, 0.0, 0, units, "es", at()) for i, units in ((1, "metric"), (2, "imperial"))]
    spark.createDataFrame(places, schemas.LOCATIONS).write.parquet(str(tmp_path / "locations.parquet"))
    (city,) = fetches.metric_city_summary(spark, str(tmp_path)).collect()
    assert (city.city, city.temp_mean, city.temp_min, city.temp_max) == ("A", 15.0, 10.0, 20.0)
