"""Jobs that see observations by location, and monitor runs against their schedule; expectations by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from skyfold.operators import clean as C
from skyfold.operators import locations as L
from skyfold.operators import monitor as M

UTC = dt.timezone.utc


def at(hour: int = 0, minute: int = 0, second: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute, second, tzinfo=UTC)


@pytest.fixture(scope="module")
def places(spark):
    """Made-up locations: two of one name, one without an offset."""
    return spark.createDataFrame(
        [(1, "Lima", "PE", 1.0, 2.0, 60, "metric"), (2, "Lima", "AR", 3.0, 4.0, -330, "imperial"), (3, "Rento", "XX", 5.0, 6.0, None, "standard")],
        "location_id long, name string, country string, latitude double, longitude double, utc_offset_minutes int, units string")


def accepted(spark, rows):
    """Made-up accepted responses from (response_id, location_id, city, temp, observed_at, fetched_at)."""
    return spark.createDataFrame(
        [(i, l, c, t, None, 1000.0, None, "sol", seen, landed) for i, l, c, t, seen, landed in rows],
        "response_id long, location_id long, city string, temp double, humidity double, pressure double, "
        "wind_speed double, description string, observed_at timestamp, fetched_at timestamp")


def test_latest_conditions(spark, places):
    rows = [(1, 1, "Lima", 5.0, at(3), at(9)), (2, 1, "Lima", None, at(4), at(4)), (3, 1, "Lima", 7.0, None, at(20)),
            (4, 2, "Lima", 1.0, None, at(5)), (5, 2, "Lima", 2.0, None, at(6)), (6, 2, "LIMA", 3.0, None, at(6)),
            (7, 99, "Lima", 9.0, at(23), at(23))]
    got = {r.location_id: (r.name, r.units, r.response_id, r.city, r.temp, r.observed_at is None) for r in L.latest_conditions(accepted(spark, rows), places).collect()}
    assert got == {1: ("Lima", "metric", 2, "Lima", None, False), 2: ("Lima", "imperial", 6, "LIMA", 3.0, True),
                   3: ("Rento", "standard", None, None, None, True)}


def test_daily_extremes_follow_each_locations_calendar(spark, places):
    rows = [(1, 1, "a", 5.0, at(22, 59), None), (2, 1, "a", 8.0, at(23, 0), None), (3, 1, "a", 8.0, at(23, 0, 30), None),  # an hour ahead of UTC
            (4, 2, "a", 1.0, at(5, 29), None), (5, 2, "a", 2.0, at(5, 30), None),                                           # five and a half behind
            (6, 3, "a", 3.0, at(4, 59), None), (7, 3, "a", 4.0, at(5, 0), None),                                            # no offset: five behind
            (8, 99, "a", -2.0, at(12), None), (9, 99, "a", -1.0, at(13), None), (10, 1, "a", None, at(1), None), (11, 1, "a", 99.0, None, None)]
    got = {(r.location_id, r.local_date.isoformat()): r for r in L.daily_extremes(accepted(spark, rows), places).collect()}
    assert {k: (r.units, r.high, r.low) for k, r in got.items()} == {
        (1, "2025-03-01"): ("metric", 5.0, 5.0), (1, "2025-03-02"): ("metric", 8.0, 8.0),
        (2, "2025-02-28"): ("imperial", 1.0, 1.0), (2, "2025-03-01"): ("imperial", 2.0, 2.0),
        (3, "2025-02-28"): ("standard", 3.0, 3.0), (3, "2025-03-01"): ("standard", 4.0, 4.0), (99, "2025-03-01"): (None, -1.0, -2.0)}
    same = lambda value, expected: value.replace(tzinfo=None) == expected.astimezone().replace(tzinfo=None)
    tied, apart = got[1, "2025-03-02"], got[99, "2025-03-01"]
    assert same(tied.high_at, at(23)) and same(tied.low_at, at(23)) and same(apart.high_at, at(13)) and same(apart.low_at, at(12))


def test_ambiguous_cities(spark, places):
    rows = [(1, 1, "Lima", 1.0, None, None), (2, 1, "Lima", 1.0, None, None), (3, 99, "Lima", 1.0, None, None), (4, 2, "lima", 1.0, None, None),
            (5, 3, None, 1.0, None, None), (6, 2, None, 1.0, None, None)]
    got = [tuple(r) for r in L.ambiguous_cities(accepted(spark, rows), places).orderBy("location_id").collect()]
    assert got == [("Lima", 1, 2, 2, "PE", 1.0, 2.0), ("Lima", 99, 2, 1, None, None, None)]


def test_implausible_measures_include_the_ends_of_each_range(spark):
    inf = float("inf")
    rows = [(1, "A", 70.0, -100.0, None, 70.1, 0.0, 850.0, 120.0, 100.0), (2, "B", -inf, 0.0, 0.0, 0.0, 650.0, 849.9, -0.1, inf)]
    frame = spark.createDataFrame(rows, "obs_id long, city string, temp double, feels_like double, temp_min double, temp_max double, "
                                        "humidity double, pressure double, wind_speed double, cloud_pct double")
    got = sorted(tuple(r) for r in C.implausible_measures(frame).collect())
    assert got == [(1, "temp_max", "A", 70.1), (2, "cloud_pct", "B", inf), (2, "humidity", "B", 650.0), (2, "pressure", "B", 849.9),
                   (2, "temp", "B", -inf), (2, "wind_speed", "B", -0.1)]


@pytest.fixture(scope="module")
def runs(spark):
    """Made-up runs: three polls, two polls, none, and two that cannot be planned."""
    return spark.createDataFrame([(1, 7, at(), 1, 20), (2, 8, at(), 2, 60), (3, 9, at(), 1, 90), (4, 9, at(), 5, 0), (5, 9, at(), 5, -1)],
                                 "run_id long, location_id long, started_at timestamp, duration_minutes int, interval_seconds int")


def test_missing_polls(spark, runs):
    responses = spark.createDataFrame([(1, "monitor", at(second=19)), (1, "monitor", at(second=1)), (2, "batch", at()), (2, "monitor", at(minute=2))],
                                      "run_id long, source string, fetched_at timestamp")
    readings = spark.createDataFrame([(1, at(second=40)), (99, at())], "run_id long, ingested_at timestamp")
    got = M.missing_polls(runs, responses, readings).orderBy("run_id", "poll")
    assert [(r.run_id, r.poll, r.location_id) for r in got.collect()] == [(1, 2, 7), (2, 1, 8), (2, 2, 8)]
    assert [r.s for r in got.selectExpr("unix_seconds(due_at) - unix_seconds(timestamp'2025-03-01 00:00:00Z') as s").collect()] == [20, 0, 60]


def test_long_schedules_are_made_in_blocks(spark):
    run = spark.createDataFrame([(1, 1, at(), 500, 1)], "run_id long, location_id long, started_at timestamp, duration_minutes int, interval_seconds int")
    schedule = M.poll_schedule(run)
    assert schedule.count() == schedule.select("poll").distinct().count() == 30_000
    assert schedule.selectExpr("min(poll)", "max(poll)").first() == (1, 30_000)


def test_session_summary_counts_each_poll_once(spark, runs):
    form = "run_id long, reading_id long, temp double, observed_at timestamp"
    log = spark.createDataFrame([(1, 5, 3.0, at(2)), (1, 4, 1.0, at(2)), (1, 6, None, at(1)), (1, 7, 9.0, None), (99, 8, 1.0, at())], form)
    landed = spark.createDataFrame([(1, 5, 77.0, at(9)), (1, 9, float("nan"), at(8)), (2, 3, 2.0, at(4)), (2, 2, 4.0, at(4))], form)
    got = {r.run_id: r for r in M.session_summary(runs, log, landed).collect()}
    assert {i: (r.location_id, r.readings, r.observations, r.temp_first, r.temp_last, r.temp_min, r.temp_max) for i, r in got.items()} == {
        1: (7, 5, 3, 1.0, 1.0, 1.0, 9.0), 2: (8, 2, 1, 4.0, 4.0, 2.0, 4.0), 3: (9, 0, 0, None, None, None, None),
        4: (9, 0, 0, None, None, None, None), 5: (9, 0, 0, None, None, None, None)}
    assert got[1].last_observed_at - got[1].first_observed_at == dt.timedelta(hours=7)
