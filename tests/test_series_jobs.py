"""Outages, hourly series and pressure alerts on made-up attempts, with expectations by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from skyfold import schemas
from skyfold.operators import series as S
from skyfold.operators.outages import service_outages
from skyfold.streaming import alerts
from skyfold.streaming.common import run_until_done, table_stream

UTC = dt.timezone.utc
START = dt.datetime(2025, 3, 1, tzinfo=UTC)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def hours_of(stamp: dt.datetime | None) -> float | None:
    return None if stamp is None else (stamp.astimezone(UTC) - START).total_seconds() / 3600


def test_outages_are_unbroken_and_spread(spark):
    rows = [(1, 1, 503, 0), (2, 2, None, 0), (3, 3, 404, 0.5), (4, 1, 429, 30), (4, 1, 429, 30), (5, 1, 200, 31),  # over a day without attempts
            (6, 1, 500, 31), (7, 1, 500, 32), (8, 2, 200, 33),                                                      # one bad location
            (9, 1, 500, 34), (10, 9, 301, 34), (11, 2, 599, 34)]                                                    # never recovered
    frame = spark.createDataFrame([(i, l, s, at(h)) for i, l, s, h in rows], "response_id long, location_id long, status int, fetched_at timestamp")
    got = sorted((r.first_response_id, *map(hours_of, (r.started_at, r.last_failed_at, r.recovered_at)), r.attempts, r.rate_limited, r.locations)
                 for r in service_outages(frame).collect())
    assert got == [(1, 0, 30, 31, 3, 1, 2), (9, 34, 34, None, 2, 0, 2)]
    assert service_outages(frame.where("status = 200")).count() == 0


def test_outages_read_each_attempt_once(spark):
    """Runs cross the slices of the order, and no window reads all later rows again for each row."""
    rows = [(i, i % 3, 200 if i % 50 == 0 else 503, at(i / 100)) for i in range(1, 1001)]
    found = service_outages(spark.createDataFrame(rows, "response_id long, location_id long, status int, fetched_at timestamp"))
    got = sorted((r.first_response_id, r.attempts, hours_of(r.recovered_at)) for r in found.collect())
    assert got == [(50 * n + 1, 49, pytest.approx((50 * n + 50) / 100)) for n in range(20)]
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()


@pytest.fixture()
def places(spark):
    return spark.createDataFrame([(1, "metric")], "location_id long, units string")


def test_hourly_series_bridges_short_gaps(spark, places):
    rows = [(1, 1, 10.0, 0.5), (2, 1, 99.0, 0.5), (3, 1, 16.0, 3.5), (4, 1, 20.0, 4.0), (5, 1, 8.0, 10.0), (6, 1, 0.0, 16.01), (7, 1, 5.0, 22.75), (8, 1, 7.0, 25.25),
            (9, 2, 1.0, 5.0), (10, 3, 1.0, 5.1), (11, 1, None, 2.0)]
    frame = spark.createDataFrame([(i, l, t, at(h)) for i, l, t, h in rows], "response_id long, location_id long, temp double, observed_at timestamp")
    got = {(r.location_id, hours_of(r.hour_at)): (r.units, round(r.temp, 9), hours_of(r.before_at), hours_of(r.after_at)) for r in S.hourly_temperatures(frame, places).collect()}
    assert got == {(1, 1): ("metric", 11.0, 0.5, 3.5), (1, 2): ("metric", 13.0, 0.5, 3.5), (1, 3): ("metric", 15.0, 0.5, 3.5), (1, 4): ("metric", 20.0, 4, 4),
                   **{(1, 4 + h): ("metric", 20.0 - 2 * h, 4, 10) for h in range(1, 6)}, (1, 10): ("metric", 8.0, 10, 10),
                   (1, 23): ("metric", 5.2, 22.75, 25.25), (1, 24): ("metric", 6.0, 22.75, 25.25), (1, 25): ("metric", 6.8, 22.75, 25.25), (2, 5): (None, 1.0, 5, 5)}


def landed(i, hours, pressure, location=1):
    """A made-up response that landed with this pressure."""
    main = {k: 1.0 for k in ("temp", "feels_like", "temp_min", "temp_max", "humidity")} | {"pressure": pressure}
    body = {"dt": int(at(hours).timestamp()), "main": main, "wind": {"speed": 1}, "clouds": {"all": 5}, "weather": [{"description": "sol"}]}
    return (i, 1, location, "x", "batch", 1, 200, None, at(99), json.dumps(body))


def test_late_responses_change_alerts(spark, scratch_dir):
    source, root, checkpoint = (os.path.join(scratch_dir, name) for name in ("source", "root", "checkpoint"))

    def arrive(*rows):
        """Land the rows, run the stream from its checkpoint, and return the alerts in force."""
        spark.createDataFrame(list(rows), schemas.RESPONSES).coalesce(1).write.mode("append").parquet(source)
        run_until_done(alerts.start_pressure_alerts(table_stream(spark, source, schemas.RESPONSES), root, checkpoint))
        return sorted((r.location_id, hours_of(r.observed_at), r.pressure, r.peak_pressure, hours_of(r.peak_at), r.fall) for r in alerts.current_alerts(spark, root).collect())

    assert arrive((7, 1, 1, "x", "batch", 1, 200, None, at(99), "cut off")) == []
    assert arrive(landed(10, 25, 1000.0), landed(11, 25, 990.0, 2)) == []
    # Late ones: a peak exactly three hours before, on the day before, and one that is itself far below another.
    assert arrive(landed(9, 22, 1006.0), landed(8, 21.5, 1050.0)) == [(1, 22, 1006.0, 1050.0, 21.5, 44.0), (1, 25, 1000.0, 1006.0, 22, 6.0)]
    assert arrive(landed(12, 23, 1006.0)) == [(1, 22, 1006.0, 1050.0, 21.5, 44.0), (1, 23, 1006.0, 1050.0, 21.5, 44.0), (1, 25, 1000.0, 1006.0, 23, 6.0)]
    # A lower id for the same time withdraws the pressure that raised the alert.
    withdrawn = arrive(landed(1, 25, 1005.0))
    assert [a[1] for a in withdrawn] == [22, 23]
