"""The forecast on a made-up climate, and nearest locations against a plain search."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from skyfold.operators import forecast
from skyfold.operators.neighbours import EARTH_RADIUS_KM, nearest_locations

UTC = dt.timezone.utc
HISTORY = "record_id long, obs_id long, city string, temp double, observed_at timestamp"


def climate(spark, days=330):
    """Two cities of opposite seasons over ``days`` days, one with few rows, and one that appears only in the end."""
    pick, rows = random.Random(2), []
    start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    for i in range(days * 6):
        at = start + dt.timedelta(hours=4 * i, minutes=pick.randint(0, 59))
        year, hour = 2 * math.pi * at.timetuple().tm_yday / 365.25, 2 * math.pi * (at.hour - 15) / 24
        for city, mean, season in (("North", 12, -10), ("South", 18, 7)):
            rows.append((len(rows), len(rows), city, mean + season * math.cos(year) + 5 * math.cos(hour) + pick.gauss(0, 0.5), at))
        if i % 100 == 0 or i > days * 6 - 20:
            rows.append((len(rows), len(rows), "Few" if i % 2 == 0 else "Late", 15 + 5 * math.cos(hour), at))
    rows += [(len(rows), 0, "North", 500.0, rows[0][4]), (len(rows) + 1, -1, "North", float("nan"), start), (len(rows) + 2, -2, "North", 1.0, None)]
    return spark.createDataFrame(rows, HISTORY)


def test_forecast_beats_the_mean(spark):
    parts = forecast.split_history(climate(spark))
    model = forecast.fit(parts.past)
    result = forecast.predict(parts.recent.withColumnRenamed("temp", "actual"), model)
    error = forecast.mean_errors(result).first()
    assert error["rows"] == parts.recent.count() and error.forecast_error < 0.25 * error.baseline_error
    assert result.where("predicted is null or isnan(predicted) or baseline is null").count() == 0
    means = {r.city: r.mean_temp for r in model.collect()}
    assert "Late" not in means and {r.baseline for r in result.where("city = 'Late'").collect()} == {means[None]}
    north = parts.past.where("city = 'North'").agg(F.avg("temp")).first()[0]  # an observation appended again counts once
    assert abs(means["North"] - north) < 1e-9 and north < 25


def test_forecast_without_a_past(spark):
    parts = forecast.split_history(climate(spark, days=20))
    assert parts.past.count() == 0
    model = forecast.fit(parts.past)
    assert model.count() == 0 and forecast.predict(parts.recent.withColumnRenamed("temp", "actual"), model).count() == 0
    assert forecast.split_history(climate(spark).limit(0)).recent.count() == 0


def kilometres(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in place] for place in (a, b))
    half = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, half)))


def test_neighbours_equal_a_plain_search(spark):
    """Made up: a crowd in one town, many at one point, places at the poles and on both sides of the date line."""
    pick = random.Random(6)
    places = {i: (pick.uniform(-90, 90), pick.uniform(-180, 180)) for i in range(60)}
    places |= {100 + i: (4.6 + pick.uniform(0, 1e-3), -74.1 + pick.uniform(0, 1e-3)) for i in range(80)}
    places |= {200 + i: (10.0, 20.0) for i in range(30)}
    places |= {300: (90.0, 0.0), 301: (90.0, 77.0), 302: (-90.0, 1.0), 303: (0.0, 179.99), 304: (0.0, -179.99), 305: (0.0, 180.0), 306: (0.01, -180.0)}
    odd = [(400, 91.0, 0.0), (401, float("nan"), 0.0), (402, 0.0, None), (403, 0.0, -181.0)]
    able = {i for i in places if i % 7}
    rows = [(i, *place) for i, place in places.items()] + odd
    got = nearest_locations(spark.createDataFrame(rows, "location_id long, latitude double, longitude double"),
                            spark.createDataFrame([(i,) for i in [*able, 400, 401, 999]], "location_id long"))
    found = {}
    for r in got.collect():
        found.setdefault(r.location_id, {})[r["rank"]] = (r.fallback_id, r.distance_km)
    assert set(found) == set(places)
    for i, place in places.items():
        expected = sorted((round(kilometres(place, places[j]), 6), j) for j in able if j != i)[:3]
        assert [round(found[i][rank][1], 6) for rank in (1, 2, 3)] == [d for d, _ in expected]
        assert all(math.isclose(kilometres(place, places[j]), d, abs_tol=1e-6) for j, d in found[i].values())
    assert [found[200][rank][0] for rank in (1, 2, 3)] == [201, 202, 204]  # 203 is a multiple of seven


def test_fewer_neighbours_than_asked_for(spark):
    frame = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 0.0, 170.0)], "location_id long, latitude double, longitude double")
    got = nearest_locations(frame, frame.where("location_id < 3"))
    assert sorted((r.location_id, r["rank"], r.fallback_id) for r in got.collect()) == [(1, 1, 2), (2, 1, 1), (3, 1, 2), (3, 2, 1)]
