"""Extremes, daytime analysis, distributions and monitor-log analysis on built inputs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfold.operators import daytime as T
from skyfold.operators import distributions as D
from skyfold.operators import extremes as X
from skyfold.operators import monitor as M
from skyfold.operators import summaries as S

UTC = dt.timezone.utc


def at(h, m=0, s=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s, tzinfo=UTC)


def test_extremes_ties_go_to_the_first_and_nulls_are_skipped(spark):
    df = spark.createDataFrame([(3, 30.0, None), (1, 30.0, 50.0), (2, -1.0, 50.0), (4, None, 20.0)],
                               "obs_id long, temp double, humidity double")
    specs = [("max_temp", "temp", "max"), ("min_temp", "temp", "min"), ("max_humidity", "humidity", "max")]
    got = {r.extreme: r.obs_id for r in X.extremes(df, specs, ["obs_id"], [F.col("obs_id")]).collect()}
    assert got == {"max_temp": 1, "min_temp": 2, "max_humidity": 1}
    none = X.extremes(df.withColumn("temp", F.lit(None).cast("double")), specs, ["obs_id"], [F.col("obs_id")])
    assert sorted(r.extreme for r in none.collect()) == ["max_humidity"]


def test_top_k_ranks_ties_by_id(spark):
    df = spark.createDataFrame([(i, None if t is None else float(t)) for i, t in [(5, 30), (2, 30), (3, 10), (4, None), (1, 20), (6, 25), (7, 1)]],
                               "obs_id long, temp double")
    got = [(r.rank, r.obs_id) for r in X.top_k(df, "temp", 5, ["obs_id", "temp"], "obs_id").orderBy("rank").collect()]
    assert got == [(1, 2), (2, 5), (3, 6), (4, 1), (5, 3)]


def clocked(spark, times):
    rows = [(i + 1, "X", 10.0 + i, 50.0, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "record_id long, city string, temp double, humidity double, observed_at timestamp")
    return T.with_clock_fields(df)


def test_daytime_hours_and_boundaries(spark):
    df = clocked(spark, [at(12, 59, 59), at(13), at(23, 59, 59), at(0), None])
    assert [r.hour_local for r in df.orderBy("record_id").collect()] == [7, 8, 18, 19, None]
    kept = T.daytime_or_all(df)
    assert sorted(r.record_id for r in kept.collect()) == [2, 3]
    dist = {(r.clock, r.hour): r.rows for r in T.hour_distribution(df).collect()}
    assert sum(v for (c, _), v in dist.items() if c == "utc") == 4 and dist[("local", 19)] == 1


def test_daytime_falls_back_to_every_row(spark):
    df = clocked(spark, [at(3), at(3, day=2), None])
    assert T.daytime_or_all(df).count() == 3


def test_daytime_extremes_prefer_earliest(spark):
    df = clocked(spark, [at(15, day=2), at(14, day=1), at(16)]).withColumn("temp", F.lit(20.0))
    got = {r.extreme: r.record_id for r in T.daytime_extremes(df).collect()}
    assert got["max_temp"] == 2 and got["min_temp"] == 2


def test_correlation_constant_and_single_row_are_null(spark):
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "temp double, humidity double")
    got = {(r.col_a, r.col_b): r.r for r in T.correlation_matrix(const).collect()}
    assert got[("temp", "temp")] == 1.0 and got[("temp", "humidity")] is None and got[("humidity", "humidity")] is None
    single = {(r.col_a, r.col_b): r.r for r in T.correlation_matrix(const.limit(1)).collect()}
    assert set(single.values()) == {None}
    x = np.arange(20.0)
    y = np.sin(x) + x / 5
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0)], "temp double, humidity double")
    r = {(q.col_a, q.col_b): q.r for q in T.correlation_matrix(df).collect()}
    assert r[("temp", "humidity")] == r[("humidity", "temp")] == round(float(np.corrcoef(x, y)[0, 1]), 2)


def test_histogram_bins(spark):
    two = spark.createDataFrame([(0.0,), (10.0,)], "temp double")
    assert [r.rows for r in D.histogram(two).orderBy("bin").collect()] == [1, 0, 0, 0, 1]
    same = D.histogram(spark.createDataFrame([(3.0,), (3.0,)], "temp double")).orderBy("bin").collect()
    assert [r.rows for r in same] == [0, 0, 2, 0, 0] and same[0].lower == 2.5 and same[-1].upper == 3.5
    assert D.histogram(spark.createDataFrame([(None,)], "temp double")).count() == 0


def test_density_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    v = np.round(rng.normal(15, 6, 300), 2)
    df = spark.createDataFrame([(float(x),) for x in v] + [(None,)], "temp double")
    got = D.density_curve(df).orderBy("point").toPandas()
    n, s, lo, hi = len(v), v.std(ddof=1), v.min(), v.max()
    h = s * n ** (-0.2)
    x = lo + np.arange(200) * (hi - lo) / 199
    exp = (hi - lo) / 5 / (h * math.sqrt(2 * math.pi)) * np.exp(-((x[:, None] - v[None, :]) / h) ** 2 / 2).sum(axis=1)
    assert len(got) == 200 and np.allclose(got["x"], x) and np.allclose(got["density"], exp, rtol=1e-9)
    assert D.density_curve(spark.createDataFrame([(1.0,), (1.0,)], "temp double")).count() == 0


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([(i, "Frío", float(t)) for i, t in enumerate([1, 2, 3, 4, 100])],
                               "obs_id long, temp_band string, temp double")
    r = D.box_stats(df).first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers, r.band_order, r.n) == (2, 3, 4, 1, 4, 1, 2, 5)
    assert [x.temp for x in D.box_outliers(df).collect()] == [100.0]


def test_group_mean_ci(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 3.0), ("B", 5.0), ("C", None)], "city string, temp double")
    got = {r.city: r for r in S.group_mean_ci(df, "city", ["temp"]).collect()}
    assert set(got) == {"A", "B"}
    half = 1.96 * math.sqrt(2.0) / math.sqrt(2)
    assert got["A"].n == 2 and math.isclose(got["A"].ci_low, 2 - half) and got["B"].ci_low is None


@pytest.mark.parametrize("n", [1, 5, 200])
def test_bootstrap_interval_bounds(spark, n):
    rng = np.random.default_rng(n)
    vals = np.round(rng.normal(20, 4, n), 2)
    rows = [("A", float(v), 50.0, 1.0, 1000.0) for v in vals] + [("B", 7.0, 7.0, 7.0, 7.0)] * 3
    df = spark.createDataFrame(rows, "city string, temp double, humidity double, wind_speed double, pressure double")
    boot = {(r.city, r.measure): r for r in D.group_mean_bootstrap_ci(df).collect()}
    normal = {(r.city, r.measure): r for r in S.group_mean_ci(df).collect()}
    a = boot[("A", "temp")]
    if n == 1:
        assert a.ci_low is None and a.ci_high is None
    elif n < 30:
        assert vals.min() <= a.ci_low <= a.mean <= a.ci_high <= vals.max()
    else:
        tol = 0.3 * vals.std(ddof=1) / math.sqrt(n)
        assert abs(a.ci_low - normal[("A", "temp")].ci_low) <= tol
        assert abs(a.ci_high - normal[("A", "temp")].ci_high) <= tol
    b = boot[("B", "temp")]
    assert b.ci_low == b.ci_high == 7.0 and math.isclose(b.mean, 7.0)


def readings(spark, rows):
    return spark.createDataFrame(rows, "reading_id long, city string, temp double, humidity double, "
                                       "wind_speed double, observed_at timestamp, ingested_at timestamp")


def test_hourly_profile_pools_dates(spark):
    df = readings(spark, [(1, "V", 10.0, 80.0, 1.0, at(10, 5), at(10, 6)),
                          (2, "V", None, 70.0, 3.0, at(10, 5, day=2), at(10, 9, day=2)),
                          (3, None, 4.0, None, None, None, at(11))])
    got = {r.hour: r for r in M.hourly_profile(df).collect()}
    assert got[10].readings == 2 and got[10].temp_mean == 10.0 and got[10].humidity_mean == 75.0
    assert got[None].readings == 1
    pos = M.hourly_readings(df).collect()
    assert sorted((r.hour, r.pos) for r in pos) == [(10, 1), (10, 2)]


def test_stale_readings_and_lag(spark):
    df = readings(spark, [(1, "V", 1.0, 1.0, 1.0, at(10), at(10, 1)), (2, "V", 1.0, 1.0, 1.0, at(10), at(12)),
                          (3, "V", 1.0, 1.0, 1.0, None, at(12)), (4, None, 1.0, 1.0, 1.0, at(9), at(9, 0, 30))])
    st = {r.city: (r.readings, r.distinct_observed, r.repeats) for r in M.stale_readings(df).collect()}
    assert st == {"V": (3, 1, 1), None: (1, 1, 0)}
    lag = {r.city: r for r in M.ingestion_lag(df).collect()}
    assert lag["V"].n == 2 and lag["V"].median_lag_s == (60 + 7200) / 2 and lag["V"].late_rows == 1
    assert lag[None].median_lag_s == 30.0


def test_metric_units(spark):
    from skyfold.operators.units import metric_observations
    obs = spark.createDataFrame([(1, 1, 212.0, 10.0), (2, 2, 300.0, 3.0), (3, 3, 20.0, 5.0), (4, 9, 7.0, 1.0)],
                                "obs_id long, location_id long, temp double, wind_speed double")
    obs = obs.withColumns({c: F.col("temp") for c in ("feels_like", "temp_min", "temp_max")})
    locs = spark.createDataFrame([(1, "imperial"), (2, "standard"), (3, "metric")], "location_id long, units string")
    got = {r.obs_id: (r.temp, r.wind_speed, r.temp_max) for r in metric_observations(obs, locs).collect()}
    assert got[1][0] == 100.0 and math.isclose(got[1][1], 4.4704) and got[1][2] == 100.0
    assert math.isclose(got[2][0], 26.85) and got[2][1] == 3.0
    assert got[3] == (20.0, 5.0, 20.0) and got[4] == (7.0, 1.0, 7.0)


def test_bootstrap_of_groups_in_several_buckets(spark):
    rng = np.random.default_rng(11)
    vals = rng.normal(20, 4, 3000)  # continuous: every value distinct
    rows = [("A", float(v), 1.0, 1.0, 1.0) for v in vals] + [("B", 5.0, 1.0, 1.0, 1.0), ("B", 7.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "city string, temp double, humidity double, wind_speed double, pressure double")
    boot = {(r.city, r.measure): r for r in D.group_mean_bootstrap_ci(df, bucket_values=500).collect()}
    normal = {(r.city, r.measure): r for r in S.group_mean_ci(df).collect()}
    tol = 0.3 * vals.std(ddof=1) / math.sqrt(len(vals))
    assert abs(boot[("A", "temp")].ci_low - normal[("A", "temp")].ci_low) <= tol
    assert abs(boot[("A", "temp")].ci_high - normal[("A", "temp")].ci_high) <= tol
    assert 5.0 <= boot[("B", "temp")].ci_low <= 6.0 <= boot[("B", "temp")].ci_high <= 7.0
    assert boot[("A", "humidity")].ci_low == boot[("A", "humidity")].ci_high == 1.0
