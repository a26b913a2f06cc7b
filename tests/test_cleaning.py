"""Cleaning stages, profiles and audits on small tables built here."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.operators import clean as C
from skyfold.operators import profile as P
from skyfold.operators import summaries as S

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, 10, 0, tzinfo=UTC)


def raw(spark, rows):
    """Raw observation rows: (obs_id, city, temp, humidity, description), other measures fixed."""
    full = [(i, c, t, 1.0, 0.5, 2.0, h, "1000", d, 3.0, 40.0, T0) for i, c, t, h, d in rows]
    return spark.createDataFrame(full, schemas.OBSERVATIONS)


def test_stages_in_order(spark):
    df = raw(spark, [
        (1, "Bogota", "21.5", "80", "nubes"),
        (2, "Bogota", "21.50", "80", "nubes"),      # same record once coerced
        (3, "Bogota", "n/a", "80", "nubes"),        # temperature unreadable
        (4, None, "20", "80", "nubes"),             # no city
        (5, "Cali", "25", "n/a", "lluvia"),         # humidity unreadable: kept
        (6, "Cali", "25", None, None),              # no description
    ])
    out = C.clean_observations(df).orderBy("obs_id").collect()
    assert [r.obs_id for r in out] == [1, 5]
    assert out[0].temp == 21.5 and out[0].temp_band == "Templado" and out[0].weekday == "Sábado"
    assert out[1].humidity is None
    audit = {r.stage: (r.rows, r.removed) for r in P.cleaning_audit(df).collect()}
    assert audit == {"input": (6, 0), "required": (4, 2), "parsed": (3, 1), "deduplicated": (2, 1)}
    assert P.duplicate_count(C.parsed_observations(df)).first().duplicates == 1


def test_deduplication_keeps_lowest_id_with_nulls_equal(spark):
    df = raw(spark, [(9, "Lima", "10", None, "sol"), (4, "Lima", "10", None, "sol")])
    out = C.clean_observations(df).collect()
    assert [r.obs_id for r in out] == [4]


def test_cleaning_is_idempotent(spark, sf0001):
    from skyfold.sources.tables import read_table
    once = C.clean_observations(read_table(spark, sf0001, "observations"))
    back = once.select(*[F.col(c).cast("string") if c in ("temp", "humidity", "pressure") else F.col(c)
                         for c in schemas.OBSERVATION_COLUMNS])
    twice = C.clean_observations(back)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_null_counts_count_nan_but_not_text(spark):
    rows = [(1, "A", "n/a", float("nan"), 1.0, 1.0, "", "1", "x", None, 1.0, T0),
            (2, None, None, 1.0, 1.0, 1.0, "5", None, "x", 2.0, 1.0, None)]
    df = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    got = {r.column_name: (r.nulls_before, r.nulls_after) for r in P.null_counts(df).collect()}
    assert got["temp"] == (1, 0) and got["city"] == (1, 0) and got["feels_like"] == (1, 1)
    assert got["humidity"] == (0, 0) and got["wind_speed"] == (1, 1) and got["observed_at"] == (1, 0)
    assert len(got) == 12


def test_schema_profile_types_and_counts(spark, sf0001):
    from skyfold.sources.tables import read_table
    df = read_table(spark, sf0001, "observations")
    prof = P.schema_profile(df).orderBy("position").collect()
    assert [r.data_type for r in prof] == ["bigint", "string", "string", "double", "double", "double",
                                           "string", "string", "string", "double", "double", "timestamp"]
    pdf = df.toPandas()
    assert prof[1].non_null == pdf["city"].notna().sum()
    assert {r.total_rows for r in prof} == {len(pdf)}


def test_describe_column_quartiles_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,), (float("nan"),)], "humidity double")
    got = {r.statistic: r.value for r in P.describe_column(df, "humidity").collect()}
    assert got["count"] == 4 and got["25%"] == 1.75 and got["50%"] == 3.0 and got["75%"] == 5.5
    assert got["min"] == 1.0 and got["max"] == 10.0
    assert abs(got["std"] - pd.Series([1, 2, 4, 10]).std()) < 1e-12
    empty = {r.statistic: r.value for r in P.describe_column(df.where("false"), "humidity").collect()}
    assert empty == {"count": 0.0, "mean": None, "std": None, "min": None, "25%": None, "50%": None,
                     "75%": None, "max": None}
    single = {r.statistic: r.value for r in P.describe_column(df.limit(1), "humidity").collect()}
    assert single["std"] is None and single["50%"] == 1.0


def test_city_summary_single_row_has_no_deviation(spark):
    df = spark.createDataFrame([("Quito", 12.346, 80.0)], "city string, temp double, humidity double")
    r = S.city_summary(df).first()
    assert (r.temp_mean, r.temp_min, r.temp_max, r.humidity_mean, r.humidity_std) == (12.35, 12.35, 12.35, 80.0, None)


def test_describe_all_matches_pandas(spark, sf0001):
    from skyfold.sources.tables import read_table
    df = read_table(spark, sf0001, "observations")
    got = {(r.column_name, r.statistic): r for r in P.describe_all(df).collect()}
    pdf = df.toPandas()
    for c in ["feels_like", "wind_speed", "obs_id"]:
        d = pdf[c].astype(float).describe()
        for stat in ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]:
            assert abs(got[(c, stat)].num_value - d[stat]) <= 1e-9 * max(1.0, abs(d[stat])), (c, stat)
    for c in ["city", "temp", "description"]:
        vc = pdf[c].dropna().value_counts()
        assert got[(c, "count")].num_value == pdf[c].notna().sum()
        assert got[(c, "unique")].num_value == len(vc)
        assert got[(c, "freq")].num_value == vc.iloc[0]
        assert vc[got[(c, "top")].text_value] == vc.iloc[0]
    ts = pd.to_datetime(pdf["observed_at"].dropna(), utc=True)
    q = ts.quantile(0.5)
    median = pd.Timestamp(got[("observed_at", "50%")].time_value)
    median = median.tz_localize("UTC") if median.tzinfo is None else median.tz_convert("UTC")
    assert abs((median - q).total_seconds()) <= 1e-6
    micros = [int(t.value // 1000) for t in ts]
    exact_mean = pd.Timestamp(sum(micros) // len(micros), unit="us", tz="UTC")
    mean = pd.Timestamp(got[("observed_at", "mean")].time_value)
    mean = mean.tz_localize("UTC") if mean.tzinfo is None else mean.tz_convert("UTC")
    assert abs((mean - exact_mean).total_seconds()) <= 1e-6
    assert ("observed_at", "std") not in got


def test_describe_all_approx_within_tolerance(spark, sf001):
    from skyfold.sources.tables import read_table
    df = read_table(spark, sf001, "observations")
    exact = {(r.column_name, r.statistic): r for r in P.describe_all(df).collect()}
    approx = {(r.column_name, r.statistic): r for r in P.describe_all(df, approx=True).collect()}
    assert exact.keys() == approx.keys()
    pdf = df.toPandas()
    for c in ["feels_like", "wind_speed"]:
        vals = pdf[c].dropna().sort_values().to_numpy()
        n = len(vals)
        for p, stat in [(0.25, "25%"), (0.5, "50%"), (0.75, "75%")]:
            v = approx[(c, stat)].num_value
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - p * (n - 1)) for r in ranks) <= 0.01 * n
    for c in ["city", "description"]:
        e, a = exact[(c, "unique")].num_value, approx[(c, "unique")].num_value
        assert abs(a - e) <= 0.05 * e
        assert approx[(c, "freq")].num_value == exact[(c, "freq")].num_value


def test_profiles_of_an_empty_batch(spark):
    empty = spark.createDataFrame([], schemas.OBSERVATIONS)
    rows = {(r.column_name, r.statistic): r for r in P.describe_all(empty).collect()}
    assert rows[("feels_like", "count")].num_value == 0 and rows[("feels_like", "mean")].num_value is None
    assert rows[("city", "unique")].num_value == 0 and rows[("city", "top")].text_value is None
    assert rows[("observed_at", "count")].num_value == 0 and rows[("observed_at", "max")].time_value is None
    assert {r.stage: r.rows for r in P.cleaning_audit(empty).collect()} == {
        "input": 0, "required": 0, "parsed": 0, "deduplicated": 0}
    assert P.duplicate_count(C.parsed_observations(empty)).first().duplicates == 0
    assert C.clean_observations(empty).count() == 0
    assert S.city_summary(C.clean_observations(empty)).count() == 0
