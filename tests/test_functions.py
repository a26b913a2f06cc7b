"""Column functions: coercion, rounding, clock fields, labels."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from skyfold.functions import (mean_half_even, round_half_even, shift_to_local, temperature_band, to_number,
                               utc_date, utc_hour, value_label, weekday_name)

UTC = dt.timezone.utc


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_to_number_reads_only_decimal_text(spark):
    values = ["21.5", " 21.5 ", "21.50", "\t7\n", "-3.", ".5", "1e3", "+2E-1",
              "n/a", "", "NaN", "--", "N/D", "null", "1d", "inf", "1,5", None]
    got = [r[0] for r in one_col(spark, values, "string").select(to_number("v")).collect()]
    assert got[:8] == [21.5, 21.5, 21.5, 7.0, -3.0, 0.5, 1000.0, 0.2]
    assert got[8:] == [None] * 10


def test_to_number_turns_nan_into_null(spark):
    df = one_col(spark, [1.5, float("nan"), None], "double")
    assert [r[0] for r in df.select(to_number("v", df.schema["v"].dataType)).collect()] == [1.5, None, None]


def test_round_half_even_matches_pandas(spark):
    got = [r[0] for r in one_col(spark, [0.125, 2.675, 1.005, -0.125, None], "double")
           .select(round_half_even("v")).collect()]
    assert got == [0.12, 2.68, 1.0, -0.12, None]


def test_mean_half_even_decides_exact_halves(spark):
    # 0.125 = (0.12 + 0.13) / 2 exactly, so it goes to the even 0.12.
    df = spark.createDataFrame([("a", 0.12), ("a", 0.13), ("b", 0.13), ("b", 0.14), ("c", None)], "g string, v double")
    got = {r.g: r.m for r in df.groupBy("g").agg(mean_half_even("v").alias("m")).collect()}
    assert got == {"a": 0.12, "b": 0.14, "c": None}


def test_temperature_band_edges(spark):
    temps = [9.99, 10.0, 17.99, 18.0, 24.99, 25.0, 29.99, 30.0, None]
    got = [r[0] for r in one_col(spark, temps, "double").select(temperature_band("v")).collect()]
    assert got == ["Frío Extremo", "Frío", "Frío", "Templado", "Templado", "Cálido", "Cálido",
                   "Calor Extremo", None]


def test_weekday_is_utc_whatever_the_session_zone(spark):
    times = [dt.datetime(2024, 1, 1, 2, 0, tzinfo=UTC), dt.datetime(2024, 1, 3, 12, 0, tzinfo=UTC), None]
    df = one_col(spark, times, "timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        got = [tuple(r) for r in df.select(weekday_name("v"), utc_hour("v"), utc_date("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [("Lunes", 2, dt.date(2024, 1, 1)), ("Miércoles", 12, dt.date(2024, 1, 3)), (None, None, None)]


def test_local_clock_is_five_hours_behind(spark):
    times = [dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC) for h, m, s in [(12, 59, 59), (13, 0, 0), (23, 59, 59), (0, 0, 0)]]
    df = one_col(spark, times, "timestamp").select(shift_to_local("v").alias("l"))
    assert dict(df.dtypes)["l"] == "timestamp_ntz"
    assert [r.l.hour for r in df.collect()] == [7, 8, 18, 19]


def test_value_label_rounds_on_the_exact_value(spark):
    got = [r[0] for r in one_col(spark, [16.25, 7.0, -0.04, 11.65, 1234.55, None], "double")
           .select(value_label("v")).collect()]
    assert got == ["16.2°C", "7.0°C", "-0.0°C", "11.7°C", "1234.5°C", None]
    assert [format(x, ".1f") for x in (16.25, 11.65, 1234.55)] == ["16.2", "11.7", "1234.5"]
    assert math.isclose(11.65, 11.65)


def test_parse_timestamp_and_stamp(spark):
    import pytest
    from pyspark.errors import PySparkException
    from skyfold.functions import parse_timestamp, stamp_time
    df = one_col(spark, ["2025-01-02 03:04:05"], "string")
    assert df.select(parse_timestamp("v")).first()[0] == dt.datetime(2025, 1, 2, 3, 4, 5)
    with pytest.raises(Exception):
        one_col(spark, ["not a time"], "string").select(parse_timestamp("v")).collect()
    stamps = spark.range(50).repartition(4).select(stamp_time().alias("s")).distinct().count()
    assert stamps == 1
    fixed = dt.datetime(2025, 1, 1, tzinfo=UTC)
    assert spark.range(1).select(stamp_time(fixed)).first()[0] == dt.datetime(2025, 1, 1)


def test_json_paths_and_unit_symbol(spark):
    from skyfold.functions import json_path_present, json_path_text, unit_symbol
    # A made-up payload fragment.
    df = one_col(spark, ['{"main": {"temp": null, "humidity": 80}, "weather": [{"description": "nubes"}]}',
                         "{cut", None], "string")
    got = [tuple(r) for r in df.select(json_path_text("v", "$.main.humidity"), json_path_present("v", "$.main.temp"),
                                       json_path_present("v", "$.clouds.all"),
                                       json_path_text("v", "$.weather[0].description")).collect()]
    assert got == [("80", True, False, "nubes"), (None, False, False, None), (None, False, False, None)]
    units = one_col(spark, ["metric", "imperial", "standard"], "string").select(unit_symbol("v"))
    assert [r[0] for r in units.collect()] == ["°C", "°F", "°F"]
