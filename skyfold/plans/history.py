"""Jobs over the observation history: daytime analysis and history checks."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import daytime as T
from skyfold.operators import distributions as D
from skyfold.operators import forecast
from skyfold.operators import history as H
from skyfold.operators import summaries as S
from skyfold.operators.extremes import first_n
from skyfold.session import configure, run_dir
from skyfold.sources import store
from skyfold.sources.tables import read_table


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "obs_history")


def analysed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history the daytime analysis reads, seeded from the snapshot when empty."""
    hist = history(spark, base_dir)
    if not hist.isEmpty():
        return hist
    snap = read_table(spark, base_dir, "obs_snapshot")
    seeded, report = store.backfill_history_if_empty(
        hist, snap, posixpath.join(run_dir(spark, "obs_history"), "table"))
    return seeded


def _clocked(rows: DataFrame) -> DataFrame:
    cols = rows.select("record_id", "city", "temp", "humidity", "observed_at")
    return T.with_clock_fields(cols)


def daytime(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.daytime_or_all(_clocked(history(spark, base_dir)))


def hour_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows per UTC and per local hour, before the daytime filter."""
    return T.hour_distribution(_clocked(history(spark, base_dir)))


def daytime_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daytime history rows (or all rows when none is) with their clock fields."""
    return daytime(spark, base_dir).select("record_id", "city", "temp", "humidity", "observed_at",
                                           "local_at", "hour_utc", "hour_local")


def daytime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city temperature and humidity mean, min and max over daytime history rows; seeds an empty history."""
    return T.daytime_summary(T.daytime_or_all(_clocked(analysed_history(spark, base_dir))))


def daytime_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hottest, coldest, most and least humid daytime rows."""
    return T.daytime_extremes(daytime(spark, base_dir))


def daytime_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature-humidity correlation matrix over daytime rows, long form."""
    return T.correlation_matrix(daytime(spark, base_dir))


def daytime_group_means_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature and humidity per city over daytime rows with 95% normal intervals."""
    return S.group_mean_ci(daytime(spark, base_dir), "city", ("temp", "humidity"))


def daytime_scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature-humidity points per city over daytime rows with repeat counts."""
    return D.scatter_points(daytime(spark, base_dir))


def first_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first three history rows in store order."""
    return first_n(history(spark, base_dir).select("record_id", "city", "wind_speed", "pressure", "inserted_at"),
                   3, [F.col("record_id")])


def sorted_history_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four analysed columns of every history row, numbered in time order."""
    return H.sorted_projection(history(spark, base_dir))


def history_reappends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations appended to history by more than one run."""
    return H.reappends(history(spark, base_dir))


def late_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows stored more than a day after observation."""
    return H.late_rows(history(spark, base_dir))


def history_daily_city_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily per-city summary over history, each observation counted once."""
    return H.daily_city_summary(history(spark, base_dir))


def temperature_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat waves and cold spells: unbroken runs of days with a city's daily high in one temperature band."""
    return H.temperature_spells(history(spark, base_dir))


def snapshot_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot city: how far its snapshot lags the latest history and monitor observations."""
    configure(spark)
    return H.snapshot_freshness(read_table(spark, base_dir, "obs_snapshot"), history(spark, base_dir),
                                read_table(spark, base_dir, "readings"))


def temperature_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of the newest 30 days of history by a model that never saw them.

    The model, the forecast and the mean absolute errors of forecast and
    baseline are written to ``model``, ``forecast`` and ``errors`` in a
    folder of the run below the shared one.
    """
    folder = run_dir(spark, "temperature_forecast")

    def written(frame: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(folder, name)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    parts = forecast.split_history(history(spark, base_dir))
    model = written(forecast.fit(parts.past), "model")
    rows = parts.recent.select("obs_id", "city", "observed_at", F.col("temp").alias("actual"))
    result = written(forecast.predict(rows, model), "forecast")
    written(forecast.mean_errors(result), "errors")
    return result
