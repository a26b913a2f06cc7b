"""Analysis of the observation history (appended run by run, repeats kept)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions import mean_half_even, round_half_even, temperature_band, utc_date
from skyfold.operators.clean import drop_incomplete
from skyfold.operators.ordering import positions
from skyfold.schemas import OBSERVATION_COLUMNS


def reappends(history: DataFrame) -> DataFrame:
    """Observations appended by more than one run, with the first and last insert times."""
    return (history.groupBy("obs_id")
                   .agg(F.count(F.lit(1)).alias("appends"),
                        F.min("inserted_at").alias("first_inserted_at"),
                        F.max("inserted_at").alias("last_inserted_at"))
                   .where(F.col("appends") >= 2))


def late_rows(history: DataFrame, hours: float = 24.0) -> DataFrame:
    """Rows stored more than ``hours`` after their observation, with the delay in hours."""
    delay = (F.unix_micros("inserted_at") - F.unix_micros("observed_at")).cast("double") / F.lit(3.6e9)
    return (history.where(F.col("observed_at").isNotNull())
                   .select("record_id", "obs_id", "city", "observed_at", "inserted_at", delay.alias("delay_hours"))
                   .where(F.col("delay_hours") > F.lit(hours)))


def first_appends(history: DataFrame) -> DataFrame:
    """One row per obs_id: the one stored first (lowest record_id)."""
    cols = [c for c in history.columns if c != "obs_id"]
    firsts = history.groupBy("obs_id").agg(F.min_by(F.struct(*cols), F.col("record_id")).alias("r"))
    return firsts.select("obs_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def compacted(history: DataFrame) -> DataFrame:
    """Each observation once: its row with the lowest record_id, with the first note that any of its rows has.

    Only ``obs_id`` tells observations apart.  Rows are combined on the map
    side before the one shuffle, so an observation appended by very many runs
    costs little.
    """
    rest = [c for c in history.columns if c not in ("obs_id", "note")]
    once = history.groupBy("obs_id").agg(
        F.min_by(F.struct(*rest), F.col("record_id")).alias("row"),
        F.min_by("note", F.when(F.col("note").isNotNull(), F.col("record_id"))).alias("note"))
    return once.select(*[F.col(c) if c in ("obs_id", "note") else F.col(f"row.{c}") for c in history.columns])


def history_of_runs(accepted: DataFrame) -> DataFrame:
    """The history that batch runs leave behind when each cleans and appends its own accepted payloads.

    A run drops rows without city, temperature or description and keeps the
    lowest id of rows that are equal otherwise; equal rows of different runs
    all stay.  ``inserted_at`` is the time a run's last payload landed.
    Returns the history's columns with ``run_id`` and ``fetched_at``.
    """
    measured = [c for c in OBSERVATION_COLUMNS if c != "obs_id"]
    rows = drop_incomplete(accepted.withColumnRenamed("response_id", "obs_id"))
    kept = rows.groupBy("run_id", *measured).agg(F.min("obs_id").alias("obs_id"),
                                                 F.min_by("fetched_at", "obs_id").alias("fetched_at"))
    ended = accepted.groupBy("run_id").agg(F.max("fetched_at").alias("inserted_at"))
    return (kept.join(ended, "run_id")
                .select(F.col("obs_id").alias("record_id"), *OBSERVATION_COLUMNS, "inserted_at",
                        F.lit(None).cast("string").alias("note"), "run_id", "fetched_at"))


def newest_run(history: DataFrame) -> int | None:
    """The run that fetched last among those with rows; of two at the same time, the higher id."""
    return history.agg(F.max_by("run_id", F.struct("fetched_at", "run_id"))).first()[0]


def temperature_spells(history: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a city's daily high stayed in one temperature band.

    A day is a UTC date with rows; a date without rows ends a run.  Rows
    without a time or a temperature (null or NaN) say nothing about a day.
    History is first reduced to one high for each city and day, so the window
    sees a city's calendar, however many rows it has.  Within a city and band,
    the date less its rank is the same for dates in a row.
    """
    day = utc_date("observed_at")
    highs = (history.where(F.col("observed_at").isNotNull() & F.col("temp").isNotNull() & ~F.isnan("temp"))
                    .groupBy("city", day.alias("day")).agg(F.max("temp").alias("high"))
                    .withColumn("temp_band", temperature_band("high")))
    rank = F.row_number().over(Window.partitionBy("city", "temp_band").orderBy("day"))
    return (highs.withColumn("run", F.date_sub("day", rank))
                 .groupBy("city", "temp_band", "run")
                 .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"),
                      F.count(F.lit(1)).alias("days"), F.max("high").alias("peak"))
                 .select("city", "start_date", "end_date", "days", "temp_band", "peak"))


def daily_city_summary(history: DataFrame) -> DataFrame:
    """Per city and UTC date: observations counted once, temperature and humidity statistics."""
    once = first_appends(history.where(F.col("observed_at").isNotNull())
                                .select("obs_id", "record_id", "city", "temp", "humidity", "observed_at"))
    r2 = round_half_even
    return (once.groupBy("city", utc_date("observed_at").alias("obs_date"))
                .agg(F.count(F.lit(1)).alias("observations"),
                     mean_half_even("temp").alias("temp_mean"), r2(F.min("temp")).alias("temp_min"),
                     r2(F.max("temp")).alias("temp_max"), mean_half_even("humidity").alias("humidity_mean")))


def sorted_projection(history: DataFrame) -> DataFrame:
    """city, temp, humidity and observed_at numbered in time order (missing times first)."""
    cols = history.select("record_id", "city", "temp", "humidity", "observed_at")
    ranked = positions(cols, [], [F.col("observed_at").asc_nulls_first(), F.col("record_id")])
    return ranked.select("pos", "record_id", "city", "temp", "humidity", "observed_at")


def snapshot_freshness(snapshot: DataFrame, history: DataFrame, readings: DataFrame) -> DataFrame:
    """Per snapshot city: its snapshot time against the latest history and monitor observations.

    Each table is reduced to one row per city before the joins, so the joins
    never see more rows than there are cities.  The lags are in hours,
    positive when the snapshot is older; null when either time is missing.
    """
    def latest(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("city").isNotNull()).groupBy("city")
                  .agg(F.max("observed_at").alias(name)))

    hours = lambda later, earlier: (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3.6e9)
    snap = snapshot.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("snapshot_rows"), F.max("observed_at").alias("snapshot_observed_at"))
    out = (snap.join(latest(history, "history_observed_at"), "city", "left")
               .join(latest(readings, "readings_observed_at"), "city", "left"))
    return out.select("city", "snapshot_rows", "snapshot_observed_at", "history_observed_at",
                      "readings_observed_at",
                      hours(F.col("history_observed_at"), F.col("snapshot_observed_at")).alias("history_lag_hours"),
                      hours(F.col("readings_observed_at"), F.col("snapshot_observed_at")).alias("readings_lag_hours"))
