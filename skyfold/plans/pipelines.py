"""The end-to-end runs a data team schedules, built from the jobs.

Each run cleans or ingests once, writes that result as a table, and derives
every summary from the written table, so the expensive shuffle (the
deduplication of the batch) runs once per run instead of once per summary,
and the summaries' lineage starts at a stored table.

* ``batch_run``    - landed responses -> observations and quarantine;
  raw batch -> cleaned table -> profiles, summaries, extremes, distributions;
  snapshot replaced; history appended.
* ``history_run``  - history (seeded from the snapshot when empty) -> hour
  distribution, daytime summary, extremes, correlation, intervals.
* ``monitor_run``  - monitor log -> hourly profile, readings per hour, series,
  time range, stale readings, ingestion lag, poll completeness.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession

from skyfold import schemas
from skyfold.operators import clean as C
from skyfold.operators import daytime as T
from skyfold.operators import distributions as D
from skyfold.operators import extremes as X
from skyfold.operators import monitor as M
from skyfold.operators import profile as P
from skyfold.operators import summaries as S
from skyfold.session import configure
from skyfold.sources import payloads as PL
from skyfold.sources import store
from skyfold.sources.tables import read_table, table_path
from skyfold.sources.weather_store import WeatherStore


def _write(df: DataFrame, out_dir: str, name: str, written: dict[str, str]) -> str:
    path = posixpath.join(out_dir, name)
    df.write.mode("errorifexists").parquet(path)  # a run writes into a fresh folder
    written[name] = path
    return path


def batch_run(spark: SparkSession, base_dir: str, out_dir: str,
              inserted_at: dt.datetime | None = None, store_dir: str | None = None) -> dict[str, str]:
    """Ingest, clean, profile, summarise and store one batch; returns the written tables by name.

    With ``store_dir``, the snapshot and history kept there are changed (see
    :class:`~skyfold.sources.weather_store.WeatherStore`).  Otherwise both are
    written below ``out_dir`` as the successors of those in ``base_dir``.
    """
    configure(spark)
    written: dict[str, str] = {}
    accepted, rejected = PL.ingest_observations(read_table(spark, base_dir, "responses"))
    _write(PL.observation_rows(accepted), out_dir, "ingested_observations", written)
    _write(rejected.select("response_id", "location_id", "run_id", "source", "reason"), out_dir,
           "payload_rejects", written)

    raw = read_table(spark, base_dir, "observations")
    _write(P.null_counts(raw), out_dir, "null_counts", written)
    _write(P.cleaning_audit(raw), out_dir, "cleaning_audit", written)
    cleaned = spark.read.schema(schemas.CLEAN_OBSERVATION).parquet(
        _write(C.clean_observations(raw), out_dir, "cleaned_observations", written))

    _write(S.city_summary(cleaned), out_dir, "city_weather_summary", written)
    _write(S.wind_pressure_summary(cleaned), out_dir, "wind_pressure_summary", written)
    _write(S.group_mean_ci(cleaned), out_dir, "group_mean_ci", written)
    _write(P.value_counts(cleaned, "city"), out_dir, "city_counts", written)
    _write(P.value_counts(cleaned, "temp_band"), out_dir, "temp_band_counts", written)
    _write(P.describe_column(cleaned, "humidity"), out_dir, "describe_humidity", written)
    _write(X.extremes(cleaned, [("max_temp", "temp", "max"), ("min_temp", "temp", "min"),
                                ("max_humidity", "humidity", "max")],
                      ["obs_id", "city", "temp", "humidity", "pressure", "wind_speed", "description",
                       "observed_at", "weekday", "temp_band"], [cleaned["obs_id"]]),
           out_dir, "observation_extremes", written)
    _write(D.histogram(cleaned), out_dir, "temperature_histogram", written)
    _write(D.box_stats(cleaned), out_dir, "band_box_stats", written)
    _write(D.scatter_points(cleaned), out_dir, "scatter_points", written)

    if store_dir:
        kept = WeatherStore(spark, store_dir)
        _, report = kept.replace_snapshot(cleaned)
    else:
        _, report = store.replace_snapshot(cleaned, read_table(spark, base_dir, "obs_snapshot"),
                                           posixpath.join(out_dir, "obs_snapshot"))
    if report.path:
        written["obs_snapshot"] = report.path
    if store_dir:
        _, report = kept.append_history(cleaned, inserted_at)
    else:
        _, report = store.append_history(cleaned, table_path(base_dir, "obs_history"),
                                         posixpath.join(out_dir, "obs_history_appended"), inserted_at)
    if report.path:
        written["obs_history_appended"] = report.path
    return written


def history_run(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The daytime analysis of the history; returns the written tables by name."""
    configure(spark)
    written: dict[str, str] = {}
    history = read_table(spark, base_dir, "obs_history")
    if history.isEmpty():
        history, _ = store.backfill_history_if_empty(
            history, read_table(spark, base_dir, "obs_snapshot"), posixpath.join(out_dir, "obs_history_seeded"))
    clocked = T.with_clock_fields(history.select("record_id", "city", "temp", "humidity", "observed_at"))
    _write(T.hour_distribution(clocked), out_dir, "hour_distribution", written)
    day = spark.read.parquet(_write(T.daytime_or_all(clocked), out_dir, "daytime_rows", written))
    _write(T.daytime_summary(day), out_dir, "daytime_summary", written)
    _write(T.daytime_extremes(day), out_dir, "daytime_extremes", written)
    _write(T.correlation_matrix(day), out_dir, "daytime_correlation", written)
    _write(S.group_mean_ci(day, "city", ("temp", "humidity")), out_dir, "daytime_group_means_ci", written)
    _write(D.scatter_points(day), out_dir, "daytime_scatter_points", written)
    return written


def monitor_run(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The analysis of the monitor log; returns the written tables by name."""
    configure(spark)
    written: dict[str, str] = {}
    readings = read_table(spark, base_dir, "readings")
    profile = spark.read.parquet(_write(M.hourly_profile(readings), out_dir, "hourly_profile", written))
    _write(M.hourly_series(profile), out_dir, "hourly_series", written)
    _write(M.hourly_readings(readings), out_dir, "hourly_readings", written)
    _write(M.time_range(readings), out_dir, "readings_time_range", written)
    _write(M.stale_readings(readings), out_dir, "stale_readings", written)
    _write(M.ingestion_lag(readings), out_dir, "ingestion_lag", written)
    _write(M.poll_completeness(read_table(spark, base_dir, "monitor_runs"),
                               read_table(spark, base_dir, "responses"), readings),
           out_dir, "poll_completeness", written)
    return written
