"""Jobs over the monitor log and the monitor runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import monitor as M
from skyfold.plans.fetches import monitor_readings
from skyfold.session import configure
from skyfold.sources.tables import read_table


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "readings")


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour-of-day profile of the monitor log, all cities pooled, ordered by hour."""
    return M.hourly_profile(readings(spark, base_dir)).orderBy("hour")


def hourly_profile_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour-of-day profile per city."""
    return M.hourly_profile(readings(spark, base_dir), ["city"])


def hourly_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each timed reading with its hour and position within the hour."""
    return M.hourly_readings(readings(spark, base_dir))


def hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per hour with its printed label."""
    return M.hourly_series(M.hourly_profile(readings(spark, base_dir)))


def readings_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and time span of the monitor log."""
    return M.time_range(readings(spark, base_dir))


def stale_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, polls that returned an observation already seen."""
    return M.stale_readings(readings(spark, base_dir))


def ingestion_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, delay between observation and storage of readings."""
    return M.ingestion_lag(readings(spark, base_dir))


def poll_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monitor run, polls planned, landed, succeeded and stored."""
    configure(spark)
    return M.poll_completeness(read_table(spark, base_dir, "monitor_runs"),
                               read_table(spark, base_dir, "responses"),
                               read_table(spark, base_dir, "readings"))


def missing_poll_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled poll times at which nothing landed and nothing was stored."""
    configure(spark)
    return M.missing_polls(read_table(spark, base_dir, "monitor_runs"), read_table(spark, base_dir, "responses"),
                           read_table(spark, base_dir, "readings"))


def monitor_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each monitor run saw, from the stored log and from polls that only landed."""
    return M.session_summary(read_table(spark, base_dir, "monitor_runs"), readings(spark, base_dir),
                             monitor_readings(spark, base_dir))
