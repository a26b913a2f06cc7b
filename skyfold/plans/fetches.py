"""Jobs over the landed fetch attempts: ingest, quarantine and fetch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import fetchlog as FL
from skyfold.operators import locations as L
from skyfold.operators import units as U
from skyfold.operators.neighbours import nearest_locations
from skyfold.operators.outages import service_outages as service_outages_of
from skyfold.operators.series import hourly_temperatures
from skyfold.session import configure
from skyfold.sources import payloads as PL
from skyfold.sources.tables import read_table


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "responses")


def ingest_payloads_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observation rows from every accepted payload."""
    accepted, _ = PL.ingest_observations(responses(spark, base_dir))
    return PL.observation_rows(accepted)


def payload_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful fetches whose payload cannot become an observation, with the reason."""
    _, rejected = PL.ingest_observations(responses(spark, base_dir))
    return rejected.select("response_id", "location_id", "run_id", "reason")


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined fetches per source and reason."""
    _, rejected = PL.ingest_observations(responses(spark, base_dir))
    return FL.reject_reason_counts(rejected)


def returned_name_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations whose returned name differs from the requested spelling."""
    accepted, _ = PL.ingest_observations(responses(spark, base_dir))
    return FL.returned_name_mismatches(accepted)


def reading_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitor polls with status 200 whose body cannot become a reading."""
    _, rejected = PL.ingest_readings(responses(spark, base_dir))
    return rejected.select("response_id", "run_id", "reason")


def fetch_attempt_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final outcome of each batch fetch of a location in a run."""
    return FL.attempt_outcomes(responses(spark, base_dir))


def fetch_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch attempts per location split by outcome class."""
    return FL.error_summary(responses(spark, base_dir))


def metric_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted payloads as observations with every measure in metric units."""
    accepted, _ = PL.ingest_observations(responses(spark, base_dir))
    metric = U.metric_observations(
        accepted.select(F.col("response_id").alias("obs_id"), "location_id", "city", "temp", "feels_like",
                        "temp_min", "temp_max", "humidity", "pressure", "description", "wind_speed",
                        "cloud_pct", "observed_at"),
        read_table(spark, base_dir, "locations"))
    return metric.select("obs_id", "location_id", "units", "city", "temp", "feels_like", "temp_min", "temp_max",
                         "humidity", "pressure", "description", "wind_speed", "cloud_pct", "observed_at")


def monitor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted monitor polls as monitor-log rows: what the readings stream appends, in one batch."""
    accepted, _ = PL.ingest_readings(responses(spark, base_dir))
    return PL.reading_rows(accepted)


def location_fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: batch runs that succeeded, failed for good or ran out of attempts."""
    return FL.location_fetch_health(responses(spark, base_dir))


def metric_city_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature and humidity statistics per city over the unit-normalised ingested observations."""
    from skyfold.operators.summaries import city_summary
    metric = metric_observations(spark, base_dir)
    return city_summary(metric.where(F.col("city").isNotNull() & F.col("temp").isNotNull()))


def _accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted payloads of batch runs and monitor polls, with the time they landed."""
    return PL.accepted_observations(responses(spark, base_dir), ("response_id", "location_id", "fetched_at"))


def latest_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current conditions of every location from its newest usable response."""
    return L.latest_conditions(_accepted(spark, base_dir), read_table(spark, base_dir, "locations"))


def location_daily_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily high and low of each location with their times, by its own calendar day."""
    return L.daily_extremes(_accepted(spark, base_dir), read_table(spark, base_dir, "locations"))


def ambiguous_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned city names that stand for several locations."""
    return L.ambiguous_cities(_accepted(spark, base_dir), read_table(spark, base_dir, "locations"))


def service_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which the weather service itself was down."""
    return service_outages_of(responses(spark, base_dir))


def even_hourly_temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Even hourly temperature series of each location, short gaps interpolated."""
    return hourly_temperatures(_accepted(spark, base_dir), read_table(spark, base_dir, "locations"))


def fallback_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three nearest other locations that have delivered weather, for each location."""
    return nearest_locations(read_table(spark, base_dir, "locations"), _accepted(spark, base_dir))
