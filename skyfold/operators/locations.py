"""Observations seen from the table of locations: current conditions, daily extremes, shared city names.

``accepted`` is what :func:`skyfold.sources.payloads.accepted_observations`
returns.  Locations are matched by id, never by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.clock import utc_date
from skyfold.operators.daytime import LOCAL_OFFSET_HOURS

CONDITIONS = ("response_id", "city", "temp", "humidity", "pressure", "wind_speed", "description", "observed_at")


def latest_conditions(accepted: DataFrame, locations: DataFrame) -> DataFrame:
    """Every location with its newest accepted response, which may be older than its last, failed fetch.

    The newest has the latest ``observed_at`` (none counts as oldest), then
    the latest ``fetched_at``, then the highest id.  Its values are returned
    as they are, and a location without one has nulls.  Each map task keeps
    one row per location, so a much polled location costs little.
    """
    newest = accepted.groupBy("location_id").agg(
        F.max_by(F.struct(*CONDITIONS), F.struct("observed_at", "fetched_at", "response_id")).alias("last"))
    return (locations.select("location_id", "name", "units").join(newest, "location_id", "left")
                     .select("location_id", "name", "units", *[F.col(f"last.{c}") for c in CONDITIONS]))


def daily_extremes(accepted: DataFrame, locations: DataFrame,
                   default_offset_minutes: int = int(LOCAL_OFFSET_HOURS * 60)) -> DataFrame:
    """Daily high and low of each location, with the earliest time of each, by the location's own calendar day.

    A location without an offset, or missing from ``locations``, gets the
    default one.  Offsets are whole minutes, so responses are first reduced to
    one row for each location and minute; the join then sees no more rows of a
    much polled location than there are minutes.
    """
    at = F.unix_micros("observed_at")
    minutes = (accepted.where(F.col("temp").isNotNull() & F.col("observed_at").isNotNull())
                       .groupBy("location_id", F.floor(at / F.lit(60_000_000)).alias("minute"))
                       .agg(F.max(F.struct("temp", (-at).alias("at"))).alias("high"),
                            F.min(F.struct("temp", at.alias("at"))).alias("low")))
    offset = F.coalesce("utc_offset_minutes", F.lit(default_offset_minutes))
    local = F.timestamp_seconds((F.col("minute") + offset) * 60)
    return (minutes.join(locations.select("location_id", "utc_offset_minutes", "units"), "location_id", "left")
                   .groupBy("location_id", utc_date(local).alias("local_date"))
                   .agg(F.max("high").alias("high"), F.min("low").alias("low"), F.first("units").alias("units"))
                   .select("location_id", "local_date", "units",
                           F.col("high.temp").alias("high"), F.timestamp_micros(-F.col("high.at")).alias("high_at"),
                           F.col("low.temp").alias("low"), F.timestamp_micros("low.at").alias("low_at")))


def ambiguous_cities(accepted: DataFrame, locations: DataFrame) -> DataFrame:
    """City names that the service returned for two or more locations, one row for each of those locations.

    Names are compared as exact text, as the summaries group them.
    """
    held = (accepted.where(F.col("city").isNotNull()).groupBy("city", "location_id")
                    .agg(F.count_distinct("response_id").alias("responses")))
    shared = (held.withColumn("locations", F.count(F.lit(1)).over(Window.partitionBy("city")))
                  .where(F.col("locations") > 1))
    return (shared.join(locations.select("location_id", "country", "latitude", "longitude"), "location_id", "left")
                  .select("city", "location_id", "locations", "responses", "country", "latitude", "longitude"))
