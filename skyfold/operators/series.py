"""Observations of each location in time order: even hourly series and falling pressure.

Both look only a few hours around an observation.  A location's observations
are therefore dealt over days, each with the hours it needs of its neighbour,
so a much polled location is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.clock import utc_date

_SECOND = 1_000_000  # microseconds


def distinct_observations(accepted: DataFrame, measure: str) -> DataFrame:
    """``location_id, observed_at`` and the measure, once for each time: that of the lowest response id."""
    return (accepted.where(F.col(measure).isNotNull() & F.col("observed_at").isNotNull())
                    .groupBy("location_id", "observed_at").agg(F.min_by(measure, "response_id").alias(measure)))


def _shifted(column: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(column) + F.lit(seconds * _SECOND))


def by_day(observations: DataFrame, seconds: int) -> DataFrame:
    """Each observation under its own date ``day``, and again under that ``seconds`` away if it is another."""
    days = F.array_distinct(F.array(utc_date("observed_at"), utc_date(_shifted("observed_at", seconds))))
    return observations.withColumn("day", F.explode(days))


def hourly_temperatures(accepted: DataFrame, locations: DataFrame, longest_gap_hours: int = 6) -> DataFrame:
    """Temperature of each location at every full UTC hour that lies between two observations close enough.

    The value lies on the straight line in time between the observations
    before and after the hour; one exactly on the hour gives its own.
    """
    gap = longest_gap_hours * 3600
    days = by_day(distinct_observations(accepted, "temp"), -gap)
    order = Window.partitionBy("location_id", "day").orderBy("observed_at")
    pairs = (days.withColumn("next", F.lead(F.struct("observed_at", "temp")).over(order))
                 .where(F.col("day") == utc_date("observed_at")))
    start, end = F.unix_micros("observed_at"), F.unix_micros("next.observed_at")
    hour = 3600 * _SECOND
    # Hours from this observation up to, but not including, the next one.
    first = F.expr(f"floor((unix_micros(observed_at) + {hour - 1}) / {hour})")
    last = F.when(end - start <= gap * _SECOND, F.expr(f"floor((unix_micros(next.observed_at) - 1) / {hour})"))
    last = F.coalesce(last, F.when(start % hour == 0, first))
    hours = pairs.where(last >= first).withColumn("hour_at", F.explode(F.sequence(first * F.lit(hour), last * F.lit(hour), F.lit(hour))))
    exact = F.col("hour_at") == start
    share = (F.col("hour_at") - start) / (end - start)
    return (hours.join(locations.select("location_id", "units"), "location_id", "left")
                 .select("location_id", F.timestamp_micros("hour_at").alias("hour_at"), "units",
                         F.when(exact, F.col("temp")).otherwise(F.col("temp") + (F.col("next.temp") - F.col("temp")) * share).alias("temp"),
                         F.col("observed_at").alias("before_at"),
                         F.when(exact, F.col("observed_at")).otherwise(F.col("next.observed_at")).alias("after_at")))


#: Fall of pressure that raises an alert, and the time it may take.
ALERT_FALL = 6.0
ALERT_HOURS = 3


def pressure_drops(observations: DataFrame, fall: float = ALERT_FALL, hours: int = ALERT_HOURS) -> DataFrame:
    """Observations whose location had a pressure at least ``fall`` higher within the ``hours`` before.

    ``observations`` comes from :func:`distinct_observations`.
    """
    span = hours * 3600
    days = by_day(observations, span)
    before = (Window.partitionBy("location_id", "day").orderBy(F.unix_micros("observed_at"))
                    .rangeBetween(-span * _SECOND, -1))
    peak = F.max(F.struct("pressure", "observed_at")).over(before)
    return (days.withColumn("peak", peak).where(F.col("day") == utc_date("observed_at"))
                .where(F.col("peak.pressure") - F.col("pressure") >= fall)
                .select("location_id", "observed_at", "pressure", F.col("peak.pressure").alias("peak_pressure"),
                        F.col("peak.observed_at").alias("peak_at"), (F.col("peak.pressure") - F.col("pressure")).alias("fall")))
