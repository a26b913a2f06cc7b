"""Analysis of the monitor log (one row per successful poll)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions import mean_half_even, nan_to_null, round_half_even, utc_hour
from skyfold.operators.ordering import counted_values, exact_quantiles, positions


def hourly_profile(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean temperature, humidity and wind and reading count per UTC hour of day.

    All dates (and, by default, all cities) are pooled; hours with no reading
    give no row and a missing time forms a null hour.  Means skip nulls and
    are rounded to 2 decimals; the count includes rows with null measures.
    """
    return (readings.groupBy(*keys, utc_hour("observed_at").alias("hour"))
                    .agg(mean_half_even("temp").alias("temp_mean"),
                         mean_half_even("humidity").alias("humidity_mean"),
                         mean_half_even("wind_speed").alias("wind_mean"),
                         F.count(F.lit(1)).alias("readings")))


def hourly_series(profile: DataFrame) -> DataFrame:
    """Hour, mean temperature and its printed label ('16.2°C'), for hours that exist."""
    from skyfold.functions.labels import value_label
    return (profile.where(F.col("hour").isNotNull())
                   .select("hour", "temp_mean", value_label("temp_mean", "°C", 1).alias("label")))


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Every timed reading with its hour and its position within the hour in time order."""
    timed = (readings.where(F.col("observed_at").isNotNull())
                     .select(utc_hour("observed_at").alias("hour"), "reading_id", "observed_at",
                             "temp", "humidity"))
    ranked = positions(timed, ["hour"], [F.col("observed_at"), F.col("reading_id")])
    return ranked.select("hour", "pos", "reading_id", "observed_at", "temp", "humidity")


def time_range(readings: DataFrame) -> DataFrame:
    """Row count with the earliest and latest observation time."""
    return readings.agg(F.count(F.lit(1)).alias("readings"),
                        F.min("observed_at").alias("first_observed_at"),
                        F.max("observed_at").alias("last_observed_at"))


def stale_readings(readings: DataFrame, key: str = "city") -> DataFrame:
    """Per city: readings, distinct observation times, and polls repeating a seen observation."""
    return (readings.groupBy(key)
                    .agg(F.count(F.lit(1)).alias("readings"),
                         F.count_distinct("observed_at").alias("distinct_observed"),
                         F.count("observed_at").alias("__timed"))
                    .select(key, "readings", "distinct_observed",
                            (F.col("__timed") - F.col("distinct_observed")).alias("repeats")))


def ingestion_lag(readings: DataFrame, key: str = "city", late_seconds: float = 3600.0) -> DataFrame:
    """Per city: count, exact median and maximum of storage delay in seconds, and late rows."""
    lag = (F.unix_micros("ingested_at") - F.unix_micros("observed_at")).cast("double") / F.lit(1e6)
    lags = counted_values(readings, key, lag, "lag")
    per = lags.groupBy(key).agg(F.sum("rows").alias("n"), F.max("lag").alias("max_lag_s"),
                                F.sum(F.when(F.col("lag") > F.lit(late_seconds), F.col("rows")).otherwise(0)).alias("late_rows"))
    med = exact_quantiles(lags, [key], "lag", [0.5], count="rows").select(key, F.col("q").alias("median_lag_s"))
    return (per.join(med, per[key].eqNullSafe(med[key]), "left")
               .select(per[key], "n", "median_lag_s", "max_lag_s", "late_rows"))


def planned_polls() -> Column:
    """Polls of a run: (duration_minutes * 60) integer-divided by interval_seconds; null if undefined."""
    return F.when(F.col("interval_seconds") > 0,
                  F.expr("(bigint(duration_minutes) * 60) div interval_seconds")).cast("long")


#: Polls are generated in blocks of this many, so that no array holds a whole long run.
POLL_BLOCK = 10_000


def poll_schedule(runs: DataFrame) -> DataFrame:
    """One row per scheduled poll: ``run_id, poll`` (from 1), ``location_id, due_at``."""
    planned = runs.withColumn("planned", planned_polls()).where(F.col("planned") > 0)
    blocks = planned.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("planned"), F.lit(POLL_BLOCK))))
    last = F.least(F.col("planned"), F.col("first") + F.lit(POLL_BLOCK - 1))
    polls = blocks.withColumn("poll", F.explode(F.sequence(F.col("first"), last)))
    due = F.unix_micros("started_at") + (F.col("poll") - 1) * F.col("interval_seconds") * F.lit(1_000_000)
    return polls.select("run_id", "poll", "location_id", F.timestamp_micros(due).alias("due_at"))


def missing_polls(runs: DataFrame, responses: DataFrame, readings: DataFrame) -> DataFrame:
    """Scheduled polls with neither a landed response nor a stored reading before the next one is due.

    A failed poll that landed is not missing.  Every response and reading
    belongs to the one interval its own time lies in, so the schedule and
    what was covered meet in an anti-join on (run, poll), never on ranges.
    """
    landed = responses.where(F.col("source") == "monitor").select("run_id", F.col("fetched_at").alias("at"))
    stored = readings.select("run_id", F.col("ingested_at").alias("at"))
    since = F.unix_micros("at") - F.unix_micros("started_at")
    covered = (landed.unionByName(stored)
                     .join(runs.where(F.col("interval_seconds") > 0).select("run_id", "started_at", "interval_seconds"), "run_id")
                     .where(since >= 0)
                     .select("run_id", (F.floor(since / (F.col("interval_seconds") * F.lit(1_000_000))) + 1).alias("poll"))
                     .distinct())
    return poll_schedule(runs).join(covered, ["run_id", "poll"], "left_anti")


def session_summary(runs: DataFrame, readings: DataFrame, landed: DataFrame) -> DataFrame:
    """What each run saw: readings, distinct observations, and its first, last, lowest and highest temperature.

    ``landed`` holds readings made from landed polls; those already in the
    log ``readings`` count once.  First and last go by observation time, and
    among readings of the same time by the lowest id.  A run without readings
    has counts of 0.
    """
    columns = ["run_id", "reading_id", "temp", "observed_at"]
    late = landed.join(readings.select("reading_id"), "reading_id", "left_anti")
    rows = readings.select(*columns).unionByName(late.select(*columns)).withColumn("temp", nan_to_null("temp"))
    timed = F.col("temp").isNotNull() & F.col("observed_at").isNotNull()
    seen = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("observed_at").alias("observations"),
        F.min("observed_at").alias("first_observed_at"), F.max("observed_at").alias("last_observed_at"),
        F.min_by("temp", F.when(timed, F.struct("observed_at", "reading_id"))).alias("temp_first"),
        F.max_by("temp", F.when(timed, F.struct("observed_at", -F.col("reading_id")))).alias("temp_last"),
        F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"))
    return (runs.select("run_id", "location_id").join(seen, "run_id", "left")
                .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("readings", "observations")})
                .select("run_id", "location_id", "readings", "observations", "first_observed_at", "last_observed_at",
                        "temp_first", "temp_last", "temp_min", "temp_max"))


def poll_completeness(runs: DataFrame, responses: DataFrame, readings: DataFrame) -> DataFrame:
    """Per monitor run: polls planned, landed, succeeded and stored.

    Landed and stored rows are aggregated per run before they meet the run
    table, so each side of the joins holds at most one row per run.
    """
    landed = (responses.where(F.col("source") == "monitor")
                       .select("run_id", "response_id", "status")
                       .groupBy("run_id")
                       .agg(F.count_distinct("response_id").alias("landed"),
                            F.count_distinct(F.when(F.col("status") == 200, F.col("response_id"))).alias("succeeded")))
    stored = readings.groupBy("run_id").agg(F.count(F.lit(1)).alias("stored"))
    return (runs.select("run_id", "location_id", planned_polls().alias("planned"))
                .join(landed, "run_id", "left").join(stored, "run_id", "left")
                .select("run_id", "location_id", "planned",
                        F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
                        F.coalesce("succeeded", F.lit(0)).cast("long").alias("succeeded"),
                        F.coalesce("stored", F.lit(0)).cast("long").alias("stored")))
