"""Periods in which the weather service itself was down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.ordering import nearest_values


def service_outages(responses: DataFrame, least_locations: int = 2) -> DataFrame:
    """Unbroken runs of failed attempts across several locations, in the order in which they landed.

    An attempt failed if it would be retried (no status, 429 or 5xx) and
    succeeded with status 200; others say nothing about the service.

    Failures belong to one run if the same success precedes them.
    """
    status = F.col("status")
    ok = F.coalesce(status == 200, F.lit(False))
    attempts = (responses.where(status.isNull() | (status == 200) | (status == 429) | status.between(500, 599))
                         .where("fetched_at is not null")
                         .select("response_id", "location_id", "status", "fetched_at").distinct()  # copies are identical rows
                         .withColumn("at", F.struct("fetched_at", "response_id"))
                         .withColumn("success", F.when(ok, F.col("at"))))
    failed = nearest_values(attempts, [F.col("at")], "success", "before", "after").where(~ok)
    return (failed.groupBy("before")
                  .agg(F.min("at").alias("first"), F.max("fetched_at").alias("last_failed_at"),
                       F.min("after.fetched_at").alias("recovered_at"), F.count(F.lit(1)).alias("attempts"),
                       F.count_if(F.col("status") == 429).alias("rate_limited"), F.count_distinct("location_id").alias("locations"))
                  .where(F.col("locations") >= least_locations)
                  .select(F.col("first.response_id").alias("first_response_id"), F.col("first.fetched_at").alias("started_at"),
                          "last_failed_at", "recovered_at", "attempts", "rate_limited", "locations"))
