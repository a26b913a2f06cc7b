"""Poll locations at fixed intervals for a set duration, landing every poll.

A ``rate-micro-batch`` source emits tick numbers, a fixed number per
micro-batch, and the trigger interval spaces the micro-batches.  A run makes
``(minutes * 60) div interval`` polls, one every ``interval_seconds`` from the
start of the stream, whatever the intervals of other runs.  The polls due at a
micro-batch's ticks are fetched with one attempt each on the executors and
landed under the batch's own folder.  A failed poll uses its turn and is
landed with its error; it yields no reading later.  The stream stops once the
last planned poll is landed; its checkpoint lets a restarted stream continue
with the next tick.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.monitor import planned_polls
from skyfold.session import run_dir
from skyfold.sources.fetch import SINGLE_ATTEMPT, fetch_with_retry
from skyfold.streaming.common import write_batch


def polls_due(plan: DataFrame, first_tick: int, last_tick: int, tick_seconds: int) -> DataFrame:
    """The runs of ``plan`` with each ``poll`` (from 0) due at one of the given ticks.

    Poll ``p`` is due ``p * interval_seconds`` after the start.  One that is
    due between two ticks belongs to the earlier one.
    """
    def polls_before(second: int):
        return F.least("planned", F.expr(f"({second}L + interval_seconds - 1) div interval_seconds"))

    since, until = polls_before(first_tick * tick_seconds), polls_before((last_tick + 1) * tick_seconds)
    due = plan.where(until > since)
    return due.withColumn("poll", F.explode(F.sequence(since, until - 1))).drop("planned")


def run_poll_stream(runs: DataFrame, transport_factory, landing_dir: str, checkpoint_dir: str,
                    ticks_per_batch: int = 1, processing_time: str | None = None,
                    parallelism: int | None = None, timeout_seconds: float | None = None,
                    details: DataFrame | None = None) -> int:
    """Poll every run until its planned polls are landed; returns the number of ticks run.

    ``runs`` holds ``run_id``, ``location_id``, ``requested_name``,
    ``duration_minutes`` and ``interval_seconds`` (plus any columns the
    transport reads).  A tick lasts the greatest common divisor of the runs'
    intervals, so every poll falls on a tick.  ``processing_time`` spaces the
    micro-batches; by default they keep pace with the clock.

    ``details`` holds what the transport reads for single polls: ``run_id``,
    ``poll`` (from 0) and further columns.  They are written once in the order
    of their ticks, so a micro-batch reads little more than its own.
    """
    spark = runs.sparkSession
    plan = runs.withColumn("planned", planned_polls()).where(F.col("planned") > 0)
    # One row for each different setting: a short list however many runs there are.
    ends = plan.groupBy("interval_seconds").agg(F.max("planned").alias("planned")).collect()
    if not ends:
        return 0
    tick_seconds = math.gcd(*[r["interval_seconds"] for r in ends])
    total = max((r["planned"] - 1) * r["interval_seconds"] for r in ends) // tick_seconds + 1
    if details is not None:
        intervals = plan.select("run_id", "interval_seconds").distinct()
        ticked = (details.withColumn("poll", F.col("poll").cast("long")).join(intervals, "run_id")
                  .withColumn("tick", F.expr(f"poll * interval_seconds div {tick_seconds}")).where(F.col("tick") < total))
        path = run_dir(spark, "poll_details")
        ticked.repartitionByRange("tick", "run_id", "poll").sortWithinPartitions("tick").write.parquet(path)
        details = spark.read.schema(ticked.schema).parquet(path)
    processing_time = processing_time or f"{tick_seconds * ticks_per_batch} seconds"
    state = {"done": False}
    ticks = (spark.readStream.format("rate-micro-batch")
                  .option("rowsPerBatch", ticks_per_batch).load())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lo, hi = batch.agg(F.min("value"), F.max("value")).first()
        if lo is None:
            return
        due = polls_due(plan, lo, hi, tick_seconds)
        if details is not None:
            due = due.join(details.where(F.col("tick").between(lo, hi)).drop("tick"), ["run_id", "interval_seconds", "poll"], "left")
        attempts = fetch_with_retry(due, transport_factory, source="monitor",
                                    policy=SINGLE_ATTEMPT, parallelism=parallelism)
        write_batch(attempts, landing_dir, batch_id)
        if hi >= total - 1:
            state["done"] = True

    query = (ticks.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
                  .trigger(processingTime=processing_time).start())
    started = time.monotonic()
    try:
        while query.isActive and not state["done"]:
            if timeout_seconds is not None and time.monotonic() - started > timeout_seconds:
                raise TimeoutError(f"polling stopped after {timeout_seconds} seconds with polls still to come; "
                                   "a new start with the same checkpoint folder goes on with them")
            query.awaitTermination(0.2)
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"poll stream failed: {err}")
    return int(total)
