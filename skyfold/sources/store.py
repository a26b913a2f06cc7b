"""Writers of the stored tables: snapshot, history.

Parquet files cannot be updated in place and a path cannot be overwritten
while it is being read, so the snapshot is versioned: every change writes a
complete new version folder, and readers move to it only after the write
has succeeded.  A failed write leaves the previous version as it was.  The
history is append-only and partitioned by the UTC date of observation, so
date filters prune whole folders.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold import schemas
from skyfold.functions import stamp_time, utc_date

SNAPSHOT_COLUMNS = tuple(f.name for f in schemas.OBS_SNAPSHOT.fields)


@dataclass
class WriteReport:
    """What a store operation did."""
    path: str | None
    inserted: int = 0
    removed: int = 0
    matched: int = 0
    changed: int = 0
    last_id: int = 0


def _count_while_writing(df: DataFrame, name: str, *more: Column) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *more), obs


def new_version_path(root: str) -> str:
    """A fresh version folder below a versioned table root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return posixpath.join(root, f"version={stamp}-{uuid.uuid4().hex[:8]}")


def replace_snapshot(batch: DataFrame, current: DataFrame, root: str) -> tuple[DataFrame, WriteReport]:
    """Make the snapshot exactly ``batch`` (its columns plus a null note), as one new version under ``root``.

    An empty batch writes nothing and the current snapshot stays.  Returns
    the snapshot now in force and the rows inserted and removed.
    """
    spark = batch.sparkSession
    if batch.isEmpty():
        return current, WriteReport(path=None)
    rows = batch.select(*[c for c in batch.columns if c != "note"],
                        F.lit(None).cast("string").alias("note"))
    counted, obs = _count_while_writing(rows, "snapshot_insert")
    path = new_version_path(root)
    counted.write.mode("errorifexists").parquet(path)
    removed = current.count()
    written = spark.read.schema(rows.schema).parquet(path)
    return written, WriteReport(path=path, inserted=int(obs.get["rows"]), removed=int(removed))


def max_from_footers(spark: SparkSession, path: str, column: str) -> int | None:
    """Largest value of an integer column of a Parquet table, read from file footers.

    The read goes through the DataSource V2 Parquet scan with aggregate
    pushdown, which answers ``MAX`` from row-group statistics instead of
    scanning the column.  The two session settings are restored afterwards;
    when footers lack statistics the column is scanned as usual.
    """
    saved = {k: spark.conf.get(k, None)
             for k in ("spark.sql.sources.useV1SourceList", "spark.sql.parquet.aggregatePushdown")}
    v1 = saved["spark.sql.sources.useV1SourceList"] or ""
    try:
        spark.conf.set("spark.sql.sources.useV1SourceList",
                       ",".join(x for x in v1.split(",") if x.strip() != "parquet"))
        spark.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        try:
            return spark.read.parquet(path).agg(F.max(column)).first()[0]
        except Exception:  # footers without statistics: scan the column below
            pass
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    return spark.read.parquet(path).agg(F.max(column)).first()[0]


def _next_ids(df: DataFrame, start_after: int, order_cols: list[str]) -> DataFrame:
    """Add ``record_id``: unique ids above ``start_after``, rising in ``order_cols`` order per task.

    Rows are range-partitioned on ``order_cols`` (the range bounds are fixed
    once per exchange, so a retried task receives the same rows) and sorted
    within each task, so a recomputed task assigns the same ids.  With the
    observation date first, each task holds a contiguous run of dates and a
    date-partitioned write makes about one file per task and date, while a
    date holding most of the batch is still split across tasks.
    """
    # No explicit count: adaptive execution may merge neighbouring ranges of a
    # small batch; the merged layout is fixed for the stage, so ids stay stable.
    placed = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return placed.withColumn("record_id", F.lit(start_after + 1) + F.monotonically_increasing_id())


def write_history(rows: DataFrame, path: str) -> tuple[int, int]:
    """Append history rows that carry ``obs_date`` to ``path``; returns their number and highest record id."""
    counted, obs = _count_while_writing(rows, "history_write", F.max("record_id").alias("last"))
    counted.write.mode("append").partitionBy("obs_date").parquet(path)
    return int(obs.get["rows"]), int(obs.get["last"] or 0)


def append_history(batch: DataFrame, existing: DataFrame | str | int | None, path: str,
                   inserted_at: dt.datetime | None = None,
                   keep_note: bool = False) -> tuple[DataFrame, WriteReport]:
    """Append every batch row to the history at ``path``, repeats across runs kept.

    Each appended row gets a new ``record_id`` above every id in ``existing``
    (the history as stored: a frame, the path of its Parquet files, whose
    largest id is then read from the file footers, or that id itself) and one
    insertion stamp for the whole run.  The write is partitioned by
    ``obs_date``, the UTC date of observation.  An empty batch writes nothing.  Returns the appended rows as written.
    """
    spark = batch.sparkSession
    if batch.isEmpty():
        return spark.createDataFrame([], schemas.OBS_HISTORY), WriteReport(path=None)
    stamp = inserted_at or dt.datetime.now(dt.timezone.utc)
    top = 0
    if isinstance(existing, int):
        top = existing
    elif isinstance(existing, str):
        top = max_from_footers(spark, existing, "record_id") or 0
    elif existing is not None:
        top = existing.agg(F.max("record_id")).first()[0] or 0
    note = F.col("note") if keep_note else F.lit(None).cast("string")
    rows = batch.select(*schemas.OBSERVATION_COLUMNS, note.alias("note"),
                        utc_date("observed_at").alias("obs_date"))
    rows = _next_ids(rows, top, ["obs_date", "obs_id"])
    rows = rows.select(*[F.col(c) for c in schemas.HISTORY_COLUMNS if c not in ("inserted_at",)],
                       stamp_time(stamp).alias("inserted_at"), "obs_date")
    inserted, last = write_history(rows, path)
    run_rows = (spark.read.parquet(path).where(F.col("inserted_at") == stamp_time(stamp))
                     .select(*schemas.HISTORY_COLUMNS))
    return run_rows, WriteReport(path=path, inserted=inserted, last_id=last)


def backfill_history_if_empty(history: DataFrame, snapshot: DataFrame, path: str,
                              inserted_at: dt.datetime | None = None) -> tuple[DataFrame, WriteReport]:
    """Seed an empty history with every snapshot row (notes kept); fail when both are empty.

    When the history already has rows nothing is written and no rows are returned.
    """
    spark = history.sparkSession
    if not history.isEmpty():
        return spark.createDataFrame([], schemas.OBS_HISTORY), WriteReport(path=None)
    if snapshot.isEmpty():
        raise RuntimeError("history and snapshot are both empty: nothing to analyse")
    return append_history(snapshot, None, path, inserted_at, keep_note=True)


def update_first_match(snapshot: DataFrame, city: str, note: str, root: str,
                       id_col: str = "obs_id") -> tuple[DataFrame, WriteReport]:
    """Set ``note`` on the matching row with the lowest id; every other row is kept as is.

    Nothing is inserted when no row matches.  A changed snapshot is written
    as a new version under ``root``; readers see the old or the new version,
    never a mix.  ``changed`` is 0 when the note already held that value.
    """
    spark = snapshot.sparkSession
    target, matched, current = snapshot.where(F.col("city") == F.lit(city)).agg(
        F.min(id_col), F.count(F.lit(1)),
        F.min_by(F.col("note"), F.col(id_col))).first()
    if target is None or current == note:
        return snapshot, WriteReport(path=None, matched=int(matched or 0), changed=0)
    updated = snapshot.withColumn(
        "note", F.when(F.col(id_col) == F.lit(target), F.lit(note)).otherwise(F.col("note")))
    path = new_version_path(root)
    updated.select(*snapshot.columns).write.mode("errorifexists").parquet(path)
    written = spark.read.schema(snapshot.schema).parquet(path)
    return written, WriteReport(path=path, matched=int(matched), changed=1)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read one snapshot version."""
    return spark.read.schema(schemas.OBS_SNAPSHOT).parquet(path)
