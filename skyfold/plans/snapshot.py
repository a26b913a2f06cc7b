"""Jobs over the stored snapshot and the store writers."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.functions import rows_to_json
from skyfold.operators import extremes as X
from skyfold.operators import history as H
from skyfold.operators import profile as P
from skyfold.plans.observations import cleaned
from skyfold.session import configure, run_dir
from skyfold.sources import store
from skyfold.sources.payloads import parsed_observations
from skyfold.sources.tables import read_table, table_path
from skyfold.sources.weather_store import WeatherStore

# Parameters of the stored-table lookups.
LOOKUP_CITY = "Santa Lucia"
MONITORED_CITY = "Valmora"
MONITOR_NOTE = "Condiciones monitoreadas"
HUMIDITY_THRESHOLD = 75.0


def snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "obs_snapshot")


def filter_city_equals(spark: SparkSession, base_dir: str, city: str = LOOKUP_CITY) -> DataFrame:
    """Every snapshot row whose city equals ``city`` exactly."""
    return snapshot(spark, base_dir).where(F.col("city") == F.lit(city))


def humid_cities(spark: SparkSession, base_dir: str, threshold: float = HUMIDITY_THRESHOLD) -> DataFrame:
    """City and humidity of snapshot rows with humidity strictly above ``threshold`` (NaN excluded)."""
    h = F.col("humidity")
    return snapshot(spark, base_dir).where((h > F.lit(threshold)) & ~F.isnan(h)).select("city", "humidity")


def hottest_five(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five hottest snapshot rows, ranked."""
    return X.top_k(snapshot(spark, base_dir), "temp", 5, ["obs_id", "city", "temp"], "obs_id")


def first_city_match(spark: SparkSession, base_dir: str, city: str = MONITORED_CITY) -> DataFrame:
    """The snapshot row of ``city`` with the lowest obs_id, or none."""
    return X.first_match(snapshot(spark, base_dir), F.col("city") == F.lit(city), "obs_id")


def snapshot_as_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each snapshot row as one JSON document, nulls kept, times as UTC text."""
    snap = snapshot(spark, base_dir)
    return snap.select("obs_id", rows_to_json(snap).alias("doc"))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and emptiness of every stored table."""
    configure(spark)
    return P.table_row_counts({name: read_table(spark, base_dir, name) for name in schemas.TABLES})


def replace_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the snapshot with the cleaned batch as a new version; return the snapshot in force."""
    batch = cleaned(spark, base_dir)
    current = snapshot(spark, base_dir)
    root = run_dir(spark, "obs_snapshot")
    written, _ = store.replace_snapshot(batch, current, root)
    if written is current:
        # Empty batch: the stored snapshot stays, shown with empty labels.
        return current.select(*schemas.OBSERVATION_COLUMNS, F.lit(None).cast("string").alias("weekday"),
                              F.lit(None).cast("string").alias("temp_band"), "note")
    return written.select(*schemas.OBSERVATION_COLUMNS, "weekday", "temp_band", "note")


def update_snapshot_note(spark: SparkSession, base_dir: str, city: str = MONITORED_CITY,
                         note: str = MONITOR_NOTE) -> DataFrame:
    """Set ``note`` on the first snapshot row of ``city``; return the whole snapshot after it."""
    root = run_dir(spark, "obs_snapshot")
    written, _ = store.update_first_match(snapshot(spark, base_dir), city, note, root)
    return written


def _store(spark: SparkSession, base_dir: str, store_dir: str | None) -> WeatherStore:
    """The lasting store at ``store_dir``, or a new one that starts from the tables in ``base_dir``."""
    if store_dir:
        return WeatherStore(spark, store_dir)
    return WeatherStore(spark, run_dir(spark, "store")).adopt(table_path(base_dir, "obs_snapshot"),
                                                              table_path(base_dir, "obs_history"))


def append_history(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append the cleaned batch to the stored history; return the appended rows."""
    return _store(spark, base_dir, store_dir).append_history(cleaned(spark, base_dir))[0]


def backfill_history_if_empty(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Seed an empty history from the snapshot; no rows when history has rows."""
    return _store(spark, base_dir, store_dir).backfill_history()[0]


def compact_history(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rewrite the stored history so that it holds each observation once; return it."""
    return _store(spark, base_dir, store_dir).compact_history()[0]


def rebuild_stored_tables(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild history and snapshot from all landed batch responses, as if every run had stored its result.

    Returns the rebuilt history with the run of each row; ``current`` marks
    the rows that form the new snapshot.  A stored row keeps the id of its
    response as ``record_id``, so another rebuild gives the same table.
    Rejected bodies and their reasons go to ``quarantine`` below the store.
    Bodies are parsed once, into a typed table that both results come from.
    """
    kept = _store(spark, base_dir, store_dir)
    landed = read_table(spark, base_dir, "responses").where(F.col("source") == "batch")
    parsed = parsed_observations(landed, ("response_id", "location_id", "run_id", "fetched_at"))
    typed = posixpath.join(run_dir(spark, "parsed_responses"), "table")
    parsed.write.parquet(typed)
    parsed = spark.read.schema(parsed.schema).parquet(typed)
    (parsed.where(F.col("reason").isNotNull()).select("response_id", "location_id", "run_id", "reason")
           .write.parquet(store.new_version_path(posixpath.join(kept.root, "quarantine"))))

    history = H.history_of_runs(parsed.where(F.col("reason").isNull()))
    newest = {}

    def current(rows: DataFrame) -> DataFrame:
        newest["run"] = H.newest_run(rows)
        return rows.where(F.col("run_id") == F.lit(newest["run"]))

    report = kept.replace_tables(history, current)
    columns = ("obs_id", "run_id", *schemas.OBSERVATION_COLUMNS[1:])
    if report.path is None:
        return history.limit(0).select(*columns, F.lit(False).alias("current"))
    return (spark.read.schema(history.schema).parquet(report.path)
                 .select(*columns, (F.col("run_id") == F.lit(newest["run"])).alias("current")))
