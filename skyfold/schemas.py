"""Declared schemas of the stored tables and of the job outputs.

Tables are always read against these schemas, never an inferred one, so a
new batch with a missing or retyped column fails at the scan instead of
silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _I, _TS, _B = (T.LongType(), T.StringType(), T.DoubleType(),
                           T.IntegerType(), T.TimestampType(), T.BooleanType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOCATIONS = _struct(
    ("location_id", _L), ("name", _S), ("country", _S), ("latitude", _D),
    ("longitude", _D), ("utc_offset_minutes", _I), ("units", _S), ("lang", _S),
    ("added_at", _TS))

RESPONSES = _struct(
    ("response_id", _L), ("run_id", _L), ("location_id", _L), ("requested_name", _S),
    ("source", _S), ("attempt", _I), ("status", _I), ("error", _S),
    ("fetched_at", _TS), ("body", _S))

# Raw observation records: three measures still arrive as text.
OBSERVATIONS = _struct(
    ("obs_id", _L), ("city", _S), ("temp", _S), ("feels_like", _D), ("temp_min", _D),
    ("temp_max", _D), ("humidity", _S), ("pressure", _S), ("description", _S),
    ("wind_speed", _D), ("cloud_pct", _D), ("observed_at", _TS))

# The eight measures, in table order.
MEASURES = ("temp", "feels_like", "temp_min", "temp_max", "humidity", "pressure",
            "wind_speed", "cloud_pct")

# A typed observation: the shape ingest produces and cleaning keeps.
OBSERVATION = _struct(
    ("obs_id", _L), ("city", _S), ("temp", _D), ("feels_like", _D), ("temp_min", _D),
    ("temp_max", _D), ("humidity", _D), ("pressure", _D), ("description", _S),
    ("wind_speed", _D), ("cloud_pct", _D), ("observed_at", _TS))

OBSERVATION_COLUMNS = tuple(f.name for f in OBSERVATION.fields)

CLEAN_OBSERVATION = T.StructType(
    OBSERVATION.fields + [T.StructField("weekday", _S), T.StructField("temp_band", _S)])

OBS_SNAPSHOT = T.StructType(OBSERVATION.fields + [T.StructField("note", _S)])

OBS_HISTORY = T.StructType(
    [T.StructField("record_id", _L)] + OBSERVATION.fields
    + [T.StructField("inserted_at", _TS), T.StructField("note", _S)])

HISTORY_COLUMNS = tuple(f.name for f in OBS_HISTORY.fields)

READINGS = _struct(
    ("reading_id", _L), ("run_id", _L), ("city", _S), ("temp", _D), ("humidity", _D),
    ("pressure", _D), ("wind_speed", _D), ("description", _S), ("observed_at", _TS),
    ("ingested_at", _TS))

MONITOR_RUNS = _struct(
    ("run_id", _L), ("location_id", _L), ("requested_name", _S), ("started_at", _TS),
    ("duration_minutes", _I), ("interval_seconds", _I))

TABLES: dict[str, T.StructType] = {
    "locations": LOCATIONS,
    "responses": RESPONSES,
    "observations": OBSERVATIONS,
    "obs_history": OBS_HISTORY,
    "obs_snapshot": OBS_SNAPSHOT,
    "readings": READINGS,
    "monitor_runs": MONITOR_RUNS,
}

PAYLOAD_REJECT = _struct(("response_id", _L), ("location_id", _L), ("run_id", _L),
                         ("reason", _S))
