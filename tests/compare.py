"""Compare a Spark result with a DuckDB result as multisets of rows.

Rows are compared as Python values on both sides (``collect`` and
``fetchall``), so null, NaN and integer columns keep their identity.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import types as T

from skyfold.schemas import TABLES

UTC = dt.timezone.utc


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duckdb_result(base_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v, wall_clock: bool = False):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return v.astimezone(UTC).replace(tzinfo=None)
        return v if wall_clock else v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return abs((a - b).total_seconds()) <= 1e-6
    return a == b


def assert_same_rows(spark_df, expected: Result, rel: float = 1e-9):
    wall = [isinstance(f.dataType, T.TimestampNTZType) for f in spark_df.schema.fields]
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    got = sorted((tuple(_norm(v, w) for v, w in zip(r, wall)) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected.rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp)
           if len(g) != len(e) or not all(_close(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
