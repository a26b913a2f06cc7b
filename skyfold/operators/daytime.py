"""Time-of-day analysis of the observation history.

Local time is a fixed offset from UTC (five hours behind by default, applied
to every location), and daytime is local hours 8 to 18 inclusive, so
08:00:00 to 18:59:59.  When no row of the table is daytime, every row is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions import mean_half_even, round_half_even, shift_to_local, utc_hour, wall_clock_hour
from skyfold.operators.extremes import earliest_first, extremes

LOCAL_OFFSET_HOURS = -5
DAY_FIRST_HOUR, DAY_LAST_HOUR = 8, 18


def with_clock_fields(df: DataFrame, ts: str = "observed_at",
                      offset_hours=LOCAL_OFFSET_HOURS) -> DataFrame:
    """Add ``local_at`` (wall clock, TIMESTAMP_NTZ), ``hour_utc`` and ``hour_local``."""
    return df.withColumns({
        "local_at": shift_to_local(ts, offset_hours),
    }).withColumns({
        "hour_utc": utc_hour(ts),
        "hour_local": wall_clock_hour("local_at"),
    })


def is_daytime(first: int = DAY_FIRST_HOUR, last: int = DAY_LAST_HOUR) -> Column:
    """Local hour within [first, last]; a missing time is never daytime."""
    h = F.col("hour_local")
    return F.coalesce(h.between(first, last), F.lit(False))


def hour_distribution(df: DataFrame) -> DataFrame:
    """Rows per hour on the UTC and on the local clock (needs the clock fields)."""
    clocks = F.array(F.struct(F.lit("utc").alias("clock"), F.col("hour_utc").alias("hour")),
                     F.struct(F.lit("local").alias("clock"), F.col("hour_local").alias("hour")))
    return (df.select(F.inline(clocks)).where(F.col("hour").isNotNull())
              .groupBy("clock", "hour").agg(F.count(F.lit(1)).alias("rows")))


def daytime_or_all(df: DataFrame, first: int = DAY_FIRST_HOUR, last: int = DAY_LAST_HOUR) -> DataFrame:
    """Daytime rows, or every row when the table has none.

    The fallback is decided for the whole table, not per location, by an
    emptiness check that stops at the first daytime row it finds.
    """
    day = df.where(is_daytime(first, last))
    return df if day.isEmpty() else day


def daytime_summary(rows: DataFrame, key: str = "city",
                    measures: Sequence[str] = ("temp", "humidity")) -> DataFrame:
    """Mean, min and max of each measure per city, 2 decimals."""
    aggs = []
    for m in measures:
        aggs += [mean_half_even(m).alias(f"{m}_mean"),
                 round_half_even(F.min(m)).alias(f"{m}_min"),
                 round_half_even(F.max(m)).alias(f"{m}_max")]
    return rows.groupBy(key).agg(*aggs)


def daytime_extremes(rows: DataFrame) -> DataFrame:
    """Hottest, coldest, most and least humid rows; earliest, then lowest record_id, wins ties."""
    specs = [("max_temp", "temp", "max"), ("min_temp", "temp", "min"),
             ("max_humidity", "humidity", "max"), ("min_humidity", "humidity", "min")]
    return extremes(rows, specs, ["record_id", "city", "temp", "humidity", "observed_at"],
                    earliest_first("observed_at", "record_id"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = ("temp", "humidity"),
                       digits: int = 2) -> DataFrame:
    """Pearson r of every ordered pair over pairwise-complete rows, as ``(col_a, col_b, r)``.

    Built from ``regr_sxy``/``regr_sxx``/``regr_syy`` in one aggregate, so a
    constant column or a single row gives null instead of a division error.
    """
    pairs = [(a, b) for a in columns for b in columns]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        # regr_*(y, x): y = b, x = a
        sxy = F.regr_sxy(F.col(b), F.col(a))
        sxx = F.regr_sxx(F.col(b), F.col(a))
        syy = F.regr_syy(F.col(b), F.col(a))
        r = F.try_divide(sxy, F.sqrt(sxx * syy))
        aggs.append(round_half_even(F.when(sxx * syy > 0, r), digits).alias(f"r{i}"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"r{i}").alias("r"))
        for i, (a, b) in enumerate(pairs)])))
