"""Distribution statistics behind the charts: histogram, density, box plots,
scatter points and mean intervals by resampling.

Where a statistic needs a scalar of the whole column first (minimum,
maximum, deviation), that one-row aggregate is computed and its values are
passed on as literals; everything else is a distributed aggregate.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.labels import TEMP_BAND_LABELS, band_order
from skyfold.operators.ordering import counted_values, exact_quantiles
from skyfold.session import ship_package


def histogram(df: DataFrame, column: str = "temp", bins: int = 5) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    Bin k holds ``lower <= v < upper``; the last bin also holds the maximum.
    A constant column is widened to ``[v - 0.5, v + 0.5]``.  Empty bins give 0;
    no value gives no row.  Edges are ``lo + k (hi - lo) / bins``.
    """
    spark = df.sparkSession
    v = F.col(column)
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, rows bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edges = [lo + k * (hi - lo) / bins for k in range(bins + 1)]
    which = F.lit(1)
    for e in edges[1:-1]:
        which = which + (v >= F.lit(e)).cast("int")
    counts = df.where(v.isNotNull()).groupBy(which.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    frame = spark.createDataFrame([(k + 1, edges[k], edges[k + 1]) for k in range(bins)],
                                  "bin int, lower double, upper double")
    return (frame.join(counts, "bin", "left")
                 .select("bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def density_curve(df: DataFrame, column: str = "temp", points: int = 200, bins: int = 5) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points, scaled to histogram counts.

    Bandwidth ``h = s · n^(-1/5)`` (Scott), grid from min to max, density
    times ``n · (max - min) / bins``.  Values are first reduced to distinct
    values with counts; each distinct value then spreads its kernel over the
    fixed grid, and the per-point sums are combined map-side.  No rows when
    there are fewer than two values or no spread.
    """
    spark = df.sparkSession
    v = F.col(column)
    n, s, lo, hi = df.agg(F.count(v), F.stddev_samp(v), F.min(v), F.max(v)).first()
    empty = spark.createDataFrame([], "point int, x double, density double")
    if n is None or n < 2 or not s:
        return empty
    h = s * n ** (-1.0 / 5.0)
    w = (hi - lo) / bins
    step = (hi - lo) / (points - 1)
    scale = w / (h * math.sqrt(2 * math.pi))
    distinct = df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    point = F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    spread = distinct.select("v", "c", point)
    x = F.lit(lo) + (F.col("point") - F.lit(1)).cast("double") * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    return (spread.groupBy("point")
                  .agg(F.sum(F.col("c") * F.exp(-(z * z) / F.lit(2.0))).alias("k"))
                  .select(F.col("point").cast("int"),
                          (F.lit(lo) + (F.col("point") - F.lit(1)).cast("double") * F.lit(step)).alias("x"),
                          (F.lit(scale) * F.col("k")).alias("density")))


def box_stats(df: DataFrame, group: str = "temp_band", column: str = "temp",
              labels: Sequence[str] = TEMP_BAND_LABELS, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count per group, with the group's band order.

    Whiskers are the furthest values within ``whisker`` IQRs of the box;
    values beyond them are outliers.  Quartiles are exact (interpolated).
    """
    v = F.col(column)
    counted = counted_values(df, group, column, column)  # stand for all rows from here on
    inside = (v >= F.col("low_fence")) & (v <= F.col("high_fence"))
    # The quartiles ride along as grouping keys (one value per group), so they
    # are computed once and need no second join.
    per = counted.join(_fences(counted, group, column, whisker, "rows"), group).groupBy(group, "q1", "median", "q3").agg(
        F.sum("rows").alias("n"),
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("rows"))).alias("outliers"))
    return per.select(group, band_order(F.col(group), labels).alias("band_order"), "n", "q1", "median", "q3",
                      "whisker_low", "whisker_high", F.col("outliers").cast("long"))


def box_outliers(df: DataFrame, id_col: str = "obs_id", group: str = "temp_band",
                 column: str = "temp", whisker: float = 1.5) -> DataFrame:
    """The rows whose value lies outside their group's whiskers.

    The groups are few (bands); their fences become part of the filter, so no row is shuffled.
    """
    v = F.col(column)
    beyond = F.lit(False)
    for r in _fences(df, group, column, whisker).collect():
        beyond = beyond | ((F.col(group) == r[group]) & ((v < r.low_fence) | (v > r.high_fence)))
    return df.select(id_col, group, column).where(beyond)


def _fences(df: DataFrame, group: str, column: str, whisker: float, count: str | None = None) -> DataFrame:
    q = exact_quantiles(df, [group], column, [0.25, 0.5, 0.75], count=count)
    wide = q.groupBy(group).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return wide.withColumns({"low_fence": F.col("q1") - F.lit(whisker) * iqr,
                             "high_fence": F.col("q3") + F.lit(whisker) * iqr})


def scatter_points(df: DataFrame, key: str = "city", x: str = "temp", y: str = "humidity") -> DataFrame:
    """Distinct (key, x, y) points with how many rows share them; incomplete pairs left out."""
    return (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
              .groupBy(key, x, y).agg(F.count(F.lit(1)).alias("points")))


# Distinct values of a group that one task resamples at once.
BUCKET_VALUES = 100_000


def _drawn_sums(rng: np.random.Generator, picks: np.ndarray, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of ``picks[i]`` draws with replacement from ``values``, each there ``counts`` times, for every i.

    Picking rows and drawing how often each value is picked have the same
    distribution; the first costs time for each row, the second about ten
    times as much for each different value.
    """
    by_row = counts.sum() < 10 * len(values)
    rows = np.repeat(values, counts) if by_row else values
    step = max(1, 1_000_000 // len(rows))
    out = []
    for i in range(0, len(picks), step):
        n = picks[i:i + step]
        if by_row:
            out.append(np.bincount(np.repeat(np.arange(len(n)), n), rows[rng.integers(0, len(rows), n.sum())], len(n)))
        else:
            out.append(rng.multinomial(n, counts / counts.sum()) @ values)
    return np.concatenate(out)


def _resample_sums(resamples: int, seed: int):
    """What each bucket of a group's values adds to the sum of every resample.

    How many of a resample's n picks fall in each bucket is drawn from a
    generator seeded by the group, so all its buckets see the same split.
    """
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples():
                group = [seed, zlib.crc32(f"{r.g}\t{r.measure}".encode())]
                held = np.asarray(r.held, dtype=np.int64)
                split = np.random.default_rng(group).multinomial(held.sum(), held / held.sum(), size=resamples)
                picks = split[:, list(r.buckets).index(r.bucket)]
                rng = np.random.default_rng([*group, r.bucket + 1])
                values, counts = np.asarray(r.vs, dtype=float) - r.base, np.asarray(r.cs, dtype=np.int64)
                out.append(_drawn_sums(rng, picks, values, counts))
            yield pd.DataFrame({"g": pdf["g"], "measure": pdf["measure"], "base": pdf["base"], "n": pdf["n"], "sums": out})
    return run


def group_mean_bootstrap_ci(df: DataFrame, key: str = "city",
                            measures: Sequence[str] = ("temp", "humidity", "wind_speed", "pressure"),
                            resamples: int = 1000, level: float = 0.95,
                            bucket_values: int = BUCKET_VALUES) -> DataFrame:
    """Mean per group and measure with a percentile-bootstrap interval.

    Each resample draws n values with replacement from the group's values.
    Values are first reduced to (group, measure, value, count) by a partial
    aggregate, so a group travels as its distinct values only, in buckets of
    about ``bucket_values``.  A resample first draws how many picks fall in
    each bucket, then draws inside the buckets, which is the same as drawing
    from the whole group.  A single value has no interval.  Every call draws anew.
    """
    from skyfold.operators.summaries import group_mean_ci
    spark = df.sparkSession
    ship_package(spark)
    long = df.select(F.col(key).alias("g"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])))
    # A struct as key lets the null group meet itself in joins.
    counted = (long.where(F.col("v").isNotNull()).groupBy(F.struct("g", "measure").alias("k"), "v")
                   .agg(F.count(F.lit(1)).alias("c")))
    sizes = counted.groupBy("k").agg(F.ceil(F.count(F.lit(1)) / bucket_values).alias("parts"),
                                     F.min("v").alias("base"), F.sum("c").alias("n")).where("n > 1")
    packed = (counted.join(sizes, "k").groupBy("k", "base", "n", F.pmod(F.xxhash64("v"), "parts").alias("bucket"))
                     .agg(F.sort_array(F.collect_list(F.struct("v", "c"))).alias("vc"), F.sum("c").alias("held")))
    split = packed.groupBy("k").agg(F.sort_array(F.collect_list(F.struct("bucket", "held"))).alias("split"))
    # The grouped tables are small, so adaptive execution would coalesce them
    # into one task; the resampling is CPU-bound, so deal the buckets out
    # explicitly, one task per core.
    dealt = (packed.drop("held").join(split, "k")
                   .select("k.g", "k.measure", "base", "n", "bucket", F.col("vc.v").alias("vs"), F.col("vc.c").alias("cs"),
                           F.col("split.bucket").alias("buckets"), F.col("split.held").alias("held"))
                   .repartition(spark.sparkContext.defaultParallelism))
    seed = int(np.random.default_rng().integers(1 << 62))
    sums = dealt.mapInPandas(_resample_sums(resamples, seed), "g string, measure string, base double, n long, sums array<double>")
    added = F.aggregate(F.collect_list("sums"), F.array_repeat(F.lit(0.0), resamples),
                        lambda total, part: F.zip_with(total, part, lambda x, y: x + y))
    means = sums.groupBy("g", "measure", "base", "n").agg(F.array_sort(added).alias("s"))

    def bound(share: float) -> Column:
        at = (resamples - 1) * share
        low, high = F.col("s")[int(at)], F.col("s")[min(int(at) + 1, resamples - 1)]
        return F.col("base") + (low + (high - low) * (at - int(at))) / F.col("n")

    tail = (1.0 - level) / 2.0
    bounds = means.select("g", "measure", bound(tail).alias("lo"), bound(1.0 - tail).alias("hi"))
    normal = group_mean_ci(df, key, measures).select(F.col(key).alias("g"), "measure", "n", "mean")
    cond = normal["g"].eqNullSafe(bounds["g"]) & (normal["measure"] == bounds["measure"])
    return (normal.join(bounds, cond, "left")
                  .select(normal["g"].alias(key), normal["measure"], "n", "mean",
                          F.col("lo").alias("ci_low"), F.col("hi").alias("ci_high")))
