"""Per-group summaries: means, ranges, deviations and mean intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions import mean_half_even, round_half_even


def city_summary(clean: DataFrame, key: str = "city") -> DataFrame:
    """Temperature mean, min and max and humidity mean and sample deviation per city, 2 decimals.

    Min and max are of ``temp`` itself, not of the ``temp_min``/``temp_max`` columns.
    """
    r2 = round_half_even
    return clean.groupBy(key).agg(
        mean_half_even("temp").alias("temp_mean"),
        r2(F.min("temp")).alias("temp_min"),
        r2(F.max("temp")).alias("temp_max"),
        mean_half_even("humidity").alias("humidity_mean"),
        r2(F.stddev_samp("humidity")).alias("humidity_std"),
    )


def wind_pressure_summary(clean: DataFrame, key: str = "city") -> DataFrame:
    """Mean wind speed and mean pressure per city, 2 decimals."""
    return clean.groupBy(key).agg(
        mean_half_even("wind_speed").alias("wind_mean"),
        mean_half_even("pressure").alias("pressure_mean"),
    )


def range_summary(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Mean, min and max of each measure per group, 2 decimals, named ``<m>_mean`` etc."""
    aggs = []
    for m in measures:
        aggs += [mean_half_even(m).alias(f"{m}_mean"),
                 round_half_even(F.min(m)).alias(f"{m}_min"),
                 round_half_even(F.max(m)).alias(f"{m}_max")]
    return df.groupBy(*keys).agg(*aggs)


def group_mean_ci(df: DataFrame, key: str = "city",
                  measures: Sequence[str] = ("temp", "humidity", "wind_speed", "pressure"),
                  z: float = 1.96) -> DataFrame:
    """Mean per group and measure with a normal-theory interval ``mean ± z·s/√n``.

    One wide aggregate per group, then the small result is unpivoted, so the
    input is shuffled once whatever the number of measures.  Groups with no
    value of a measure give no row; one value gives null bounds.
    """
    aggs = []
    for m in measures:
        aggs += [F.count(m).alias(f"{m}__n"), F.avg(m).alias(f"{m}__mean"),
                 F.stddev_samp(m).alias(f"{m}__s")]
    wide = df.groupBy(key).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").alias("n"),
                 F.col(f"{m}__mean").alias("mean"), F.col(f"{m}__s").alias("s"))
        for m in measures])
    long = wide.select(key, F.inline(rows)).where(F.col("n") > 0)
    half = F.lit(z) * F.col("s") / F.sqrt(F.col("n").cast("double"))
    return long.select(
        key, "measure", "n", "mean",
        F.when(F.col("n") > 1, F.col("mean") - half).alias("ci_low"),
        F.when(F.col("n") > 1, F.col("mean") + half).alias("ci_high"),
    )


def weekday_profile(clean: DataFrame) -> DataFrame:
    """Rows, mean temperature and mean humidity per weekday label, Monday first."""
    from skyfold.functions.clock import WEEKDAY_NAMES_ES
    order = F.array_position(F.array(*[F.lit(n) for n in WEEKDAY_NAMES_ES]), F.col("weekday")).cast("int")
    return (clean.where(F.col("weekday").isNotNull())
                 .groupBy("weekday")
                 .agg(F.count(F.lit(1)).alias("rows"), mean_half_even("temp").alias("temp_mean"),
                      mean_half_even("humidity").alias("humidity_mean"))
                 .select("weekday", order.alias("weekday_order"), "rows", "temp_mean", "humidity_mean")
                 .orderBy("weekday_order"))
