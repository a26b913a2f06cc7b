"""Forecast temperatures from the stored history, and measure how well that works.

Each city's temperature is its mean plus waves of a day, half a day and a
year.  The waves are fitted by least squares to sums that Spark adds up for
each city in one pass.  A city's waves are drawn towards those of all cities
together, strongly if it has few rows, so every city gets a sensible curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Seconds in one turn of each wave.
PERIODS = (86_400.0, 43_200.0, 365.25 * 86_400.0)
WAVES = 2 * len(PERIODS)
#: How many rows of evidence the waves of all cities count for in a single one.
SHARED_WEIGHT = 15.0
_PAIRS = list(combinations_with_replacement(range(WAVES), 2))


@dataclass(frozen=True)
class Split:
    """History before ``at``, to learn from, and the rest."""
    past: DataFrame
    recent: DataFrame


def split_history(history: DataFrame, days: int = 30) -> Split:
    """Observations before the newest ``days`` days, and those in them.

    Rows without a time or a finite temperature are left out; an observation
    that was appended again counts once.
    """
    usable = F.col("observed_at").isNotNull() & (F.abs("temp") < float("inf"))
    once = (history.where(usable).groupBy("obs_id")
                   .agg(F.min_by(F.struct("city", "temp", "observed_at"), "record_id").alias("row")).select("obs_id", "row.*"))
    newest = history.where(usable).agg(F.max("observed_at")).first()[0]
    recent = F.unix_micros("observed_at") >= F.unix_micros(F.lit(newest)) - F.lit(days * 86_400_000_000)
    return Split(once.where(~recent), once.where(recent))


def _waves(at: str) -> list[Column]:
    turns = [F.unix_micros(at) / F.lit(1e6 * period) for period in PERIODS]
    return [wave((turn - F.floor(turn)) * F.lit(2 * np.pi)) for turn in turns for wave in (F.cos, F.sin)]


def _solve(rows: pd.DataFrame, shared: np.ndarray) -> np.ndarray:
    """Waves of each city from its centred sums, drawn towards ``shared``."""
    square = np.zeros((len(rows), WAVES, WAVES))
    for i, j in _PAIRS:
        square[:, i, j] = square[:, j, i] = rows[f"s{i}_{j}"]
    product = rows[[f"t{i}" for i in range(WAVES)]].to_numpy()
    return np.linalg.solve(square + SHARED_WEIGHT * np.eye(WAVES), (product + SHARED_WEIGHT * shared)[..., None])[..., 0]


def fit(past: DataFrame) -> DataFrame:
    """``city, mean_temp, level, waves`` of each city, and a row without a city that stands for unknown ones.

    Without rows to learn from the model has no rows.
    """
    waves = past.select("city", "temp", *[w.alias(f"w{i}") for i, w in enumerate(_waves("observed_at"))])
    means = [F.avg(f"w{i}").alias(f"m{i}") for i in range(WAVES)]
    sums = [(F.sum(F.col(f"w{i}") * F.col(f"w{j}")) - F.avg(f"w{i}") * F.sum(f"w{j}")).alias(f"s{i}_{j}") for i, j in _PAIRS]
    products = [(F.sum(F.col(f"w{i}") * F.col("temp")) - F.avg(f"w{i}") * F.sum("temp")).alias(f"t{i}") for i in range(WAVES)]
    cities = waves.groupBy("city").agg(F.count(F.lit(1)).alias("n"), F.avg("temp").alias("mean_temp"), *means, *sums, *products)
    # Sums within the cities: differences between cities say nothing about waves.
    added = [F.sum(c).alias(c) for c in cities.columns if c[0] in "st"]
    weighted = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in cities.columns if c[0] == "m"]
    overall = cities.agg(F.sum("n").alias("n"), *weighted, *added).toPandas()
    if pd.isna(overall["n"][0]):
        return cities.select("city", "mean_temp", F.lit(0.0).alias("level"), F.array(F.lit(0.0)).alias("waves")).limit(0)
    shared = _solve(overall, np.zeros(WAVES))[0]

    def curves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            own = _solve(rows, shared)
            level = rows["mean_temp"] - (own * rows[[f"m{i}" for i in range(WAVES)]].to_numpy()).sum(axis=1)
            yield pd.DataFrame({"city": rows["city"], "mean_temp": rows["mean_temp"], "level": level, "waves": list(own)})

    form = "city string, mean_temp double, level double, waves array<double>"
    mean = float(overall["mean_temp"][0])
    level = mean - float(shared @ overall[[f"m{i}" for i in range(WAVES)]].to_numpy()[0])
    unknown = past.sparkSession.createDataFrame([(None, mean, level, shared.tolist())], form)
    return cities.where("city is not null").mapInPandas(curves, form).unionByName(unknown)


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``rows`` with ``baseline``, the mean of the city's past, and ``predicted``."""
    unknown = F.broadcast(model.where("city is null").select(F.struct("mean_temp", "level", "waves").alias("other")))  # one row
    known = model.where("city is not null").select("city", F.struct("mean_temp", "level", "waves").alias("own"))
    found = rows.join(known, "city", "left").join(unknown).withColumn("curve", F.coalesce("own", "other"))
    value = F.col("curve.level")
    for i, wave in enumerate(_waves("observed_at")):
        value = value + F.col("curve.waves")[i] * wave
    return found.select(*rows.columns, F.col("curve.mean_temp").alias("baseline"), value.alias("predicted"))


def mean_errors(forecast: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of the baseline over all rows."""
    return forecast.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("forecast_error"),
                        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"))
