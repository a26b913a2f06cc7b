"""Unit normalisation of observations by each location's units setting.

The service reports values in the units a location asked for: ``metric``
(Celsius, m/s), ``imperial`` (Fahrenheit, miles per hour) or ``standard``
(Kelvin, m/s).  Humidity, pressure and cloud cover do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPERATURE_COLUMNS = ("temp", "feels_like", "temp_min", "temp_max")
KELVIN_OFFSET = 273.15          # 0 °C in kelvin
METRES_PER_SECOND_PER_MPH = 0.44704  # one mile per hour in m/s


def to_celsius(value: Column, units: Column) -> Column:
    """A temperature in the location's units as Celsius; unknown units pass unchanged."""
    return (F.when(units == "imperial", (value - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0))
             .when(units == "standard", value - F.lit(KELVIN_OFFSET))
             .otherwise(value))


def to_metres_per_second(value: Column, units: Column) -> Column:
    """A wind speed in the location's units as m/s."""
    return F.when(units == "imperial", value * F.lit(METRES_PER_SECOND_PER_MPH)).otherwise(value)


def metric_observations(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Observations (with ``location_id``) in metric units, joined to their location's setting.

    The join is keyed on ``location_id``; adaptive execution broadcasts the
    location side when its measured size is small and shuffles otherwise.
    """
    units = F.col("units")
    joined = observations.join(locations.select("location_id", "units"), "location_id", "left")
    return joined.withColumns({
        **{c: to_celsius(F.col(c), units) for c in TEMPERATURE_COLUMNS},
        "wind_speed": to_metres_per_second(F.col("wind_speed"), units),
    })
