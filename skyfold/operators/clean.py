"""Cleaning of raw observation records.

The stages run in a fixed order: drop incomplete rows, coerce the measures,
drop rows whose temperature did not parse, add the weekday and temperature
band, and keep one row of each group of repeated records.  Coercion comes
before deduplication, so ``'21.5'`` and ``'21.50'`` count as the same value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions import temperature_band, to_number, weekday_name
from skyfold.functions.numeric import number_from_trimmed, trim_white_space
from skyfold.functions.clock import WEEKDAY_NAMES_ES
from skyfold.schemas import MEASURES

REQUIRED_COLUMNS = ("city", "temp", "description")


def required_present(required=REQUIRED_COLUMNS) -> Column:
    """True where every required column is non-null (text such as 'n/a' counts as present)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.where(required_present(required))


def coerce_measures(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Make every measure a double; unreadable text and NaN become null, no row is dropped.

    Text measures are trimmed once into a column that the number test and the
    cast both read, instead of running the trimming expression twice per value.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [m for m in measures if isinstance(types.get(m), T.StringType)]
    trimmed = df.withColumns({f"__trim_{m}": trim_white_space(m) for m in texts})
    coerced = trimmed.withColumns({
        m: number_from_trimmed(f"__trim_{m}") if m in texts else to_number(m, types[m])
        for m in measures if m in types})
    return coerced.drop(*[f"__trim_{m}" for m in texts])


def drop_unparsed(df: DataFrame, column: str = "temp") -> DataFrame:
    """Drop rows whose temperature is null after coercion; other nulls stay."""
    return df.where(F.col(column).isNotNull())


def add_labels(df: DataFrame, weekday_names=WEEKDAY_NAMES_ES) -> DataFrame:
    """Add the UTC weekday name and the temperature band."""
    return df.withColumns({
        "weekday": weekday_name("observed_at", weekday_names),
        "temp_band": temperature_band("temp"),
    })


def drop_repeats(df: DataFrame, id_col: str = "obs_id") -> DataFrame:
    """Keep the lowest id of rows equal in every other column (nulls equal).

    Planned as a hash aggregate keyed on the data columns with a partial
    ``min`` on each map task, so a heavily repeated record is combined before
    the shuffle.
    """
    data_cols = [c for c in df.columns if c != id_col]
    kept = df.groupBy(*data_cols).agg(F.min(id_col).alias(id_col))
    return kept.select(*df.columns)


def parsed_observations(raw: DataFrame, weekday_names=WEEKDAY_NAMES_ES) -> DataFrame:
    """Cleaning stages 1 to 5: required columns, coercion, parse check, labels."""
    return add_labels(drop_unparsed(coerce_measures(drop_incomplete(raw))), weekday_names)


def clean_observations(raw: DataFrame, weekday_names=WEEKDAY_NAMES_ES) -> DataFrame:
    """The full cleaning chain; running it on its own output changes nothing."""
    return drop_repeats(parsed_observations(raw, weekday_names))


# Plausible range of each measure, both ends included (Celsius, percent, hPa, m/s).
PLAUSIBLE = {
    "temp": (-100.0, 70.0), "feels_like": (-100.0, 70.0), "temp_min": (-100.0, 70.0), "temp_max": (-100.0, 70.0),
    "humidity": (0.0, 100.0), "cloud_pct": (0.0, 100.0), "pressure": (850.0, 1100.0), "wind_speed": (0.0, 120.0),
}


def implausible_measures(cleaned: DataFrame, ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE) -> DataFrame:
    """Measures outside their range, one row for each: ``obs_id, measure, city, value``.

    All ranges are tested in one pass over the rows.  A null is never implausible.
    """
    flagged = [F.when(~F.col(m).between(low, high), F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")))
               for m, (low, high) in ranges.items()]
    return (cleaned.select("obs_id", "city", F.explode(F.array_compact(F.array(*flagged))).alias("flag"))
                   .select("obs_id", "flag.measure", "city", "flag.value"))


def row_tuple(df: DataFrame, id_col: str = "obs_id") -> Column:
    """All columns but the id as one struct, the identity of a record."""
    return F.struct(*[F.col(c) for c in df.columns if c != id_col])


def is_nullish(c: str, data_type: T.DataType) -> Column:
    """Null, or NaN in a floating-point column."""
    col = F.col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()
