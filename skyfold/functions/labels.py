"""Category and value labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperature bands in Celsius: below 10, below 18, below 25, below 30, and the rest.
TEMP_BAND_EDGES = (10.0, 18.0, 25.0, 30.0)
TEMP_BAND_LABELS = ("Frío Extremo", "Frío", "Templado", "Cálido", "Calor Extremo")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def temperature_band(c, edges=TEMP_BAND_EDGES, labels=TEMP_BAND_LABELS) -> Column:
    """Label of the band a temperature falls in; each band includes its lower edge.

    ``labels`` has one more entry than ``edges``.  Null in, null out.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_order(c, labels=TEMP_BAND_LABELS) -> Column:
    """Position 1..k of a band label, coldest first; null for other text."""
    c = _col(c)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(c == F.lit(label), F.lit(i)) if expr is None else expr.when(c == F.lit(label), F.lit(i))
    return expr.cast("int")


def value_label(c, unit: str = "°C", decimals: int = 1) -> Column:
    """A value printed with fixed decimals and a unit, as chart labels show it.

    Rounding is half to even on the exact binary value (``format_number``
    does that; ``format_string`` would round the shortest decimal form half
    up), so 16.25 prints 16.2 and 11.65, just above the half, prints 11.7.
    """
    c = _col(c)
    text = F.regexp_replace(F.format_number(c, decimals), ",", "")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit(unit)))


def unit_symbol(units) -> Column:
    """Temperature symbol of a units setting: '°C' for metric, '°F' otherwise (values are not converted)."""
    u = _col(units)
    return F.when(u == F.lit("metric"), F.lit("°C")).otherwise(F.lit("°F"))
