"""Rows as JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rows_to_json(df: DataFrame, time_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]xxx") -> Column:
    """One JSON object per row with every column as a key and nulls kept (NaN as null).

    Timestamps become text in the session zone, e.g. ``2025-01-01 04:12:03+00:00``,
    with microseconds only when they are non-zero.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            micros = F.unix_micros(c) % F.lit(1_000_000)
            whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
            zone = F.date_format(c, "xxx")
            c = F.when(c.isNotNull(), F.concat(whole, frac, zone))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))  # JSON has no NaN
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
