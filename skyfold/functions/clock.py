"""Clock fields of instants.

Hours, dates and weekdays are computed from the epoch value, so they are UTC
whatever the session time zone, and they stay plain arithmetic inside
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# Weekday names, Monday first, as the reports print them.
WEEKDAY_NAMES_ES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")
WEEKDAY_NAMES_EN = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_timestamp(c) -> Column:
    """Epoch seconds (number) to a UTC instant."""
    return F.timestamp_seconds(_col(c))


def _epoch_micros(c) -> Column:
    return F.unix_micros(_col(c))


def utc_hour(c) -> Column:
    """Hour 0-23 of an instant on the UTC clock; null stays null."""
    hours = F.floor(_epoch_micros(c) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_date(c) -> Column:
    """Calendar date of an instant on the UTC clock."""
    days = F.floor(_epoch_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def weekday_name(c, names=WEEKDAY_NAMES_ES) -> Column:
    """Name of the UTC weekday, from a Monday-first list of seven names."""
    days = F.floor(_epoch_micros(c) / F.lit(_MICROS_PER_DAY))
    monday_first = F.pmod(days + F.lit(3), F.lit(7))  # 1970-01-01 was a Thursday
    labels = F.array(*[F.lit(n) for n in names])
    return F.when(_col(c).isNotNull(), F.element_at(labels, (monday_first + F.lit(1)).cast("int")))


def shift_to_local(c, offset_hours=-5) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant at a fixed UTC offset.

    ``offset_hours`` is a number or a column of numbers; the default is the
    fixed UTC-5 the daytime analysis applies to every location.
    """
    micros = _epoch_micros(c)
    offset = offset_hours if isinstance(offset_hours, Column) else F.lit(offset_hours)
    shifted = micros + (offset * F.lit(_MICROS_PER_HOUR)).cast("long")
    # A UTC instant cast to wall-clock time in UTC: epoch micros -> NTZ.
    seconds = (shifted / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds)


def wall_clock_hour(c) -> Column:
    """Hour 0-23 of a wall-clock (TIMESTAMP_NTZ) value."""
    return F.hour(_col(c))


def parse_timestamp(c, fmt: str | None = None) -> Column:
    """Stored text (or a timestamp) as a timestamp; unreadable text fails the job under ANSI mode.

    Use ``F.try_to_timestamp`` instead where bad text should become null.
    """
    c = _col(c)
    return F.to_timestamp(c, fmt) if fmt else F.to_timestamp(c)


def stamp_time(at=None) -> Column:
    """One stamp for a whole run: the given instant, or the query's current time.

    ``current_timestamp()`` is fixed once per query, so every row of a write
    carries the same stamp.
    """
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")
