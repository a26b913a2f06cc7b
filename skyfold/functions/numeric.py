"""Number coercion and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.  Anything else, 'NaN' and 'inf' included,
# is not a reading.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def to_number(c, data_type: T.DataType | None = None) -> Column:
    """Coerce a measure to double.

    Text is trimmed of white space and kept only when it reads as a decimal
    number, so ``' 21.5 '`` and ``'21.50'`` give 21.5 while ``'n/a'``, ``''``,
    ``'NaN'`` and ``'--'`` give null.  A double column only has NaN turned
    into null.  Pass ``data_type`` to skip the check of the input type.
    """
    c = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return nan_to_null(c.cast(T.DoubleType()))
    if data_type is not None and isinstance(data_type, T.NumericType):
        return c.cast(T.DoubleType())
    return number_from_trimmed(trim_white_space(c))


def trim_white_space(c) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(_col(c).cast(T.StringType()), r"^\s+|\s+$", "")


def number_from_trimmed(text) -> Column:
    """The number a trimmed text reads as, or null when it is not a decimal number."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.cast(T.DoubleType()))


def round_half_even(c, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves to even, on the scaled double.

    ``rint(x * 10^d) / 10^d`` is what NumPy and pandas do, so 2.675 gives
    2.68 and 0.125 gives 0.12.  Spark's ``round`` and ``bround`` work on the
    decimal value instead and disagree on values that are not exact in binary.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def mean_half_even(c, digits: int = 2) -> Column:
    """Aggregate: the mean rounded to ``digits`` decimals, halves to even, decided exactly.

    Values are summed as decimals (six places), so the sum does not depend on
    the order in which partial sums meet; ``sum · 10^d / n`` is then a single
    correctly rounded division, so a mean lying exactly on a half is
    recognised as one and goes to the even neighbour.  NaN counts as missing.
    A group with a value too large for such a sum gets its plain mean, rounded.
    """
    c = F.nanvl(_col(c).cast(T.DoubleType()), F.lit(None))
    scale = 10 ** digits
    fits = F.abs(c) < 1e13
    total = F.sum(F.when(fits, c).cast(T.DecimalType(20, 6)))
    scaled = (total * F.lit(scale)).cast(T.DoubleType())
    exact = F.rint(F.try_divide(scaled, F.count(c).cast(T.DoubleType()))) / F.lit(float(scale))
    return F.when(F.coalesce(F.bool_and(fits), F.lit(True)), exact).otherwise(round_half_even(F.avg(c), digits))
