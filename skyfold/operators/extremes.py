"""Whole-row extremes, top-k and first matches.

Extremes are one aggregate of ``max_by``/``min_by`` over a struct of the row,
ordered by ``(measure, tie-breakers)``: a single pass with partial
aggregation on every map task and no sort of the table.  A null measure makes
the ordering key null, so the row never wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LATEST = 2**62  # orders a missing time after every real one


def earliest_first(time_col: str, id_col: str) -> list[Column]:
    """Tie-breakers preferring the earliest time (missing last), then the lowest id."""
    return [F.coalesce(F.unix_micros(F.col(time_col)), F.lit(_LATEST)), F.col(id_col)]


def extremes(df: DataFrame, specs: Sequence[tuple[str, str, str]], columns: Sequence[str],
             tie: Sequence[Column]) -> DataFrame:
    """One row per ``(label, measure, 'max'|'min')`` spec holding the extreme row.

    ``tie`` lists numeric expressions where lower wins among tied rows.  A
    measure with no non-null value gives no row.  Output: ``extreme`` and
    ``columns``.
    """
    row = F.struct(*[F.col(c) for c in columns])
    aggs = []
    for label, measure, kind in specs:
        x = F.col(measure)
        if kind == "max":
            key = F.struct(x.alias("x"), *[(-t).alias(f"t{i}") for i, t in enumerate(tie)])
            aggs.append(F.max_by(row, F.when(x.isNotNull(), key)).alias(label))
        elif kind == "min":
            key = F.struct(x.alias("x"), *[t.alias(f"t{i}") for i, t in enumerate(tie)])
            aggs.append(F.min_by(row, F.when(x.isNotNull(), key)).alias(label))
        else:
            raise ValueError(f"kind must be 'max' or 'min', not {kind!r}")
    wide = df.agg(*aggs)
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("extreme"), F.col(label).alias("row")) for label, _, _ in specs])))
    return long.where(F.col("row").isNotNull()).select("extreme", *[F.col(f"row.{c}").alias(c) for c in columns])


def top_k(df: DataFrame, measure: str, k: int, columns: Sequence[str], id_col: str,
          rank_name: str = "rank") -> DataFrame:
    """The k rows with the largest non-null measure, ties by lower id, ranked 1..k.

    Planned as ``TakeOrderedAndProject``: every task keeps its own k best and
    only those k rows per task meet in the final merge; the rank is numbered
    over the k survivors.
    """
    best = (df.where(F.col(measure).isNotNull())
              .orderBy(F.col(measure).desc(), F.col(id_col).asc()).limit(k)
              .select(*columns))
    w = Window.orderBy(F.col(measure).desc(), F.col(id_col).asc())
    return best.select(F.row_number().over(w).cast("int").alias(rank_name), *columns)


def first_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first n rows in ``order`` (a distributed top-n)."""
    return df.orderBy(*order).limit(n)


def first_match(df: DataFrame, condition: Column, id_col: str) -> DataFrame:
    """The matching row with the lowest id, or no row."""
    return df.where(condition).orderBy(F.col(id_col)).limit(1)
