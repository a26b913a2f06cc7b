"""Order statistics without sending a whole group to one task.

A window ``partitionBy(g).orderBy(v)`` sorts each group inside a single task,
so one hot group (a third of all rows) becomes one giant task.  The operators
here range-partition on ``(g, v)`` instead: a hot group is split across many
tasks by value, each task counts its slice, and a small table of per-slice
counts (at most partitions + groups rows) turns local ranks into global ones.

* ``positions``       - dense 1-based row numbers within groups (``row_number``).
* ``nearest_values``  - the last value ahead of each row and the first one behind it.
* ``exact_quantiles`` - linearly interpolated quantiles, as pandas computes
  them, from value counts rather than rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.session import shared_dir

_PID = "__slice"
_AT = "__at"


def _slices(df: DataFrame, keys: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``keys``; tag every row with its slice and its place there (from 0).

    The tagged rows are checkpointed (written to the shared checkpoint
    folder), because the slice counts and the ranks are computed in two
    branches: re-running the range partitioning for each branch could sample
    different bounds and put a row in different slices.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the bits below the partition's number
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumns({_PID: F.spark_partition_id(), _AT: place}))
    return tagged.checkpoint(eager=True)


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols`` where nulls match nulls; keeps the left columns' names."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, "inner").drop(*[f"__r_{c}" for c in cols])


def _slice_offsets(sliced: DataFrame, group_cols: Sequence[str], weight: Column) -> DataFrame:
    """Per (slice, group): rows of the group in earlier slices, its first place in the slice, and its total."""
    counts = sliced.groupBy(_PID, *group_cols).agg(F.sum(weight).alias("__in_slice"), F.min(_AT).alias("__first"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    earlier = by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        _PID, *group_cols, "__first",
        F.coalesce(F.sum("__in_slice").over(earlier), F.lit(0)).alias("__before_slice"),
        F.sum("__in_slice").over(by_group).alias("__group_n"),
    )


def positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
              name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group in ``order``.

    ``order`` must make rows unique within a group (end it with an id), so
    the numbering is deterministic.  Equivalent to
    ``row_number().over(Window.partitionBy(*group_cols).orderBy(*order))``.
    """
    keys = [F.col(g) for g in group_cols] + list(order)
    sliced = _slices(df, keys, partitions)
    offsets = _slice_offsets(sliced, group_cols, F.lit(1))
    out = _join_on(sliced, offsets.drop("__group_n"), [_PID, *group_cols])
    return out.withColumn(name, (F.col("__before_slice") + F.col(_AT) - F.col("__first") + 1).cast("long")) \
              .drop(_PID, _AT, "__first", "__before_slice")


def nearest_values(df: DataFrame, order: Sequence[Column], value: str, before: str, after: str,
                   partitions: int | None = None) -> DataFrame:
    """Add the last non-null ``value`` ahead of each row and the first one behind it, in ``order``.

    Both directions are running windows, whose cost is one step a row; a frame
    that reaches down to the last row would be read anew for each row.
    """
    sliced = _slices(df, order, partitions)

    def nearest(column: str, by: Column, *slices: str) -> Column:
        """The last non-null one among the rows ahead."""
        return F.last(column, ignorenulls=True).over(Window.partitionBy(*slices or [F.lit(0)]).orderBy(by).rowsBetween(Window.unboundedPreceding, -1))

    known = sliced.where(F.col(value).isNotNull())
    ends = (sliced.select(_PID).distinct()
            .join(known.groupBy(_PID).agg(F.min_by(value, _AT).alias("__first"), F.max_by(value, _AT).alias("__last")), _PID, "left")
            .select(_PID, nearest("__last", F.col(_PID)).alias("__earlier"), nearest("__first", F.desc(_PID)).alias("__later")))
    local = sliced.withColumns({before: nearest(value, F.col(_AT), _PID), after: nearest(value, F.desc(_AT), _PID)})
    return (local.join(ends, _PID).withColumns({before: F.coalesce(before, "__earlier"), after: F.coalesce(after, "__later")})
            .drop(_PID, _AT, "__earlier", "__later"))


def counted_values(df: DataFrame, group: str, value: str | Column, name: str) -> DataFrame:
    """Each value of each group once, with the number of its ``rows``, written to the checkpoint folder.

    Jobs that need several statistics of the values read this small table
    instead of computing the rows again.  Nulls are left out.
    """
    shared_dir(df.sparkSession)
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(group, v.alias(name)).where(F.col(name).isNotNull())
              .groupBy(group, name).agg(F.count(F.lit(1)).alias("rows")).checkpoint())


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str | Column,
                    probs: Sequence[float], partitions: int | None = None, count: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly.

    For probability p and n non-null values sorted ascending, the quantile
    lies between the values at 0-based positions ``floor((n-1)p)`` and the
    next one, like pandas' default.  Returns ``(*group_cols, p, q, n)`` with
    one row per group having values and per p.  NaN counts as missing.

    Values are first reduced to (group, value, count), which a partial
    aggregate does on each map task, so heavy repeats cost nothing.  The
    distinct values are range-partitioned and ranked slice by slice, so no
    task holds a whole group.  Where ``df`` already holds each value of a
    group once, ``count`` names the column that says how often it occurs.
    """
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*group_cols, F.nanvl(v.cast("double"), F.lit(None).cast("double")).alias("__v"),
                       (F.lit(1) if count is None else F.col(count)).cast("long").alias("__c")).where(F.col("__v").isNotNull())
    counted = values if count else values.groupBy(*group_cols, "__v").agg(F.count(F.lit(1)).alias("__c"))
    keys = [F.col(g) for g in group_cols] + [F.col("__v")]
    sliced = _slices(counted, keys, partitions)
    offsets = _slice_offsets(sliced, group_cols, F.col("__c"))
    local = (Window.partitionBy(_PID, *group_cols).orderBy("__v")
             .rowsBetween(Window.unboundedPreceding, -1))
    ranked = _join_on(sliced.withColumn("__local_before", F.coalesce(F.sum("__c").over(local), F.lit(0))),
                      offsets, [_PID, *group_cols])
    # 0-based positions [start, end] held by this distinct value.
    start = F.col("__before_slice") + F.col("__local_before")
    end = start + F.col("__c") - F.lit(1)
    hits = []
    for p in probs:
        pos = (F.col("__group_n") - F.lit(1)).cast("double") * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.least(lo + F.lit(1), F.col("__group_n") - F.lit(1))
        frac = pos - lo
        for which, at in (("lo", lo), ("hi", hi)):
            hits.append(F.when((at >= start) & (at <= end), F.struct(
                F.lit(float(p)).alias("p"), F.lit(which).alias("which"),
                frac.alias("frac"), F.col("__v").alias("v"))))
    found = ranked.select(*group_cols, F.col("__group_n").alias("n"),
                          F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h"))
    picked = found.groupBy(*group_cols, "n", F.col("h.p").alias("p")).agg(
        F.max(F.when(F.col("h.which") == "lo", F.col("h.v"))).alias("lo"),
        F.max(F.when(F.col("h.which") == "hi", F.col("h.v"))).alias("hi"),
        F.max("h.frac").alias("frac"))
    q = F.when(F.col("frac") == 0, F.col("lo")).otherwise(
        F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("frac"))
    return picked.select(*group_cols, "p", q.alias("q"), "n")
