"""Profiles of a table: nulls, types, descriptive statistics, frequencies.

Each profile is one aggregate over the table (a single scan with partial
aggregation on every map task), unpivoted afterwards into a long table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.operators.clean import is_nullish, required_present
from skyfold.operators.ordering import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
_Q_NAMES = {0.25: "25%", 0.5: "50%", 0.75: "75%"}


def _long(agg_row: DataFrame, rows: Sequence[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*rows)))


def null_counts(raw: DataFrame, required: Sequence[str] = ("city", "temp", "description")) -> DataFrame:
    """Nulls per column (NaN counts as null) before and after dropping incomplete rows."""
    keep = required_present(required)
    aggs = []
    for f in raw.schema.fields:
        miss = is_nullish(f.name, f.dataType)
        aggs += [F.count_if(miss).alias(f"{f.name}__b"), F.count_if(miss & keep).alias(f"{f.name}__a")]
    wide = raw.agg(*aggs)
    return _long(wide, [F.struct(F.lit(f.name).alias("column_name"),
                                 F.col(f"{f.name}__b").alias("nulls_before"),
                                 F.col(f"{f.name}__a").alias("nulls_after"))
                        for f in raw.schema.fields])


def schema_profile(raw: DataFrame) -> DataFrame:
    """Position, Spark SQL type, non-missing count and table size of every column."""
    fields = raw.schema.fields
    wide = raw.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count_if(~is_nullish(f.name, f.dataType)).alias(f"{i}__nn")
                     for i, f in enumerate(fields)])
    return _long(wide, [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"{i}__nn").alias("non_null"), F.col("__rows").alias("total_rows"))
                        for i, f in enumerate(fields)])


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """count, mean, std, min, 25%, 50%, 75%, max of one numeric column (nulls and NaN skipped).

    Quartiles are exact and interpolated; with no value, count is 0 and the rest null.
    """
    spark = df.sparkSession
    v = F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))
    vals = df.select(v.alias("v"))
    moments = vals.agg(F.count("v").cast("double").alias("count"), F.avg("v").alias("mean"),
                       F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    moment_rows = _long(moments, [F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value"))
                                  for s in ("count", "mean", "std", "min", "max")])
    names = spark.createDataFrame([(p, _Q_NAMES[p]) for p in QUARTILES], "p double, statistic string")
    quart_rows = names.join(exact_quantiles(vals, [], "v", QUARTILES), "p", "left") \
                      .select("statistic", F.col("q").alias("value"))
    return moment_rows.unionByName(quart_rows)


def value_counts(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(count_name))
              .orderBy(F.col(count_name).desc(), F.col(column)))


def duplicate_count(df: DataFrame, id_col: str = "obs_id") -> DataFrame:
    """Rows equal to another row with a lower id in every other column (nulls equal)."""
    data_cols = [c for c in df.columns if c != id_col]
    groups = df.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and emptiness of each named table, as one small union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_empty", F.col("rows") == 0)


# ---------------------------------------------------------------------------
# describe_all: numeric, text and time columns of a raw table


def _kinds(df: DataFrame):
    nums, texts, times = [], [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            texts.append(f.name)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            times.append(f.name)
        elif isinstance(f.dataType, T.NumericType):
            nums.append(f.name)
    return nums, texts, times


def _numeric_long(df: DataFrame, nums, times) -> DataFrame:
    """(column_name, v) for numeric and time columns; time as epoch microseconds."""
    parts = [F.struct(F.lit(c).alias("column_name"),
                      F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("v"))
             for c in nums]
    parts += [F.struct(F.lit(c).alias("column_name"), F.unix_micros(F.col(c)).cast("double").alias("v"))
              for c in times]
    return df.select(F.inline(F.array(*parts))).where(F.col("v").isNotNull())


def describe_all(df: DataFrame, approx: bool = False, accuracy: int = 10000,
                 rsd: float = 0.02) -> DataFrame:
    """Profile every column: (column_name, statistic, num_value, text_value, time_value).

    Numbers give count, mean, std, min, quartiles and max; text gives count,
    unique, top and freq; timestamps give count, mean, min, quartiles and max.
    With ``approx`` the quartiles come from ``percentile_approx`` and the
    distinct count from HyperLogLog++, for tables too large for exact order
    statistics; counts, means, extremes and ``freq`` stay exact.
    """
    nums, texts, times = _kinds(df)
    long = _numeric_long(df, nums, times)
    # Means of epoch microseconds come from an exact decimal sum: a double sum
    # of values near 1.7e15 loses whole microseconds once it passes 2^53.
    time_names = F.array(*[F.lit(c) for c in times]) if times else F.array().cast("array<string>")
    is_time = F.array_contains(time_names, F.col("column_name"))
    exact_mean = F.avg(F.when(is_time, F.col("v")).cast("decimal(20,0)")).cast("double")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.when(is_time, exact_mean)
         .otherwise(F.avg("v")).alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    if approx:
        q = long.groupBy("column_name").agg(
            F.percentile_approx("v", list(QUARTILES), accuracy).alias("__qs"))
        quarts = q.select("column_name", *[F.col("__qs")[i].alias(_Q_NAMES[p]) for i, p in enumerate(QUARTILES)])
    else:
        qs = exact_quantiles(long, ["column_name"], "v", QUARTILES)
        quarts = qs.groupBy("column_name").agg(
            *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(_Q_NAMES[p]) for p in QUARTILES])
    columns = df.sparkSession.createDataFrame([(c,) for c in nums + times], "column_name string")
    stats = columns.join(moments, "column_name", "left").join(quarts, "column_name", "left") \
                   .withColumn("count", F.coalesce(F.col("count"), F.lit(0)))
    time_set = F.array(*[F.lit(c) for c in times]) if times else F.array().cast("array<string>")
    is_time = F.array_contains(time_set, F.col("column_name"))
    num_rows = []
    for s in ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]:
        val = F.col(f"`{s}`")
        as_time = F.timestamp_micros(F.round(val).cast("long"))
        time_stat = s != "count" and s != "std"
        num_rows.append(F.struct(
            F.lit(s).alias("statistic"),
            (F.when(~is_time, val) if time_stat else val).cast("double").alias("num_value"),
            F.lit(None).cast("string").alias("text_value"),
            (F.when(is_time, as_time) if time_stat else F.lit(None).cast("timestamp")).alias("time_value")))
    numeric_out = stats.select("column_name", F.inline(F.array(*num_rows)))
    # Time columns have no std row.
    numeric_out = numeric_out.where(~(is_time & (F.col("statistic") == "std")))
    if not texts:
        return numeric_out
    text_out = _text_profile(df, texts, approx, rsd)
    return numeric_out.unionByName(text_out)


def _text_profile(df: DataFrame, texts, approx: bool, rsd: float) -> DataFrame:
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("t"))
                                        for c in texts]))).where(F.col("t").isNotNull())
    freq = long.groupBy("column_name", "t").agg(F.count(F.lit(1)).alias("freq"))
    if approx:
        uniq = long.groupBy("column_name").agg(F.approx_count_distinct("t", rsd).alias("unique"),
                                               F.count(F.lit(1)).alias("count"))
        top = freq.groupBy("column_name").agg(
            F.max_by(F.struct("t", "freq"), F.struct("freq", F.col("t"))).alias("top"))
        stats = uniq.join(top, "column_name", "left")
    else:
        stats = freq.groupBy("column_name").agg(
            F.sum("freq").alias("count"), F.count(F.lit(1)).alias("unique"),
            F.max_by(F.struct("t", "freq"), F.struct("freq", F.col("t"))).alias("top"))
    all_cols = df.sparkSession.createDataFrame([(c,) for c in texts], "column_name string")
    stats = all_cols.join(stats, "column_name", "left")
    rows = [
        F.struct(F.lit("count").alias("statistic"), F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("num_value"),
                 F.lit(None).cast("string").alias("text_value"), F.lit(None).cast("timestamp").alias("time_value")),
        F.struct(F.lit("unique").alias("statistic"), F.coalesce(F.col("unique"), F.lit(0)).cast("double").alias("num_value"),
                 F.lit(None).cast("string").alias("text_value"), F.lit(None).cast("timestamp").alias("time_value")),
        F.struct(F.lit("top").alias("statistic"), F.lit(None).cast("double").alias("num_value"),
                 F.col("top.t").alias("text_value"), F.lit(None).cast("timestamp").alias("time_value")),
        F.struct(F.lit("freq").alias("statistic"), F.col("top.freq").cast("double").alias("num_value"),
                 F.lit(None).cast("string").alias("text_value"), F.lit(None).cast("timestamp").alias("time_value")),
    ]
    return stats.select("column_name", F.inline(F.array(*rows)))


def cleaning_audit(raw: DataFrame, id_col: str = "obs_id") -> DataFrame:
    """Rows after each cleaning stage and rows removed by it, from one aggregate.

    Stages: input, required (complete rows), parsed (temperature readable),
    deduplicated (one row per distinct record).  The distinct count runs as
    a partial aggregate keyed on the record, like the deduplication itself.
    """
    from skyfold.operators.clean import add_labels, coerce_measures, row_tuple
    keep = required_present()
    typed = add_labels(coerce_measures(raw.withColumn("__req", keep)))
    parsed = F.col("__req") & F.col("temp").isNotNull()
    record = row_tuple(typed.drop("__req"), id_col)
    counts = typed.agg(F.count(F.lit(1)).alias("input"), F.count_if(F.col("__req")).alias("required"),
                       F.count_if(parsed).alias("parsed"),
                       F.count_distinct(F.when(parsed, record)).alias("deduplicated"))
    stages = ["input", "required", "parsed", "deduplicated"]
    rows = []
    for i, s in enumerate(stages):
        removed = F.lit(0).cast("long") if i == 0 else F.col(stages[i - 1]) - F.col(s)
        rows.append(F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows"),
                             removed.cast("long").alias("removed")))
    return counts.select(F.inline(F.array(*rows)))
