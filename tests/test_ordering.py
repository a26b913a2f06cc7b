"""Distributed positions and exact quantiles against a window and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyfold.operators.ordering import exact_quantiles, positions


def skewed(spark, n=4000, seed=7):
    """A third of the rows in one group, repeated values, nulls and NaN."""
    rng = np.random.default_rng(seed)
    groups = np.where(rng.random(n) < 0.34, "hot", rng.choice([f"g{i}" for i in range(25)] + [None], n))
    values = np.where(rng.random(n) < 0.5, rng.integers(0, 40, n).astype(float), np.round(rng.normal(size=n), 2))
    values[rng.random(n) < 0.05] = np.nan
    rows = [(i, None if g is None or g == "None" else str(g), None if (np.isnan(v) and i % 2) else float(v))
            for i, (g, v) in enumerate(zip(groups, values))]
    return spark.createDataFrame(rows, "id long, g string, v double"), rows


def test_positions_equal_row_number(spark):
    df, _ = skewed(spark)
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    got = positions(df, ["g"], order).select("id", "pos")
    ref = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rn"))
    joined = got.join(ref, "id")
    assert joined.count() == df.count()
    assert joined.where("pos != rn").count() == 0


def test_positions_without_groups(spark):
    df, _ = skewed(spark, n=500)
    got = [r.pos for r in positions(df, [], [F.col("id").desc()]).orderBy(F.col("id").desc()).collect()]
    assert got == list(range(1, 501))


def test_exact_quantiles_equal_pandas(spark):
    df, rows = skewed(spark)
    got = exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.75, 1.0]).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).dropna(subset=["v"])
    pdf["g"] = pdf["g"].fillna("<null>")
    exp = pdf.groupby("g")["v"].quantile([0.0, 0.25, 0.5, 0.75, 1.0]).rename("e").reset_index()
    exp.columns = ["g", "p", "e"]
    got["g"] = got["g"].fillna("<null>")
    m = got.merge(exp, on=["g", "p"], how="outer")
    assert len(m) == len(exp) and m["q"].notna().all()
    assert np.allclose(m["q"], m["e"], rtol=0, atol=1e-12)


def test_a_hot_group_is_split_across_slices(spark):
    from skyfold.operators.ordering import _slices
    df, _ = skewed(spark, n=6000)
    sliced = _slices(df.where(F.col("v").isNotNull()), [F.col("g"), F.col("v"), F.col("id")], 8)
    per_slice = {r["__slice"]: r["count"] for r in sliced.where(F.col("g") == "hot").groupBy("__slice").count().collect()}
    hot_rows = sum(per_slice.values())
    assert len(per_slice) >= 3 and max(per_slice.values()) < 0.6 * hot_rows
