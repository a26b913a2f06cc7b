"""Cleaning against a plain pandas statement of the same rules, on generated dirty batches."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyfold import schemas
from skyfold.operators.clean import clean_observations

UTC = dt.timezone.utc
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
BANDS = [(10, "Frío Extremo"), (18, "Frío"), (25, "Templado"), (30, "Cálido")]
DAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

text_number = st.one_of(
    st.sampled_from(["21.5", " 21.50 ", "9.99", "10", "30", "n/a", "", "NaN", "--", "N/D", "null", "1e1", "-4."]),
    st.none())
row = st.tuples(
    st.sampled_from(["Lima", "Quito", "Lima ", "Medellín", None]),
    text_number,
    st.sampled_from([1.5, float("nan"), None]),
    st.sampled_from(["80", " 80", "n/a", None]),
    st.sampled_from(["nubes", "lluvia", None]),
    st.sampled_from([dt.datetime(2025, 3, 2, 23, 0, tzinfo=UTC), dt.datetime(2025, 3, 3, 1, 0, tzinfo=UTC), None]),
)


def number(x):
    if x is None:
        return np.nan
    x = x.strip()
    return float(x) if NUMBER.fullmatch(x) else np.nan


def pandas_clean(rows):
    pdf = pd.DataFrame(rows, columns=["obs_id", "city", "temp", "feels_like", "humidity", "description", "observed_at"])
    pdf = pdf.dropna(subset=["city", "temp", "description"])
    pdf["temp"] = pdf["temp"].map(number)
    pdf["humidity"] = pdf["humidity"].map(number)
    pdf = pdf[pdf["temp"].notna()].copy()
    pdf["weekday"] = [None if t is None or pd.isna(t) else DAYS[t.weekday()] for t in pdf["observed_at"]]
    pdf["temp_band"] = [next((label for edge, label in BANDS if t < edge), "Calor Extremo") for t in pdf["temp"]]
    keys = [c for c in pdf.columns if c != "obs_id"]
    kept = pdf.fillna({"feels_like": -999.0, "humidity": -999.0}).astype({"observed_at": object})
    kept["observed_at"] = kept["observed_at"].map(lambda t: "none" if t is None or pd.isna(t) else str(t))
    kept["weekday"] = kept["weekday"].fillna("none")
    return set(kept.groupby(keys, dropna=False)["obs_id"].min().tolist())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_cleaning_matches_pandas(spark, rows):
    rows = rows + rows[: len(rows) // 3]  # repeated records under new ids
    numbered = [(i + 1, *r) for i, r in enumerate(rows)]
    full = [(i, c, t, f, 0.0, 1.0, h, "1000", d, 2.0, 3.0, ts) for i, c, t, f, h, d, ts in numbered]
    df = spark.createDataFrame(full, schemas.OBSERVATIONS)
    got = {r.obs_id for r in clean_observations(df).select("obs_id").collect()}
    assert got == pandas_clean(numbered)
