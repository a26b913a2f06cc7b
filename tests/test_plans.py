"""Shape of the physical plans: Python only where needed, filters and pruning at the scan."""

from __future__ import annotations

import pytest

from skyfold.plans import monitor, observations
from skyfold.plans.catalog import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
USES_PYTHON = {"group_mean_bootstrap_ci"}
WRITERS = {"replace_snapshot", "update_snapshot_note", "append_history", "backfill_history_if_empty",
           "compact_history", "rebuild_stored_tables", "implausible_measures", "temperature_forecast"}
JOBS = {name: fn for name, fn in jobs().items() if name not in WRITERS}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_python_runs_only_where_needed(spark, sf0001, name):
    text = plan_text(JOBS[name](spark, sf0001))
    has_python = any(node in text for node in PYTHON_NODES)
    assert has_python == (name in USES_PYTHON), name


def test_summary_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan_text(observations.city_weather_summary(spark, sf0001))
    assert "PushedFilters: [IsNotNull(city), IsNotNull(temp), IsNotNull(description)]" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "obs_id" not in scan.split("ReadSchema")[1]


def test_monitor_scan_reads_only_used_columns(spark, sf0001):
    text = plan_text(monitor.hourly_profile(spark, sf0001))
    schema = [line for line in text.splitlines() if "FileScan parquet" in line][0].split("ReadSchema: ")[1]
    assert "description" not in schema and "reading_id" not in schema and "observed_at" in schema
