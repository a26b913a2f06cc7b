"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os

import pytest

from skyfold.__main__ import main
from skyfold.plans import observations
from skyfold.plans.catalog import jobs


def test_catalog_names_every_batch_job():
    names = set(jobs())
    assert {"city_weather_summary", "ingest_payloads_batch", "daytime_summary", "hourly_profile",
            "location_fetch_health", "replace_snapshot"} <= names
    assert not names & {"cleaned", "cleaned_once", "responses"}


def test_cli_writes_the_job_result(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    assert main(["city_weather_summary", sf0001, out], spark=spark) == 0
    written = spark.read.parquet(out)
    expected = observations.city_weather_summary(spark, sf0001)
    assert written.count() == expected.count() and written.exceptAll(expected).count() == 0
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001, out], spark=spark)
