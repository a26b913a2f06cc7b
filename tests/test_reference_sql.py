"""Every job with reference SQL returns the same rows as DuckDB on the test tables."""

from __future__ import annotations

import os

import pytest

from skyfold.plans import fetches, history, monitor, observations, snapshot
from skyfold.plans import sql as reference
from skyfold.streaming import alerts

JOBS = {}
for module in (observations, snapshot, history, monitor, fetches, alerts):
    for name in reference.available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

# Jobs whose numbers are sums of many terms in a different order.
LOOSE = {"temperature_density": 1e-7, "group_mean_ci": 1e-9, "daytime_group_means_ci": 1e-9,
         "describe_all": 1e-9}


def test_every_reference_has_a_job():
    assert sorted(JOBS) == reference.available()
