"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyfold.plans import fetches, history, monitor, observations, snapshot

_HELPERS = {"raw_observations", "cleaned", "cleaned_once", "snapshot", "history", "analysed_history",
            "daytime", "readings", "responses"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Name -> job ``(spark, base_dir) -> DataFrame`` for every batch job of the plan modules."""
    out = {}
    for module in (observations, snapshot, history, monitor, fetches):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", "") == module.__name__):
                out[name] = fn
    return dict(sorted(out.items()))
