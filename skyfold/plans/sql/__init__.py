"""Reference SQL (DuckDB dialect) stating what each query returns.

One file per query, named for what it computes, over the stored tables
registered as views under their names.  ``{{name}}`` in a file stands for the
query in ``name.sql``, so every file is a complete statement once loaded.  The tests run these in DuckDB and compare with the Spark jobs.

NaN is recognised as ``lower(CAST(x AS VARCHAR)) IN ('nan', '-nan')``: DuckDB
folds ``isnan(x)`` to false from Parquet column statistics, which do not
record NaN.
"""

from __future__ import annotations

import re
from importlib import resources


_PARTS = ("cleaned_observations.sql", "accepted_responses.sql")  # only parts of other queries


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The complete reference statement of query ``name``."""
    return re.sub(r"\{\{(\w+)\}\}", lambda mark: load(mark[1]), _read(name))


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name not in _PARTS)
