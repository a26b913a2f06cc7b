"""skyfold: Spark jobs for keyed, timestamped weather observations.

The package turns landed weather-service responses into typed observations,
cleans and profiles them, keeps snapshot and history tables, and computes
per-location summaries, extremes, hour-of-day profiles, correlations and
distribution statistics.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans, prunes and
pushes down the work and nothing passes through the driver.

Layout:

* ``skyfold.functions`` - Column expressions (number coercion, rounding,
  clock fields, labels, JSON export).
* ``skyfold.sources``   - declared table schemas and readers, payload
  parsing, the HTTP fetch job and the table writers (snapshot, history).
* ``skyfold.operators`` - cleaning, profiling, summaries, extremes,
  daytime analysis, distributions, monitor-log and fetch-log analysis.
* ``skyfold.plans``     - end-to-end jobs over a folder of stored tables.
* ``skyfold.streaming`` - the Structured Streaming versions of ingest,
  the monitor log and the hourly profile, and the poll stream.
"""

__version__ = "0.1.0"
