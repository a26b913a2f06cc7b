"""Turn landed weather-service payloads into typed rows.

Bodies are parsed once into a VARIANT (``try_parse_json``) and read by path
(``try_variant_get``).  A path that is absent reads as SQL null, while a path
holding JSON null reads as a VARIANT null, so "missing" and "null" stay
distinguishable.  Numbers sent as JSON text are converted with the same rule
as raw measures.  Rejected bodies go to a quarantine frame with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions import epoch_seconds_to_timestamp, to_number
from skyfold.sources.tables import spread

# Payload paths of each output column.
MEASURE_PATHS = {
    "temp": "$.main.temp",
    "feels_like": "$.main.feels_like",
    "temp_min": "$.main.temp_min",
    "temp_max": "$.main.temp_max",
    "humidity": "$.main.humidity",
    "pressure": "$.main.pressure",
    "wind_speed": "$.wind.speed",
    "cloud_pct": "$.clouds.all",
}
DESCRIPTION_PATH = "$.weather[0].description"
TIME_PATH = "$.dt"
NAME_PATH = "$.name"


@dataclass(frozen=True)
class PayloadSpec:
    """Which measures a record needs; every listed path must be present."""
    measures: Sequence[str]

    @property
    def required_paths(self) -> list[str]:
        return [MEASURE_PATHS[m] for m in self.measures] + [TIME_PATH, DESCRIPTION_PATH]


# A full observation needs every measure; a monitor reading needs fewer paths.
OBSERVATION_SPEC = PayloadSpec(("temp", "feels_like", "temp_min", "temp_max", "humidity",
                                "pressure", "wind_speed", "cloud_pct"))
READING_SPEC = PayloadSpec(("temp", "humidity", "pressure", "wind_speed"))


def _text_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _present(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant").isNotNull()


def parse_payloads(responses: DataFrame, spec: PayloadSpec = OBSERVATION_SPEC,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Parse every body into its typed fields plus ``reason`` (null when accepted).

    ``reason`` is ``no_body`` (null body), ``not_json`` (not a JSON object,
    cut-off text included) or ``missing_path``.  ``keep`` lists input columns
    to carry along.
    """
    body = F.col("body")
    v = F.try_parse_json(body)
    # Parsed once; the object test reads the parsed value, not a second parse.
    is_object = F.col("__v").isNotNull() & F.col("__starts_object")
    texts = {"city": NAME_PATH, **{m: MEASURE_PATHS[m] for m in spec.measures},
             "description": DESCRIPTION_PATH, "observed_at": TIME_PATH}
    # Each path is read once as text.  A value proves its path exists, so the
    # presence probe (absent and JSON null differ) only runs when it is null.
    present = F.lit(True)
    for name, path in texts.items():
        if path in spec.required_paths:
            present = present & (F.col(f"__t_{name}").isNotNull() | _present(F.col("__v"), path))
    reason = (F.when(F.col("__missing"), F.lit("no_body"))
               .when(~F.col("__obj"), F.lit("not_json"))
               .when(~present, F.lit("missing_path")))
    record = F.struct(*[F.col(k) for k in keep], reason.alias("reason"),
                      F.col("__t_city").alias("city"),
                      *[to_number(F.col(f"__t_{m}")).alias(m) for m in spec.measures],
                      F.col("__t_description").alias("description"),
                      epoch_seconds_to_timestamp(to_number(F.col("__t_observed_at"))).alias("observed_at"))
    # The record comes out of a generator: filters on its fields (accepted or
    # rejected) stay above it instead of being pushed into the scan, where
    # they would parse every body a second time.
    return (responses.select(*keep, v.alias("__v"), body.rlike(r"^\s*\{").alias("__starts_object"),
                             body.isNull().alias("__missing"))
                     .withColumn("__obj", is_object)
                     .withColumns({f"__t_{name}": _text_at(F.col("__v"), path) for name, path in texts.items()})
                     .select(F.inline(F.array(record))))


def successful_fetches(responses: DataFrame, source: str | None = None) -> DataFrame:
    """Rows of landed responses with status 200, optionally of one source."""
    cond = F.col("status") == 200
    if source is not None:
        cond = cond & (F.col("source") == source)
    return responses.where(cond)


INGEST_COLUMNS = ("response_id", "location_id", "run_id", "source", "requested_name")


def parsed_observations(responses: DataFrame, keep: Sequence[str] = INGEST_COLUMNS) -> DataFrame:
    """The body of every successful fetch as an observation, or with the ``reason`` that it cannot be one.

    Bodies are parsed before copies of a response are dropped, so the
    shuffle that removes copies carries typed columns, not payload text.
    """
    parsed = parse_payloads(spread(successful_fetches(responses)), OBSERVATION_SPEC, keep)
    # Copies of a response are identical rows, so a hash-aggregated distinct
    # over the parsed columns removes them.
    return parsed.distinct()


def accepted_observations(responses: DataFrame, keep: Sequence[str] = INGEST_COLUMNS) -> DataFrame:
    """Accepted payloads with the columns in ``keep``."""
    return parsed_observations(responses, keep).where(F.col("reason").isNull()).drop("reason")


def ingest_observations(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted observations and the quarantine of rejected bodies."""
    parsed = parsed_observations(responses)
    accepted = parsed.where(F.col("reason").isNull())
    rejected = parsed.where(F.col("reason").isNotNull())
    return accepted, rejected


def observation_rows(accepted: DataFrame) -> DataFrame:
    """Accepted payloads as observation rows (``obs_id`` is the response id)."""
    return accepted.select(F.col("response_id").alias("obs_id"), "city", "temp", "feels_like", "temp_min",
                           "temp_max", "humidity", "pressure", "description", "wind_speed", "cloud_pct",
                           "observed_at")


def ingest_readings(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted monitor readings and the quarantine of rejected monitor bodies."""
    keep = ("response_id", "run_id", "fetched_at")
    parsed = parse_payloads(spread(successful_fetches(responses, "monitor")), READING_SPEC, keep)
    parsed = parsed.distinct()
    return parsed.where(F.col("reason").isNull()), parsed.where(F.col("reason").isNotNull())


def reading_rows(accepted: DataFrame) -> DataFrame:
    """Accepted monitor payloads as monitor-log rows."""
    return accepted.select(F.col("response_id").alias("reading_id"), "run_id", "city", "temp", "humidity",
                           "pressure", "wind_speed", "description", "observed_at",
                           F.col("fetched_at").alias("ingested_at"))
