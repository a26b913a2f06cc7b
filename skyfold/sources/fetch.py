"""Fetch current conditions from the weather service as a distributed job.

The key table (one row per location) is split into partitions and every
task fetches its keys in turn with ``mapInPandas``, so the request rate is
bounded by the number of partitions.  Each HTTP attempt becomes one landed
row, shaped like the ``responses`` table: callers write the rows once and
read them back, because HTTP is not replayable and a recomputed task would
fetch again.

Retry rules: up to three attempts per key; 429, 5xx, timeouts and connection
errors are retried after 5 s, then 10 s (the wait doubles and starts over for
every key; there is no wait after the last attempt); any other status ends
the key at once.  The transport is injected, so the rules are testable
without a socket, and the API key never enters a row or an error text.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import socket
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.session import ship_package

TIMEOUT = "timeout"
CONNECTION_ERROR = "connection error"


@dataclass(frozen=True)
class FetchResult:
    """One HTTP attempt: status (None when nothing came back), body and error text."""
    status: int | None
    body: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """How often and when to try a key again."""
    max_attempts: int = 3
    first_wait_seconds: float = 5.0
    factor: float = 2.0
    retry_statuses: frozenset = field(default_factory=lambda: frozenset([429] + list(range(500, 600))))

    def retryable(self, result: FetchResult) -> bool:
        if result.status is None:
            return result.error in (TIMEOUT, CONNECTION_ERROR)
        return result.status in self.retry_statuses

    def waits(self) -> list[float]:
        """Waits before attempts 2..max_attempts."""
        return [self.first_wait_seconds * self.factor ** i for i in range(self.max_attempts - 1)]


BATCH_POLICY = RetryPolicy()
SINGLE_ATTEMPT = RetryPolicy(max_attempts=1)


def fetch_key(request: dict, transport: Callable[[dict, int], FetchResult], policy: RetryPolicy,
              sleep: Callable[[float], None] = time.sleep) -> list[tuple[int, FetchResult]]:
    """All attempts for one key, as (attempt number, result), following ``policy``."""
    attempts = []
    waits = policy.waits()
    for attempt in range(1, policy.max_attempts + 1):
        result = transport(request, attempt)
        attempts.append((attempt, result))
        if result.status == 200 or not policy.retryable(result) or attempt == policy.max_attempts:
            break
        sleep(waits[attempt - 1])
    return attempts


def response_id(run_id: int, location_id: int, attempt: int) -> int:
    """Deterministic id of an attempt: 63 bits of a hash of all three whole numbers."""
    digest = hashlib.blake2b(f"{run_id}/{location_id}/{attempt}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def http_transport(endpoint: str, api_key: str | None = None, timeout: float = 15.0,
                   key_env: str = "SKYFOLD_API_KEY") -> Callable[[], Callable[[dict, int], FetchResult]]:
    """A factory of transports doing one GET per attempt with ``q``, key, ``units`` and ``lang``.

    The factory runs on the executors; the key comes from the caller or, when
    not given, from the executor environment variable ``key_env``.
    """
    def factory():
        key = api_key if api_key is not None else os.environ.get(key_env, "")

        def call(request: dict, attempt: int) -> FetchResult:
            params = {"q": request["requested_name"], "appid": key,
                      "units": request.get("units") or "metric", "lang": request.get("lang") or "es"}
            url = endpoint + "?" + urllib.parse.urlencode(params)
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    return FetchResult(resp.status, resp.read().decode("utf-8", "replace"), None)
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", "replace") if err.fp is not None else None
                return FetchResult(err.code, body, f"HTTP {err.code}")
            except (socket.timeout, TimeoutError):
                return FetchResult(None, None, TIMEOUT)
            except (urllib.error.URLError, ConnectionError, OSError):
                return FetchResult(None, None, CONNECTION_ERROR)
        return call
    return factory


def _fetch_partitions(transport_factory, policy: RetryPolicy, run_id: int, source: str,
                      sleep: Callable[[float], None], clock: Callable[[], dt.datetime]):
    columns = [f.name for f in schemas.RESPONSES.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for keys in batches:
            out = []
            for request in keys.to_dict("records"):
                run = int(request["run_id"]) if request.get("run_id") is not None else run_id
                loc = int(request["location_id"])
                # A poll of a monitor run is identified by its number within the run.
                slot = int(request["poll"]) if request.get("poll") is not None else loc
                for attempt, result in fetch_key(request, transport, policy, sleep):
                    out.append((response_id(run, slot, attempt), run, loc, request["requested_name"],
                                source, attempt, result.status, result.error, clock(), result.body))
            frame = pd.DataFrame(out, columns=columns)
            frame["status"] = frame["status"].astype("Int32")
            frame["attempt"] = frame["attempt"].astype("int32")
            yield frame
    return run


def _cores(spark) -> int:
    """Cores of the cluster (the default number of concurrent fetch tasks)."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:  # Spark Connect
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def fetch_with_retry(keys: DataFrame, transport_factory, run_id: int | None = None, source: str = "batch",
                     policy: RetryPolicy = BATCH_POLICY, parallelism: int | None = None,
                     sleep: Callable[[float], None] = time.sleep,
                     clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc)) -> DataFrame:
    """Fetch every key (``location_id``, ``requested_name``, optional ``units``/``lang``) with retries.

    ``run_id`` is the batch tick; a key row may carry its own ``run_id`` and
    a ``poll`` number instead (one poll of a monitor run).

    Returns one row per attempt in the ``responses`` layout.  ``parallelism``
    sets how many tasks fetch at once (the request rate limit).  Any extra
    key columns are passed to the transport, which is how a replayed
    transport receives its scripted answers.
    """
    spark = keys.sparkSession
    ship_package(spark)
    n = parallelism or _cores(spark)
    # Round-robin: a hash on location_id could match the keys' existing
    # partitioning, be dropped, and leave one task fetching everything.
    spread = keys.repartition(n)
    return spread.mapInPandas(_fetch_partitions(transport_factory, policy, run_id, source, sleep, clock),
                              schema=schemas.RESPONSES)


def land(attempts: DataFrame, landing_dir: str, run_id: int) -> str:
    """Write one run's attempts once, under ``landing_dir/run_id=<run>``; skip a run already landed.

    Returns the folder of the run.  Reading that folder afterwards never
    fetches again.
    """
    spark = attempts.sparkSession
    target = f"{landing_dir.rstrip('/')}/run_id={run_id}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm.org.apache.hadoop.fs.Path(target + "/_SUCCESS")):
        return target
    attempts.drop("run_id").write.mode("overwrite").parquet(target)
    return target


def read_landed(spark, landing_dir: str) -> DataFrame:
    """Every landed attempt below ``landing_dir``, in the ``responses`` layout."""
    df = spark.read.parquet(landing_dir)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RESPONSES.fields])


def planned_polls(duration_minutes: int | None, interval_seconds: int | None) -> int | None:
    """Polls of a monitor run: (minutes * 60) integer-divided by the interval; None if undefined."""
    if duration_minutes is None or interval_seconds is None or interval_seconds <= 0:
        return None
    return (duration_minutes * 60) // interval_seconds

