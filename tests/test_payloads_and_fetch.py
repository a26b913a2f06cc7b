"""Payload parsing rules and the fetch retry rules with a scripted transport."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from skyfold import schemas
from skyfold.sources import fetch as FE
from skyfold.sources import payloads as PL

UTC = dt.timezone.utc
# A made-up payload in the weather service's shape.
BASE = {"name": "Bogota", "dt": 1704114000,
        "main": {"temp": 14.5, "feels_like": 13.9, "temp_min": 12.0, "temp_max": 16.0, "humidity": 80, "pressure": 1024},
        "weather": [{"description": "nubes"}], "wind": {"speed": 2.5}, "clouds": {"all": 75}, "cod": 200}


def variant(**changes):
    doc = json.loads(json.dumps(BASE))
    for path, value in changes.items():
        parts = path.split("__")
        target = doc
        for p in parts[:-1]:
            target = target[p]
        if value is KeyError:
            del target[parts[-1]]
        else:
            target[parts[-1]] = value
    return json.dumps(doc, ensure_ascii=False)


# Payload variations, all made up for the test; 9 and 10 are deliberately broken bodies.
CASES = {
    1: (variant(), None, None),
    2: (variant(name=KeyError), None, None),
    3: (variant(main__temp=KeyError), "missing_path", "missing_path"),
    4: (variant(main__temp=None), None, None),
    5: (variant(main__temp=" 21.50 "), None, None),
    6: (variant(clouds=KeyError), "missing_path", None),
    7: (variant(weather=[]), "missing_path", "missing_path"),
    8: (variant(weather=[{"description": "a"}, {"description": "b"}]), None, None),
    9: ('{"name": "Bogota", "main": {"temp": 1', "not_json", "not_json"),
    10: ("[1, 2]", "not_json", "not_json"),
    11: (None, "no_body", "no_body"),
    12: (variant(name="Bogotá").replace("Bogotá", "Bogot\\u00e1"), None, None),
    13: (variant(weather=[{"id": 1}]), "missing_path", "missing_path"),
    14: (variant(wind={"deg": 3}), "missing_path", "missing_path"),
}


def responses(spark, source="monitor"):
    rows = [(i, 7, 1, "Bogota", source, 1, 200, None, dt.datetime(2025, 1, 1, tzinfo=UTC), body)
            for i, (body, _, _) in CASES.items()]
    rows.append((1, 7, 1, "Bogota", source, 1, 200, None, dt.datetime(2025, 1, 1, tzinfo=UTC), CASES[1][0]))  # copy
    rows.append((99, 7, 1, "Bogota", source, 1, 503, "HTTP 503", dt.datetime(2025, 1, 1, tzinfo=UTC), None))
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_observation_payload_rules(spark):
    accepted, rejected = PL.ingest_observations(responses(spark))
    reasons = {r.response_id: r.reason for r in rejected.collect()}
    assert reasons == {i: want for i, (_, want, _) in CASES.items() if want}
    rows = {r.obs_id: r for r in PL.observation_rows(accepted).collect()}
    assert sorted(rows) == [i for i, (_, want, _) in CASES.items() if not want]
    assert rows[2].city is None and rows[4].temp is None and rows[5].temp == 21.5
    assert rows[8].description == "a" and rows[12].city == "Bogotá"
    assert rows[1].observed_at == dt.datetime(2024, 1, 1, 13, 0) and rows[1].humidity == 80.0


def test_reading_payload_rules(spark):
    accepted, rejected = PL.ingest_readings(responses(spark))
    reasons = {r.response_id: r.reason for r in rejected.collect()}
    assert reasons == {i: want for i, (_, _, want) in CASES.items() if want}
    assert 6 in {r.reading_id for r in PL.reading_rows(accepted).collect()}
    assert PL.ingest_readings(responses(spark, "batch"))[0].count() == 0


def scripted(*answers):
    calls, waits = [], []

    def transport(request, attempt):
        calls.append(attempt)
        return answers[attempt - 1]
    return transport, calls, waits


OK = FE.FetchResult(200, '{"a": 1}')
LIMIT, DOWN, ERR = FE.FetchResult(429, None, "HTTP 429"), FE.FetchResult(503, None, "HTTP 503"), FE.FetchResult(500, None, "HTTP 500")
TIMEOUT, CONN = FE.FetchResult(None, None, FE.TIMEOUT), FE.FetchResult(None, None, FE.CONNECTION_ERROR)


@pytest.mark.parametrize("answers, attempts, waits", [
    ((OK,), 1, []),
    ((LIMIT, DOWN, OK), 3, [5.0, 10.0]),
    ((TIMEOUT, CONN, ERR), 3, [5.0, 10.0]),
    ((FE.FetchResult(401, None, "HTTP 401"),), 1, []),
    ((FE.FetchResult(404, None, "HTTP 404"),), 1, []),
    ((FE.FetchResult(400, None, "HTTP 400"),), 1, []),
])
def test_retry_rules(answers, attempts, waits):
    transport, calls, _ = scripted(*answers)
    slept = []
    out = FE.fetch_key({"requested_name": "x"}, transport, FE.BATCH_POLICY, slept.append)
    assert len(out) == attempts and slept == waits and calls == list(range(1, attempts + 1))


def test_single_attempt_policy_never_retries():
    transport, calls, _ = scripted(DOWN, OK)
    assert len(FE.fetch_key({}, transport, FE.SINGLE_ATTEMPT, lambda s: None)) == 1


def test_planned_polls():
    assert [FE.planned_polls(1, 20), FE.planned_polls(30, 120), FE.planned_polls(1, 90),
            FE.planned_polls(5, 0), FE.planned_polls(None, 30)] == [3, 15, 0, None, None]


def replay():
    def call(request, attempt):
        script = request["script"]
        script = [] if script is None else list(script)
        if attempt - 1 < len(script):
            status, body = script[attempt - 1]["status"], script[attempt - 1]["body"]
            return FE.FetchResult(status, body, None if status == 200 else f"HTTP {status}")
        return FE.FetchResult(None, None, FE.CONNECTION_ERROR)
    return call


def test_fetch_job_lands_one_row_per_attempt(spark, scratch_dir):
    keys = spark.createDataFrame(
        [(1, "Lima", [{"status": 429, "body": None}, {"status": 200, "body": "{}"}]),
         (2, "Quito", [{"status": 404, "body": None}]), (3, "Cali", None)],
        "location_id long, requested_name string, script array<struct<status:int, body:string>>")
    attempts = FE.fetch_with_retry(keys, replay, run_id=4, sleep=lambda s: None)
    folder = FE.land(attempts, scratch_dir, 4)
    landed = FE.read_landed(spark, scratch_dir).collect()
    per = {}
    for r in landed:
        per.setdefault(r.location_id, []).append((r.attempt, r.status, r.error))
    assert sorted(per[1]) == [(1, 429, "HTTP 429"), (2, 200, None)]
    assert per[2] == [(1, 404, "HTTP 404")]
    assert sorted(per[3]) == [(1, None, "connection error"), (2, None, "connection error"), (3, None, "connection error")]
    assert len({r.response_id for r in landed}) == len(landed) and {r.run_id for r in landed} == {4}
    assert FE.land(attempts, scratch_dir, 4) == folder  # already landed: not fetched again
