"""Snapshot replacement, history append and backfill, and the note update."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.functions import rows_to_json
from skyfold.sources import store

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 5, 1, 12, 0, 0, tzinfo=UTC)


def snapshot_rows(spark, rows):
    """Made-up snapshot rows from (obs_id, city, note)."""
    full = [(i, c, 10.0, 9.0, 8.0, 11.0, 50.0, 1000.0, "nubes", 2.0, 30.0, T0, n) for i, c, n in rows]
    return spark.createDataFrame(full, schemas.OBS_SNAPSHOT)


def history_rows(spark, rows):
    full = [(r, i, "X", 10.0, 9.0, 8.0, 11.0, 50.0, 1000.0, "nubes", 2.0, 30.0, T0, T0, None) for r, i in rows]
    return spark.createDataFrame(full, schemas.OBS_HISTORY)


def test_update_changes_one_row_then_none(spark, scratch_dir):
    snap = snapshot_rows(spark, [(5, "Bogota", None), (3, "Bogota", None), (1, "Cali", None)])
    first, report = store.update_first_match(snap, "Bogota", "vigilado", os.path.join(scratch_dir, "snap"))
    assert (report.matched, report.changed) == (2, 1)
    notes = {r.obs_id: r.note for r in first.collect()}
    assert notes == {5: None, 3: "vigilado", 1: None}
    second, report2 = store.update_first_match(first, "Bogota", "vigilado", os.path.join(scratch_dir, "snap"))
    assert report2.changed == 0 and second.count() == 3
    _, none = store.update_first_match(snap, "Medellín", "x", os.path.join(scratch_dir, "snap"))
    assert none.matched == 0 and none.changed == 0


def test_replace_snapshot_skips_an_empty_batch(spark, scratch_dir):
    current = snapshot_rows(spark, [(1, "Cali", "old")])
    kept, report = store.replace_snapshot(current.limit(0).drop("note"), current, os.path.join(scratch_dir, "s"))
    assert report.path is None and kept.collect() == current.collect()
    batch = snapshot_rows(spark, [(7, "Lima", None), (8, "Quito", None)]).drop("note")
    new, report = store.replace_snapshot(batch, current, os.path.join(scratch_dir, "s"))
    assert (report.inserted, report.removed) == (2, 1)
    assert sorted(r.obs_id for r in new.collect()) == [7, 8] and {r.note for r in new.collect()} == {None}


def test_append_history_gives_fresh_ids_and_one_stamp(spark, scratch_dir):
    existing = history_rows(spark, [(100, 1), (101, 2)])
    batch = snapshot_rows(spark, [(1, "A", None), (9, "B", None)]).drop("note")
    path = os.path.join(scratch_dir, "h")
    appended, report = store.append_history(batch, existing, path)
    rows = appended.collect()
    assert report.inserted == 2 and len(rows) == 2
    assert len({r.record_id for r in rows}) == 2 and min(r.record_id for r in rows) > 101
    assert len({r.inserted_at for r in rows}) == 1 and {r.note for r in rows} == {None}
    assert os.path.isdir(os.path.join(path, "obs_date=2025-05-01"))
    empty, report = store.append_history(batch.limit(0), existing, path)
    assert report.path is None and empty.count() == 0


def test_backfill(spark, scratch_dir):
    snap = snapshot_rows(spark, [(1, "A", "nota"), (2, "B", None)])
    hist = history_rows(spark, [(10, 1)])
    none, report = store.backfill_history_if_empty(hist, snap, os.path.join(scratch_dir, "b1"))
    assert none.count() == 0 and report.path is None
    copied, report = store.backfill_history_if_empty(hist.limit(0), snap, os.path.join(scratch_dir, "b2"))
    assert sorted((r.obs_id, r.note) for r in copied.collect()) == [(1, "nota"), (2, None)]
    with pytest.raises(RuntimeError):
        store.backfill_history_if_empty(hist.limit(0), snap.limit(0), os.path.join(scratch_dir, "b3"))


def test_rows_to_json_round_trip(spark):
    t1 = dt.datetime(2025, 1, 2, 3, 4, 5, 120000, tzinfo=UTC)
    snap = snapshot_rows(spark, [(1, "Bogotá", None)]).union(
        snapshot_rows(spark, [(2, "Cali", "x")]).withColumn("observed_at", F.lit(t1)).withColumn("humidity", F.lit(None).cast("double")))
    docs = {r.obs_id: json.loads(r.doc) for r in snap.select("obs_id", rows_to_json(snap).alias("doc")).collect()}
    assert set(docs[1]) == set(snap.columns)
    assert docs[1]["note"] is None and docs[1]["city"] == "Bogotá"
    assert docs[1]["observed_at"] == "2025-05-01 12:00:00+00:00"
    assert docs[2]["observed_at"] == "2025-01-02 03:04:05.120000+00:00" and docs[2]["humidity"] is None
    assert docs[2]["temp"] == 10.0 and docs[2]["obs_id"] == 2


def test_snapshot_documents_parse_back_to_the_rows(spark, sf001):
    from skyfold.plans import snapshot
    from skyfold.sources.tables import read_table
    rows = {r.obs_id: r.asDict() for r in read_table(spark, sf001, "obs_snapshot").collect()}
    for r in snapshot.snapshot_as_json(spark, sf001).collect():
        doc = json.loads(r.doc)
        row = rows[r.obs_id]
        assert set(doc) == set(row)
        for k, v in row.items():
            if k == "observed_at":
                assert v is None or doc[k].startswith(v.strftime("%Y-%m-%d %H:%M:%S")) and doc[k].endswith("+00:00")
            else:
                assert doc[k] == v


def test_largest_id_from_footers(spark, sf001):
    from skyfold.sources.tables import read_table, table_path
    path = table_path(sf001, "obs_history")
    before = spark.conf.get("spark.sql.sources.useV1SourceList")
    assert store.max_from_footers(spark, path, "record_id") == \
        read_table(spark, sf001, "obs_history").agg(F.max("record_id")).first()[0]
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == before


def test_records_load_the_same_from_json_lines(spark, sf0001, scratch_dir):
    from skyfold.sources.tables import read_records, read_table
    parquet = read_table(spark, sf0001, "observations")
    target = os.path.join(scratch_dir, "obs_json")
    parquet.write.json(target)
    back = read_records(spark, target, "observations", "json")
    assert back.schema == parquet.schema
    assert back.exceptAll(parquet).count() == 0 and parquet.exceptAll(back).count() == 0
