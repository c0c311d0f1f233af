"""Merging new records into stored Silver, against a rebuild from everything."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadtier import session
from roadtier.operators import incidents
from roadtier.plans import jobs, merging
from roadtier.sources import feed
from roadtier.sources.schema import BRONZE_SCHEMA, RECORD_COLUMNS

JAN, FEB, MAR = (datetime(2022, m, 5, 8) for m in (1, 2, 3))
#: Ranked only by these; rows that tie in them are interchangeable.
RANK = ["id", "start_time", "description", "year", "month"]


def _bronze(spark, *rows):
    """Made-up records: (id, start time, description, severity)."""
    defaults = dict.fromkeys(BRONZE_SCHEMA.names)
    full = [defaults | {"id": i, "start_time": t, "description": d, "severity": s, "start_lat": 1.0, "start_lng": 2.0} for i, t, d, s in rows]
    return incidents.as_bronze(spark.createDataFrame([tuple(r.values()) for r in full], BRONZE_SCHEMA).select(*RECORD_COLUMNS))


def _store(spark):
    return merging.SilverStore(session.run_folder(spark, "test-merge"))


def _files(store, month):
    return sorted(p.name for p in Path(session.local_path(store.silver), "year=2022", f"month={month}").glob("*.parquet"))


def _changes(df):
    return sorted(tuple(r) for r in df.select("id", "change", "start_time", "old_start_time").collect())


def test_each_kind_of_change(spark):
    store = _store(spark)
    old = _bronze(
        spark, ("same", JAN, "x", 2), ("older", FEB, "x", 2), ("moved", JAN, "x", 2), ("text", FEB, "b", 2), ("tie", FEB, "b", 2),
        ("bad now", FEB, "x", 2), ("kept out", MAR, "x", 9), ("returns", JAN, "x", 9),
    )
    merging.build(old, store)
    untouched = _files(store, 3)
    new = _bronze(
        spark, ("older", JAN, "x", 3), ("moved", FEB, "x", 2), ("text", FEB, "a", 2), ("tie", FEB, "b", 4), ("bad now", MAR, "x", 7),
        ("kept out", FEB, "x", 2), ("returns", FEB, "x", 2), ("new", FEB, None, 1), ("new", FEB, "x", 1), ("new and bad", FEB, "x", 0),
    )
    assert _changes(merging.merge(spark, new, store)) == [
        ("bad now", "removed", None, FEB), ("moved", "updated", FEB, JAN), ("new", "inserted", FEB, None),
        ("returns", "inserted", FEB, None), ("text", "updated", FEB, FEB),
    ]
    rows = {r.id: (r.start_time, r.description, r.severity, r.month) for r in store.read(spark).collect()}
    assert rows == {
        "same": (JAN, "x", 2, 1), "older": (FEB, "x", 2, 2), "moved": (FEB, "x", 2, 2), "text": (FEB, "a", 2, 2),
        "tie": (FEB, "b", 2, 2), "returns": (FEB, "x", 2, 2), "new": (FEB, "x", 1, 2),
    }
    assert _files(store, 3) == untouched
    before = {m: _files(store, m) for m in (1, 2)}
    assert _changes(merging.merge(spark, new, store)) == []
    assert before == {m: _files(store, m) for m in (1, 2)}
    assert not [p for p in os.listdir(session.local_path(store.root)) if p.startswith("merge-")]


def test_a_month_that_loses_its_last_record(spark):
    store = _store(spark)
    merging.build(_bronze(spark, ("a", JAN, "x", 2), ("b", FEB, "x", 2)), store)
    merging.merge(spark, _bronze(spark, ("a", MAR, "x", 2)), store)
    assert {(r.id, r.month) for r in store.read(spark).collect()} == {("a", 3), ("b", 2)}


def test_a_merge_that_stops_midway_is_finished_by_the_next(spark, monkeypatch):
    store = _store(spark)
    merging.build(_bronze(spark, ("a", JAN, "x", 2), ("b", FEB, "x", 2)), store)
    with monkeypatch.context() as patch:
        patch.setattr(merging.tables, "replace_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merging.merge(spark, _bronze(spark, ("a", MAR, "x", 2), ("b", MAR, "x", 9)), store)
    assert {(r.id, r.month) for r in store.read(spark).collect()} == {("a", 1), ("b", 2)}
    assert _changes(merging.merge(spark, _bronze(spark, ("b", FEB, "x", 2)), store)) == []
    assert {(r.id, r.month) for r in store.read(spark).collect()} == {("a", 3)}
    merging.build(_bronze(spark, ("c", JAN, "x", 2)), store)
    assert [r.id for r in store.read(spark).collect()] == ["c"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_merged_tier_equals_a_rebuild(spark, data_root, name):
    data_dir = os.path.join(data_root, name)
    changes = jobs.silver_incremental_merge(spark, data_dir)
    merged = merging.SilverStore(session.job_folder(spark, data_dir, "merged")).read(spark)
    landed = jobs.feed_lines(spark, data_dir).where(F.col("file_path").endswith(".csv"))
    both = jobs.records(spark, data_dir).select(*RECORD_COLUMNS).unionByName(feed.parse_lines(landed).select(*RECORD_COLUMNS))
    rebuilt = incidents.silver_from_records(both)
    assert merged.count() == rebuilt.count() > 0
    assert merged.select(*RANK).exceptAll(rebuilt.select(*RANK)).count() == 0
    before = incidents.silver_from_records(jobs.records(spark, data_dir)).select("id", F.col("start_time").alias("old"))
    now = merged.select("id", F.col("start_time").alias("new"))
    kinds = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    assert kinds.get("inserted", 0) == now.join(before, "id", "left_anti").count()
    assert kinds.get("removed", 0) == before.join(now, "id", "left_anti").count()
    assert changes.count() == changes.select("id").distinct().count()


def test_rows_are_shuffled_by_month_once_in_a_build_and_once_in_a_merge(spark, monkeypatch):
    shuffles = []
    cluster = merging.tables.layout.cluster_by_keys
    monkeypatch.setattr(merging.tables.layout, "cluster_by_keys", lambda df, keys: shuffles.append(keys) or cluster(df, keys))
    store = _store(spark)
    merging.build(_bronze(spark, ("a", JAN, "x", 2), ("b", FEB, "x", 2), ("b", JAN, "x", 9), ("c", JAN, "x", 2), ("c", FEB, "x", 9)), store)
    assert [r.id for r in store.read_withheld(spark).collect()] == ["c"]
    merging.merge(spark, _bronze(spark, ("a", FEB, "x", 2)), store)
    assert {(r.id, r.month) for r in store.read(spark).collect()} == {("a", 2), ("b", 2)}
    assert len(shuffles) == 2
