"""Continuous Silver replaces an id's kept copy across micro-batches, as batch Silver ranks them."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from roadtier.sources.schema import RECORD_COLUMNS
from roadtier.streaming import refine


def _row(**values):
    base = {c: None for c in refine.STREAM_BRONZE_SCHEMA.fieldNames()}
    base.update(values)
    return tuple(base[c] for c in refine.STREAM_BRONZE_SCHEMA.fieldNames())


def test_later_batches_replace_kept_copies(spark, tmp_path):
    root = str(tmp_path)
    bronze, log, ckpt = (os.path.join(root, p) for p in ("bronze", "log", "ckpt"))
    t = dt.datetime(2022, 5, 1, 8, 0)
    # Made-up records, one micro-batch per list.
    batches = [
        [_row(id="A", severity=2, start_time=t, start_lat=40.0, start_lng=-80.0, description="first"),
         _row(id="B", severity=2, start_time=t, start_lat=40.0, start_lng=-80.0, description="m"),
         _row(id="C", severity=2, start_time=t, start_lat=40.0, start_lng=-80.0)],
        [_row(id="A", severity=3, start_time=t + dt.timedelta(hours=1), start_lat=40.0, start_lng=-80.0),
         _row(id="B", severity=4, start_time=t, start_lat=40.0, start_lng=-80.0, description="a"),
         _row(id="A", severity=1, start_time=t - dt.timedelta(hours=1), start_lat=40.0, start_lng=-80.0)],
        [_row(id="C", severity=5, start_time=t + dt.timedelta(days=1), start_lat=40.0, start_lng=-80.0)],
    ]
    for rows in batches:
        df = spark.createDataFrame(rows, refine.STREAM_BRONZE_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(bronze)
    q = refine.start_silver_stream(spark, bronze, log, ckpt, files_per_trigger=1, partitions=2)
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 3
    got = {r.id: (r.severity, r.start_time) for r in refine.read_stream_silver(spark, log).collect()}
    # A: the later copy wins; B: equal time, lower description wins; C: its newest best
    # copy (severity 5) is out of range, so C is gone rather than falling back.
    assert got == {"A": (3, t + dt.timedelta(hours=1)), "B": (4, t)}
    assert set(refine.read_stream_silver(spark, log).columns) >= set(RECORD_COLUMNS)


def test_silver_reads_the_same_after_compaction(spark, tmp_path, monkeypatch):
    bronze, log, ckpt = (str(tmp_path / p) for p in ("bronze", "log", "ckpt"))
    t = dt.datetime(2022, 5, 31, 8, 0)
    place = {"start_lat": 40.0, "start_lng": -80.0, "year": 2022}

    def arrive(*rows):
        made = [_row(**(place | {"month": r["start_time"].month} | r)) for r in rows]
        spark.createDataFrame(made, refine.STREAM_BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(bronze)
        refine.start_silver_stream(spark, bronze, log, ckpt, files_per_trigger=1, partitions=2).awaitTermination()

    def current():
        return {r.id: (r.severity, r.month) for r in refine.read_stream_silver(spark, log).collect()}

    def report():
        return sorted(tuple(r) for r in refine.compact_silver(spark, log).collect())

    # Made-up records. The newest copy of C is out of range and keeps the id out of Silver.
    arrive({"id": "A", "severity": 1, "start_time": t}, {"id": "B", "severity": 2, "start_time": t}, {"id": "C", "severity": 2, "start_time": t})
    arrive({"id": "A", "severity": 3, "start_time": t + dt.timedelta(hours=1)}, {"id": "C", "severity": 9, "start_time": t + dt.timedelta(hours=1)})
    assert current() == {"A": (3, 5), "B": (2, 5)}
    assert report() == [(2022, 5, 2, 5, 2)]
    assert current() == {"A": (3, 5), "B": (2, 5)}
    assert report() == [(2022, 5, 2, 2, 2)]  # nothing new: the snapshot stays

    # An older copy of C changes nothing, B moves to another month, D is new.
    june = t + dt.timedelta(days=2)
    arrive({"id": "C", "severity": 1, "start_time": t - dt.timedelta(hours=1)}, {"id": "B", "severity": 4, "start_time": june}, {"id": "D", "severity": 1, "start_time": june})
    expected = {"A": (3, 5), "B": (4, 6), "D": (1, 6)}
    assert current() == expected

    # A compaction that stops after writing leaves readers with what they had.
    with monkeypatch.context() as patched:
        def stop(*_):
            raise KeyboardInterrupt

        patched.setattr(refine.versions.session, "mark", stop)
        with pytest.raises(KeyboardInterrupt):
            refine.compact_silver(spark, log)
    assert current() == expected
    assert report() == [(2022, 5, 1, 3, 1), (2022, 6, 2, 2, 2)]
    assert current() == expected
