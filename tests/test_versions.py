"""A stored result is replaced only once its new version is complete; changed inputs are noticed."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from roadtier import session
from roadtier.plans import refresh
from roadtier.sources import tables
from roadtier.sources.schema import RECORD_SCHEMA


def test_a_refresh_without_landing_rows_gives_empty_tiers(spark, tmp_path):
    landing, root = tmp_path / "in", str(tmp_path / "tiers")
    landing.mkdir()
    (landing / "empty.csv").write_text(",".join(RECORD_SCHEMA.fieldNames()) + "\n")
    with pytest.raises(FileNotFoundError, match="gold"):
        refresh.read_tier(spark, root, "gold")
    assert refresh.refresh_all(spark, str(landing), root).count() == 0
    assert [refresh.read_tier(spark, root, t).count() for t in ("bronze", "silver", "gold")] == [0, 0, 0]


def test_an_input_is_known_by_each_of_its_files(spark, tmp_path):
    table = str(tmp_path / "table")
    spark.range(40).withColumn("part", F.col("id") % 2).write.partitionBy("part").parquet(table)
    first = session.fingerprint(spark, table)
    os.utime(table, (1, 1))  # a folder's own time says nothing about its files
    assert session.fingerprint(spark, table) == first
    assert session.fingerprint(spark, table, "other rules") != first
    name = next(f for f in os.listdir(f"{table}/part=1") if f.endswith(".parquet"))
    times = os.stat(f"{table}/part=1")
    file = f"{table}/part=1/{name}"
    shutil.copyfile(file, f"{tmp_path}/copy")
    os.replace(f"{tmp_path}/copy", file)
    os.utime(file, (2_000_000_000, 2_000_000_000))
    os.utime(f"{table}/part=1", (times.st_atime, times.st_mtime))
    assert session.fingerprint(spark, table) != first
