"""Tier jobs against the shared Silver and Gold SQL, and file sizing caps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadtier.operators import layout
from roadtier.plans import jobs, reference_sql
from tests.compare import duck, rows_equal


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


def _shared(con, select: str):
    rows = con.execute(reference_sql.compose(select)).fetchall()
    return rows, [d[0] for d in con.description]


def test_silver_tier_matches_sql(spark, dataset):
    path, con = dataset
    df = jobs.silver_refine(spark, path)
    cols = [c for c in df.columns if c != "silver_processed_at"]
    expected, names = _shared(con, "SELECT * FROM silver")
    assert names == cols
    ok, why = rows_equal(df.select(*cols).collect(), expected)
    assert ok, why
    assert df.where(F.col("silver_processed_at").isNull()).count() == 0


def test_gold_tier_matches_sql(spark, dataset):
    path, con = dataset
    df = jobs.gold_feature_build(spark, path)
    cols = [c for c in df.columns if c != "gold_processed_at"]
    expected, names = _shared(con, "SELECT * FROM gold")
    assert names == cols
    ok, why = rows_equal(df.select(*cols).collect(), expected)
    assert ok, why
    assert df.select("gold_processed_at").distinct().count() == 1


def test_file_sizing_caps(spark, sf001):
    rows = {r.tier: r for r in jobs.tier_file_sizing(spark, sf001).collect()}
    assert rows["bronze"].max_file_rows <= layout.BRONZE_ROWS_PER_FILE
    assert rows["gold"].max_file_rows <= layout.GOLD_ROWS_PER_FILE
    assert rows["bronze"].rows == jobs.records(spark, sf001).count()
    assert rows["gold"].rows == jobs.silver(spark, sf001).count()
