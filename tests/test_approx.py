"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from roadtier.functions import features as fx
from roadtier.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def silver(spark, data):
    return jobs.silver(spark, data).cache()


def test_distinct_cities_within_five_percent(spark, data, silver):
    exact = {r.state: r.n for r in silver.groupBy("state").agg(F.countDistinct("city").alias("n")).collect()}
    for r in jobs.approx_distinct_cities_by_state(spark, data).collect():
        assert abs(r.cities_est - exact[r.state]) <= max(0.05 * exact[r.state], 0.5)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_duration_quantiles_rank_error(spark, data, silver):
    dur = silver.select("severity", fx.minutes_between("end_time", "start_time").alias("d")).where("d >= 0")
    groups = {}
    for r in dur.collect():
        groups.setdefault(r.severity, []).append(r.d)
    for r in jobs.approx_duration_quantiles(spark, data).collect():
        vals = groups[r.severity]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.severity, q, v)


def test_distance_median_rank_error(spark, data, silver):
    rows = silver.select("state", "distance_mi").where("distance_mi IS NOT NULL AND NOT isnan(distance_mi)")
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.state, []).append(r.distance_mi)
    for r in jobs.approx_distance_median_by_state(spark, data).collect():
        assert r.n == len(groups[r.state])
        assert _rank_ok(groups[r.state], r.median_mi, 0.5)


def test_top_conditions_thresholds(spark, data, silver):
    n = silver.count()
    exact = {r.c: r.k for r in silver.groupBy(fx.normalised_condition().alias("c")).agg(F.count("*").alias("k")).collect()}
    got = {r.condition: r.count_est for r in jobs.approx_top_weather_conditions(spark, data).collect()}
    for c, k in exact.items():
        if k >= 0.011 * n:
            assert c in got
        if k < 0.009 * n:
            assert c not in got
    for c, est in got.items():
        assert math.isclose(est, exact[c], abs_tol=0.001 * n)
